"""Credentials in texts: fixed patterns, and formats learned from what they find.

Three patterns find values assigned to a name such as ``password``, cloud access
keys, and long hexadecimal numbers.  The values they find are labelled examples of
how credentials look.  For each label a prefix tree of a bounded sample of them is
turned into a probabilistic automaton by merging states whose next characters are
distributed alike (Hoeffding's bound tells).  One more automaton is learned from
ordinary words of the same texts.  Any other long string that one of the credential
automata explains far better than the ordinary one is reported as well, so a key
that stands alone is found by its format.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored
from storelens.llm.textbytes import chunks

KINDS = ("assign", "access", "hex")
#: The label of words that no pattern finds, and the kind of those found by format.
ORDINARY, FORMAT = "ordinary", "format"
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
NAMES = ("passw", "secret", "token", "api")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: Strings without a gap that are long enough for an access key, the shortest of the found formats.
STRING = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")

WORD = re.compile(r"[A-Za-z0-9+/_.=-]+")

#: Examples of each label that an automaton is learned from.
EXAMPLES = 2000
#: Longer strings are no examples; they are searched like all others.
LONGEST_EXAMPLE = 200
#: Chance that Hoeffding's bound takes two like states for different ones.
ALPHA = 0.05
#: What each state leaves to characters that its examples don't have next.
UNSEEN = 0.01
#: Natural log of how much likelier a string has to be as a credential.
MIN_LOG_ODDS = 20.0

_NUMBER = np.full(256, -1, np.int64)
_NUMBER[np.frombuffer(LETTERS.encode(), np.uint8)] = np.arange(len(LETTERS))

Span = tuple[int, int, str]


def pattern_spans(text: str) -> tuple[list[tuple[Span, str]], list[tuple[int, str]]]:
    """What the patterns find, by start and then kind, with its value; and the start and
    value of every other long string."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found = [((m.start(), m.end(), "assign"), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    others = []
    for run in STRING.finditer(text):
        # Access keys and hexadecimal numbers consist of the same characters.
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            found += [((m.start(), m.end(), kind), m[0]) for m in pattern.finditer(text, *run.span())]
        value = run[0].strip(".-")
        others.append((run.start() + run[0].find(value), value))
    found.sort(key=lambda f: (f[0][0], KINDS.index(f[0][2])))
    if found:
        others = _apart(others, sorted(span[:2] for span, _ in found))
    return found, others


def _apart(strings: list[tuple[int, str]], spans: list[tuple[int, int]]) -> list[tuple[int, str]]:
    """The strings that no span touches; both are ordered."""
    out, i, reach = [], 0, 0
    for start, value in strings:
        while i < len(spans) and spans[i][0] < start + len(value):
            reach = max(reach, spans[i][1])
            i += 1
        if reach <= start:
            out.append((start, value))
    return out


class Automaton:
    """A deterministic automaton with the log probability of each next character."""

    def __init__(self, examples: list[str], alpha: float = ALPHA):
        self._margin = math.sqrt(0.5 * math.log(2 / alpha))
        self._seen, self._ends, self._next, self._used = [0], [0], [{}], [{}]
        for example in sorted(examples):
            self._add(example)
        self._merge_alike()
        self._freeze()

    def _add(self, example: str) -> None:
        state = 0
        self._seen[0] += 1
        for c in map(LETTERS.index, example):
            if c not in self._next[state]:
                self._next[state][c] = len(self._seen)
                self._seen.append(0), self._ends.append(0), self._next.append({}), self._used.append({})
            self._used[state][c] = self._used[state].get(c, 0) + 1
            state = self._next[state][c]
            self._seen[state] += 1
        self._ends[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states, and those that the same characters lead to, could be one."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._seen[a], self._seen[b]
            bound = self._margin * (n**-0.5 + m**-0.5)
            if bound >= 1:
                continue  # too few examples to tell them, or what follows, apart
            if abs(self._ends[a] / n - self._ends[b] / m) > bound:
                return False
            for c in self._used[a].keys() | self._used[b].keys():
                if abs(self._used[a].get(c, 0) / n - self._used[b].get(c, 0) / m) > bound:
                    return False
            pairs += [(self._next[a][c], self._next[b][c]) for c in self._next[a].keys() & self._next[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Adds the counts of a tree's root and what follows to another state."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self._seen[into] += self._seen[tree]
            self._ends[into] += self._ends[tree]
            for c, state in self._next[tree].items():
                self._used[into][c] = self._used[into].get(c, 0) + self._used[tree][c]
                if c in self._next[into]:
                    pairs.append((self._next[into][c], state))
                else:
                    self._next[into][c] = state

    def _merge_alike(self) -> None:
        """Visits the tree from its root; a state is merged with the first kept one that is alike, or kept."""
        self._kept = [0]
        kept = {0}
        while True:
            edges = ((self._seen[t], -s, -c, t) for s in self._kept for c, t in self._next[s].items() if t not in kept)
            most = max(edges, default=None)
            if most is None:
                return
            _, source, c, state = most
            same = next((k for k in self._kept if self._alike(k, state)), None)
            if same is None:
                self._kept.append(state)
                kept.add(state)
            else:
                self._next[-source][-c] = same
                self._fold(same, state)

    def _freeze(self) -> None:
        number = {state: i for i, state in enumerate(self._kept)}
        size = len(LETTERS)
        self.next = np.zeros((len(number), size), np.int64)
        counts = np.zeros((len(number), size + 1))
        for state, i in number.items():
            counts[i, size] += self._ends[state]
            for c, target in self._next[state].items():
                self.next[i, c] = number[target]
                counts[i, c] += self._used[state][c]
        shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        self.log = np.log((1 - UNSEEN) * shares + UNSEEN / (size + 1))
        del self._seen, self._ends, self._next, self._used, self._kept

    def log_likelihood(self, values: list[str]) -> np.ndarray:
        """How likely the automaton writes each string, all strings a character at a time."""
        lengths = np.array([len(v) for v in values], np.int64)
        letters = _NUMBER[np.frombuffer("".join(values).encode(), np.uint8)]
        begins = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        total, state = np.zeros(len(values)), np.zeros(len(values), np.int64)
        ends = np.sort(lengths)
        at = 0
        while (active := len(values) - int(np.searchsorted(ends, at, side="right"))) > 8 or (active and at < LONGEST_EXAMPLE):
            own = order[:active]
            c = letters[begins[own] + at]
            total[own] += self.log[state[own], c]
            state[own] = self.next[state[own], c]
            at += 1
        if active:  # a few very long strings
            following, logs = self.next.tolist(), self.log.tolist()
            for i in order[:active].tolist():
                s, add = int(state[i]), 0.0
                for c in letters[begins[i] + at : begins[i] + lengths[i]].tolist():
                    add += logs[s][c]
                    s = following[s][c]
                total[i] += add
                state[i] = s
        return total + self.log[state, -1]


def _words_within(text: str) -> list[str]:
    """A word from the first, second and third quarter of a text, if it has one there."""
    parts = (text[len(text) * i // 4 :][:LONGEST_EXAMPLE] for i in range(3))
    return [words[1] for words in map(WORD.findall, parts) if len(words) > 2]


def learn_formats(docs: DataFrame, examples: int = EXAMPLES) -> dict[str, Automaton]:
    """An automaton for each label, from ``examples`` strings at most, chosen by their
    hashes: different credentials, and words from all documents as often as they come."""

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = set()
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = pattern_spans(text or "")[0]
                rows.update((kind, value, None) for (_, _, kind), value in found if len(value) <= LONGEST_EXAMPLE)
                rows.update((ORDINARY, word, doc) for word in _words_within(text or "") if all(word not in value for _, value in found))
            labels, values, places = zip(*rows) if rows else ((), (), ())
            columns = [pa.array(labels, pa.string()), pa.array(values, pa.string()), pa.array(places, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "value", "place"])

    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    strings = stored(docs.mapInArrow(labelled, "label string, value string, place long"), "labelled-strings").distinct()
    formats = {}
    for label in (*KINDS, ORDINARY):
        own = strings.where(F.col("label") == label).orderBy(F.xxhash64("value", "place"), "value", "place").limit(examples)
        values = [row.value for row in own.collect()]
        if values:
            formats[label] = Automaton(values)
    return formats


def find_credentials(docs: DataFrame, formats: dict[str, Automaton]) -> DataFrame:
    """Every document's credentials.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns the
    patterns' counts ``n_assign``, ``n_access`` and ``n_hex``, a digest of their spans
    ``base_sha256``, ``spans``, all spans as kind:start:end in code points, and
    ``n_format``, how many of them were found by format alone.  A null or empty text
    has none; repeated rows are searched each.  Without examples of credentials
    only the patterns search.
    """
    known = [automaton for label, automaton in formats.items() if label != ORDINARY]
    ordinary = formats.get(ORDINARY) or Automaton([])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            spans, strings = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                found, others = pattern_spans(text or "")
                spans.append([span for span, _ in found])
                strings += [(i, start, value) for start, value in others]
            base = [_written(own) for own in spans]
            counts = [[sum(kind == k for _, _, kind in own) for own in spans] for k in KINDS]
            added = [0] * len(spans)
            if known and strings:
                values = [value for _, _, value in strings]
                odds = np.max([a.log_likelihood(values) for a in known], axis=0) - ordinary.log_likelihood(values)
                for at in np.flatnonzero(odds >= MIN_LOG_ODDS):
                    i, start, value = strings[at]
                    spans[i].append((start, start + len(value), FORMAT))
                    added[i] += 1
            digests = [hashlib.sha256(b.encode()).hexdigest() for b in base]
            written = [_written(sorted(own, key=lambda s: s[0])) for own in spans]
            columns = [batch.column("doc_id"), *map(pa.array, [*counts, digests, written, added])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        search, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_format long"
    )


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
