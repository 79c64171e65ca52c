"""Language identification by a bidirectional recurrent network over bytes.

The network reads a word's bytes in both directions with gated recurrent units
and labels every byte with language probabilities; a document's probabilities
are the mean over all bytes of its words.  It starts anew at each word, so a
word has the same labels wherever it stands: every text is read whole, but a
task runs the network once per different word.

Training is plain numpy: backpropagation through time on words drawn from a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.textbytes import chunks, hash_spans, text_bytes, word_spans

UNDETERMINED = "und"
HIDDEN = 16
#: Bytes that the network reads at once; longer words are read in pieces.
SPAN = 16
#: Labelled documents per language that the network learns from, about.
SAMPLE = 500
STEPS, BATCH, RATE = 500, 384, 0.01
#: Different words whose labels a task remembers.
REMEMBERED = 1 << 19
CHUNK = 16 << 20

_FOLD = np.arange(257)
_FOLD[ord("A") : ord("Z") + 1] += 32
_ASCII_LETTER = np.zeros(256, dtype=np.int64)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights per direction: byte inputs X (257 x 3H, the last row pads), gate
    recurrence U (H x 2H), candidate recurrence C (H x H); shared output W, b."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {"W": normal(2 * hidden, len(languages), scale=0.1), "b": np.zeros(len(languages), np.float32)}
        for way in "fb":
            self.weights["X" + way] = normal(257, 3 * hidden, scale=0.3)
            self.weights["U" + way] = normal(hidden, 2 * hidden, scale=hidden**-0.5)
            self.weights["C" + way] = normal(hidden, hidden, scale=hidden**-0.5)

    def read(self, codes: np.ndarray, way: str, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte (time x words x H) of padded byte codes (words x
        time); padding leaves a state as it is."""
        n, steps = codes.shape
        h, size = np.zeros((n, self.hidden), np.float32), self.hidden
        states, tape = np.empty((steps, n, size), np.float32), []
        x_of, u, c = (self.weights[k + way] for k in "XUC")
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            code = codes[:, t]
            x = x_of[code]
            gates = _sigmoid(x[:, : 2 * size] + h @ u)
            update, reset = gates[:, :size] * (code < 256)[:, None], gates[:, size:]
            candidate = np.tanh(x[:, 2 * size :] + (reset * h) @ c)
            if keep:
                tape.append((t, h, gates, update, candidate))
            h = h + update * (candidate - h)
            states[t] = h
        return states, tape

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte (time x words x languages)."""
        states = np.concatenate([self.read(codes, way)[0] for way in "fb"], axis=2)
        return _softmax(states @ self.weights["W"] + self.weights["b"])

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes and its gradients."""
        size, real = self.hidden, (codes < 256).T[:, :, None]
        both = {way: self.read(codes, way, keep=True) for way in "fb"}
        states = np.concatenate([both[way][0] for way in "fb"], axis=2)
        labelled = _softmax(states @ self.weights["W"] + self.weights["b"])
        count = real.sum()
        loss = -np.log(labelled[:, np.arange(len(labels)), labels] + 1e-9)[real[:, :, 0]].sum() / count
        error = labelled
        error[:, np.arange(len(labels)), labels] -= 1
        error *= real / count
        grads = {"W": np.einsum("tnh,tnl->hl", states, error, optimize=True), "b": error.sum((0, 1))}
        below = error @ self.weights["W"].T
        for way, part in (("f", below[:, :, :size]), ("b", below[:, :, size:])):
            u, c = self.weights["U" + way], self.weights["C" + way]
            gx, gu, gc = np.zeros_like(self.weights["X" + way]), np.zeros_like(u), np.zeros_like(c)
            gh = np.zeros((len(codes), size), np.float32)
            for t, h, gates, update, candidate in reversed(both[way][1]):
                gh = gh + part[t]
                g_candidate = gh * update * (1 - candidate**2)
                g_reset_h = g_candidate @ c.T
                g_gates = np.concatenate([gh * (candidate - h) * (codes[:, t] < 256)[:, None], g_reset_h * h], axis=1)
                g_gates *= gates * (1 - gates)
                gc += (gates[:, size:] * h).T @ g_candidate
                gu += h.T @ g_gates
                np.add.at(gx, codes[:, t], np.concatenate([g_gates, g_candidate], axis=1))
                gh = gh * (1 - update) + g_reset_h * gates[:, size:] + g_gates @ u.T
            grads |= {"X" + way: gx, "U" + way: gu, "C" + way: gc}
        return float(loss), grads

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> None:
        """Adam on random batches, each language as often as the others."""
        rng = np.random.default_rng(seed)
        by_label = [np.flatnonzero(labels == i) for i in range(len(self.languages))]
        by_label = [rows for rows in by_label if len(rows)]
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(rows, -(-BATCH // len(by_label))) for rows in by_label])
            _, grads = self.gradients(codes[rows], labels[rows])
            rate = RATE * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.weights[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def byte_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Padded byte codes of the words' pieces, and each piece's word."""
    pieces = -(-(ends - starts) // SPAN)
    word = np.repeat(np.arange(len(starts)), pieces)
    first = np.cumsum(pieces) - pieces
    begin = starts[word] + SPAN * (np.arange(len(word)) - first[word])
    at = begin[:, None] + np.arange(SPAN)
    inside = at < ends[word][:, None]
    return np.where(inside, _FOLD[data[np.minimum(at, len(data) - 1)]], 256), word


def word_sums(network: Network, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the byte labels of each word."""
    out = np.zeros((len(starts), len(network.languages)), np.float32)
    codes, word = byte_codes(data, starts, ends)
    lengths = (codes < 256).sum(axis=1)
    order = np.argsort(lengths, kind="stable")
    for begin in range(0, len(order), 4096):
        rows = order[begin : begin + 4096]
        some = codes[rows][:, : lengths[rows[-1]]]
        np.add.at(out, word[rows], (network.label(some) * (some < 256).T[:, :, None]).sum(axis=0))
    return out


def train(docs: DataFrame, sample: int = SAMPLE, steps: int = STEPS) -> Network | None:
    """A network for the languages in ``lang``, from ``docs`` (doc_id, text, lang).

    It learns from about ``sample`` documents per language, chosen by a hash of
    their id.  None if no document has a language and a word.
    """
    docs = docs.where("lang is not null and text is not null")
    counts = {lang: n for lang, n in docs.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(int(min(1.0, sample / n) * 1_000_000))).otherwise(share)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).select("lang", "text").toArrow()
    languages = sorted(counts)
    all_codes, all_labels = [], []
    for batch in chunks(iter(chosen.to_batches())):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, first = word_spans(data, offsets)
        if len(starts):
            codes, word = byte_codes(data, starts, ends)
            texts = np.searchsorted(first, word, side="right") - 1
            all_codes.append(codes.astype(np.int16))
            all_labels.append(np.array([languages.index(x) for x in batch.column("lang").to_pylist()])[texts])
    if not all_codes:
        return None
    network = Network(languages)
    network.fit(np.concatenate(all_codes), np.concatenate(all_labels), steps)
    return network


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])
    found = letters[offsets[1:]] > letters[offsets[:-1]]
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode(errors="replace")))
    return found


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the mean probability of that language.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, the given
    language too.  A text that is null or has no letter is ``und`` with score 0,
    as is every text if there was nothing to learn from.  Repeated rows are
    labelled each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = np.empty(0, np.uint64), np.empty((0, len(network.languages) if network else 0), np.float32)
        for batch in chunks(batches, size=CHUNK):
            data, offsets = text_bytes(batch.column("text"))
            labels, scores = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            starts, ends, first = word_spans(data, offsets)
            if network and len(starts):
                words, at, inverse = np.unique(hash_spans(data, starts, ends, fold_case=True), return_index=True, return_inverse=True)
                place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                new = known[place] != words if len(known) else np.ones(len(words), dtype=bool)
                found = np.empty((len(words), sums.shape[1]), np.float32)
                found[~new] = sums[place[~new]] if len(known) else 0
                found[new] = word_sums(network, data, starts[at[new]], ends[at[new]])
                if len(known) + new.sum() > REMEMBERED:
                    known, sums = words, found
                else:
                    known, sums = np.concatenate([known, words[new]]), np.concatenate([sums, found[new]])
                    order = np.argsort(known)
                    known, sums = known[order], sums[order]
                text = np.repeat(np.arange(batch.num_rows), np.diff(first))
                totals = np.stack([np.bincount(text, found[inverse, i], batch.num_rows) for i in range(found.shape[1])], axis=1)
                best = totals.argmax(axis=1)
                shares = totals[np.arange(len(best)), best] / np.maximum(totals.sum(axis=1), 1e-9)
                sure = _has_letter(data, offsets)
                labels[sure] = np.array(network.languages, object)[best[sure]]
                scores[sure] = np.clip(shares[sure], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(labels, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"]
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
