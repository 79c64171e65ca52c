"""Token counts that follow edits without encoding a text anew.

A document is cut into leaves of some hundred characters at places that no token
can span: before a single space between two other characters, and between a
letter and a digit, mark or sign, so that texts without spaces have places too.  A segment tree over the
leaves holds characters and tokens of every subtree.  An edit descends to the
leaves that it touches; only they are encoded again, with as many neighbours as
it takes to have such a place on either side, and the sums above are updated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.packing import default_ranks, encoder
from storelens.llm.textbytes import chunks

LEAF_CHARS = 256
#: A leaf that has grown to this is cut anew, with the whole tree.
MAX_LEAF_CHARS = 16 * LEAF_CHARS
_CUT = regex.compile(r"(?<=\S) (?=\S)|(?<=\p{L})(?=[^\s\p{L}])")


def leaves(text: str, size: int = LEAF_CHARS) -> Iterator[str]:
    begin = 0
    while begin < len(text):
        cut = _CUT.search(text, begin + size)
        end = cut.start() if cut else len(text)
        yield text[begin:end]
        begin = end


class TokenTree:
    """A text with the token counts of its parts.  Node i has the children 2i and
    2i + 1; the leaves are the last ``width`` nodes."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count = count
        self.encoded_chars = 0
        self._build(text)

    def _build(self, text: str) -> None:
        self.texts = list(leaves(text)) or [""]
        self.width = 1 << (len(self.texts) - 1).bit_length()
        self.texts += [""] * (self.width - len(self.texts))
        self.chars, self.tokens = [0] * 2 * self.width, [0] * 2 * self.width
        for i in range(self.width):
            self._encode(i)
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _encode(self, leaf: int) -> None:
        text = self.texts[leaf]
        self.encoded_chars += len(text)
        self.chars[self.width + leaf] = len(text)
        self.tokens[self.width + leaf] = self.count(text) if text else 0

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.texts)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf with the character at ``position`` and its place in there."""
        node = 1
        while node < self.width:
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node - self.width, position

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Puts ``replacement`` in place of the characters from start to end; both
        are moved into the text if they lie outside."""
        length = self.chars[1]
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first, at = self._leaf_at(min(start, max(length - 1, 0)))
        at += start - min(start, max(length - 1, 0))
        last, to = self._leaf_at(min(end, max(length - 1, 0)))
        to += end - min(end, max(length - 1, 0))
        text = self.texts[first][:at] + replacement + self.texts[last][to:]
        # Neighbours join until a cut at either side is one that no token can span.
        while first and not self._cuts(self.texts[first - 1], text):
            first -= 1
            text = self.texts[first] + text
        while last + 1 < self.width and not self._cuts(text, self.texts[last + 1]):
            last += 1
            text += self.texts[last]
        if len(text) > MAX_LEAF_CHARS:
            self._build("".join([*self.texts[:first], text, *self.texts[last + 1 :]]))
            return
        self.texts[first : last + 1] = [text] + [""] * (last - first)
        for leaf in range(first, last + 1):
            self._encode(leaf)
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2

    @staticmethod
    def _cuts(left: str, right: str) -> bool:
        return bool(left and _CUT.match(left[-1] + right[:2], 1))


def count_edited(docs: DataFrame, edits: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Tokens of every document before and after its edits.

    ``docs`` has ``doc_id`` and ``text``; ``edits`` has ``doc_id``, ``step``,
    ``start``, ``end`` (characters of the text as it is at that step) and
    ``replacement``.  Other columns are ignored.  Edits go by step, ties by
    place; null places are 0 and null replacements empty.  A null text is
    empty.  Documents without edits keep their count; edits of unknown documents
    do nothing.  Repeated rows get the same edits each.  ``encoded_chars`` were
    encoded for the edits.
    """
    ranks_file = ranks_file or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file)
        for batch in chunks(batches):
            rows = []
            for doc_id, text, changes in zip(*(column.to_pylist() for column in batch.columns)):
                tree = TokenTree(text, lambda part: len(encode(part)))
                before, tree.encoded_chars = tree.n_tokens, 0
                for change in changes or ():
                    tree.edit(change["start"], change["end"], change["replacement"])
                rows.append((doc_id, before, tree.n_tokens, tree.chars[1], tree.encoded_chars))
            names = ["doc_id", "n_tokens_before", "n_tokens", "n_chars", "encoded_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=names)

    change = F.struct(
        "step",
        F.coalesce("start", F.lit(0)).cast("long").alias("start"),
        F.coalesce("end", "start", F.lit(0)).cast("long").alias("end"),
        F.coalesce("replacement", F.lit("")).alias("replacement"),
    )
    by_doc = edits.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.sort_array(F.collect_list(change)).alias("edits"))
    return (
        docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
        .join(by_doc, "doc_id", "left")
        .select("doc_id", "text", "edits")
        .mapInArrow(run, "doc_id long, n_tokens_before long, n_tokens long, n_chars long, encoded_chars long")
    )
