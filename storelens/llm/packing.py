"""Packing documents into fixed token windows, sum-of-squares style.

Full windows are cut off a long document first.  What remains is placed online
into the fill level that keeps the sum of squared counts of partly filled
windows smallest, which keeps the levels diverse, so that later pieces find a
window that they fill exactly.  Windows still open at the end of a partition
are joined and cut into full windows; the last rest is cut into windows whose
lengths are powers of two, so nothing is padded.

Every partition packs its own documents in one pass without a shuffle; open
windows are all that it keeps.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from storelens.llm.textbytes import chunks

WINDOW = 1024
END_ID = 0
#: Open windows at which a partition joins and cuts them.
MAX_OPEN = 8192
#: Rows in an output batch.
ROWS = 4096
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPECIAL = "<|endoftext|>"

SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"

_encodings: dict[str, object] = {}


def encoding(ranks_file: str):
    """The byte-level BPE of a rank file, loaded once per process."""
    if ranks_file not in _encodings:
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        _encodings[ranks_file] = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[ranks_file]


@lru_cache
def _tokenizer(ranks_file: str, special: bool):
    """The same vocabulary in the tokenizers library, from the file beside the ranks."""
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json")
    found.encode_special_tokens = not special
    return found


def encoder(ranks_file: str, special: bool = False) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids.  ``special`` makes the string of the special
    token its one id; otherwise it is ordinary text.

    The rank file's encoder is the fast one, but it gives up on a run of about a
    million blanks.  Such texts, and those with a special token, go through the
    tokenizers library."""
    fast = encoding(ranks_file).encode_to_numpy

    def encode(text: str) -> np.ndarray:
        if not (special and SPECIAL in text):
            try:
                return fast(text, allowed_special=set(), disallowed_special=())
            except ValueError:
                pass
        return np.array(_tokenizer(ranks_file, special).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) into windows and hands out
    each window as it fills."""

    def __init__(self, size: int = WINDOW, max_open: int = MAX_OPEN):
        self.size, self.max_open = size, max_open
        self.levels: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.n_open = 0
        # Change of the sum of squares when a window leaves or enters a level.
        self.leave = np.full(size, np.inf)
        self.leave[0] = 0
        self.enter = np.ones(size + 1)
        self.enter[size] = 0

    def _count(self, level: int) -> None:
        n = len(self.levels[level])
        self.leave[level] = 1 - 2 * n if n else np.inf
        self.enter[level] = 2 * n + 1

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[list[tuple]]:
        full = len(ids) - len(ids) % self.size
        for start in range(0, full, self.size):
            yield [(doc_id, start, ids[start : start + self.size], len(ids))]
        length = len(ids) - full
        if not length:
            return
        level = int(np.argmin(self.leave[: self.size - length + 1] + self.enter[length:]))
        window: list[tuple] = []
        if level:
            window = self.levels[level].pop()
            self.n_open -= 1
            self._count(level)
        window.append((doc_id, full, ids[full:].copy(), len(ids)))
        if level + length == self.size:
            yield window
            return
        self.levels[level + length].append(window)
        self.n_open += 1
        self._count(level + length)
        if self.n_open > self.max_open:
            yield from self.close()

    def close(self) -> Iterator[list[tuple]]:
        """Joins the open windows and cuts them anew; only the last rest gives
        shorter windows."""
        pieces = [piece for level in self.levels for window in level for piece in window]
        rest = sum(len(ids) for _, _, ids, _ in pieces)
        window: list[tuple] = []
        room = want = min(self.size, 1 << rest.bit_length() >> 1)
        for doc_id, start, ids, doc_tokens in pieces:
            while len(ids):
                window.append((doc_id, start, ids[:room], doc_tokens))
                start, taken, ids = start + len(ids[:room]), len(ids[:room]), ids[room:]
                room -= taken
                if not room:
                    yield window
                    rest -= want
                    window = []
                    room = want = min(self.size, 1 << rest.bit_length() >> 1)
        self.__init__(self.size, self.max_open)


def _pack_batches(batches: Iterator[pa.RecordBatch], ranks_file: str, size: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(ranks_file, special=True)
    packer = Packer(size)
    first = TaskContext.get().partitionId() << 40
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    rows: list[tuple] = []

    def windows() -> Iterator[list[tuple]]:
        for batch in chunks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text) if text else np.empty(0, np.uint32)
                yield from packer.add(doc_id, np.append(ids, END_ID).astype("<u4"))
        yield from packer.close()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(v, pa.binary() if n == "token_ids" else pa.int64()) for n, v in zip(names, zip(*rows))], names=names
        )

    for number, window in enumerate(windows()):
        offset = 0
        for doc_id, start, ids, doc_tokens in window:
            rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, first + number, offset))
            offset += len(ids)
        if len(rows) >= ROWS:
            yield batch_of(rows)
            rows = []
    if rows:
        yield batch_of(rows)


def pack(docs: DataFrame, ranks_file: str | None = None, size: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their place in a token window.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Each text
    is encoded whole and ends with the id 0, so a null or empty text gives that
    one id.  Every id lies in one piece; ``token_ids`` holds a piece's ids as
    little-endian unsigned 32-bit numbers, ``start`` the ids of its document
    before it and ``offset`` its place in window ``sequence_id``.  Repeated rows
    are packed each.
    """
    ranks_file = ranks_file or default_ranks()
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        lambda batches: _pack_batches(batches, ranks_file, size), SCHEMA
    )
