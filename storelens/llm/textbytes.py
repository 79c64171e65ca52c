"""Words, lines and their hashes straight from Arrow's UTF-8 buffers.

Text operators see millions of words per task.  Splitting and hashing them one
by one in Python would dominate the run, so these helpers treat a whole column
of texts as one byte array with document offsets and work on all words at once.
Chunks are bounded in bytes, so memory follows the chunk and the longest single
text, not the partition.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes are 64 bits: a polynomial over randomised
byte values, then a finaliser.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_BASE_INVERSE, _BLOCK)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each text begins; the last
    offset is the end.  A null text is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts take about ``size`` bytes, one row at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are ordered and don't overlap.
    ``fold_case`` hashes A-Z as a-z."""
    table = _BYTE_FOLDED if fold_case else _BYTE
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(int(np.searchsorted(ends, base + _BLOCK - 1, side="right")), first + 1)
        size = int(ends[last - 1]) - base
        up, down = (_UP, _DOWN) if size < _BLOCK else (_powers(_BASE, size + 1), _powers(_BASE_INVERSE, size + 1))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[data[base : base + size]] * up[:size], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word
    (one more entry than texts).  ``separators`` tells for each byte if it ends words."""
    n = len(data)
    if n == 0:
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = np.ones(n + 2, dtype=bool)
    space[1:-1] = separators[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    inside = ~space[1:-1]
    starts = np.flatnonzero(inside & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (space[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; shorter by n - 1 than ``words``."""
    size = len(words) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total = words[:size].copy()
    for i in range(1, n):
        total *= np.uint64(_BASE)
        total += words[i : i + size]
    return mix(total)


def code_points(data: np.ndarray) -> np.ndarray:
    """Code points before each byte; one more entry than bytes."""
    out = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out
