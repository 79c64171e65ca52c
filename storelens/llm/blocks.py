"""Shuffling packed arrays instead of single rows.

Joining or counting hundreds of hashes per document as rows would cost far more
than the hashes themselves.  Here a task packs its hashes into one binary block
per bucket of keys; Spark shuffles the blocks by bucket, and the task that gets
a bucket sorts its hashes as one array.  The number of buckets is the session's
number of shuffle partitions, so a bucket's share falls as that grows.

Entries are structured arrays with an unsigned 64-bit field ``key``, whose upper
half deals the buckets.  A block holds the first bytes of all entries, then all
second bytes and so on, compressed: the high bytes of sorted keys and of counts
hardly change, and those of words follow how often the words come.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "bucket int, block binary"
#: Entries that a task gathers before it packs them.
ENTRIES = 1 << 20


def n_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Each key's bucket; buckets are ranges of keys."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def to_bytes(entries: np.ndarray) -> bytes:
    return zstandard.compress(entries.view("u1").reshape(len(entries), -1).T.tobytes(), 1)


def from_bytes(block: bytes, dtype: np.dtype) -> np.ndarray:
    lanes = np.frombuffer(zstandard.decompress(block), "u1").reshape(dtype.itemsize, -1)
    return np.ascontiguousarray(lanes.T).view(dtype).reshape(-1)


def count_keys(entries: np.ndarray) -> np.ndarray:
    """One entry per key with the sum of its ``count``, sorted by key."""
    if not len(entries):
        return entries
    entries = entries[np.argsort(entries["key"], kind="stable")]
    begins = np.flatnonzero(np.concatenate([[True], entries["key"][1:] != entries["key"][:-1]]))
    out = entries[begins]
    out["count"] = np.add.reduceat(entries["count"].astype(np.int64), begins)
    return out


def pack_blocks(
    entries: Iterator[np.ndarray], buckets: int, combine: Callable[[np.ndarray], np.ndarray] | None = None, size: int = ENTRIES
) -> Iterator[pa.RecordBatch]:
    """Blocks of the entries; ``combine`` shortens what a task has gathered."""
    held: list[np.ndarray] = []
    count = 0

    def packed() -> pa.RecordBatch:
        everything = np.concatenate(held)
        held.clear()
        everything = combine(everything) if combine else everything
        bucket = bucket_of(everything["key"], buckets)
        everything = everything[np.argsort(bucket, kind="stable")]
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        begins = np.concatenate([[0], ends[:-1]])
        used = np.flatnonzero(ends > begins)
        blocks = [to_bytes(everything[begins[b] : ends[b]]) for b in used]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(blocks, pa.binary())], names=["bucket", "block"])

    for entry in entries:
        if len(entry):
            held.append(entry)
            count += len(entry)
        if count >= size:
            yield packed()
            count = 0
    if held:
        yield packed()


def map_buckets(
    blocks: DataFrame, dtype: np.dtype, function: Callable[[np.ndarray], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``function`` on all entries of each bucket, one bucket after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.Buffer]] = defaultdict(list)
        for batch in batches:
            for bucket, block in zip(batch.column("bucket").to_pylist(), batch.column("block")):
                held[bucket].append(block.as_buffer())
        while held:
            _, own = held.popitem()
            yield from function(np.concatenate([from_bytes(block, dtype) for block in own]))

    return blocks.repartition(n_buckets(blocks), "bucket").mapInArrow(run, schema)
