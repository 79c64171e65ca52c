"""Even shards by histogram sort.

Documents are ordered by a key that starts with a hash of their text, so equal
texts lie side by side and the order is otherwise random.  The boundaries
between shards come from exact byte counts: each pass counts the bytes below a
set of candidate keys in every partition, and new candidates narrow the range
around each wanted boundary until one is close enough.  The documents then move
once, straight to their place.

A boundary falls between different texts if that is close enough; only a group
of copies too large for that is cut, by a hash of the document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored

#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Largest distance of a boundary from its place, as a share of a shard.
TOLERANCE = 0.01
#: Candidate keys per boundary and pass.
PROBES = 63
#: Bytes that one task sorts at most, unless a single key holds more.
RANGE_BYTES = 256 << 20
#: Low bits of the key that tell copies of one text apart.
COPY_BITS = 24
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def _key(doc_id, text):
    low = (1 << COPY_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def _histogram(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each probe; the last entry is everything."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bytes, n_rows = (np.zeros(len(probes) + 1, np.int64) for _ in range(2))
        for batch in batches:
            place = np.searchsorted(probes, batch.column("key").to_numpy(), side="right")
            np.add.at(n_bytes, place, batch.column("size").to_numpy())
            n_rows += np.bincount(place, minlength=len(n_rows))
        used = np.flatnonzero(n_rows)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, n_bytes[used], n_rows[used])], names=["i", "b", "n"])

    found = keys.mapInArrow(count, "i long, b long, n long").groupBy("i").agg(F.sum("b"), F.sum("n")).collect()
    n_bytes, n_rows = (np.zeros(len(probes) + 1, np.int64) for _ in range(2))
    for i, b, n in found:
        n_bytes[i], n_rows[i] = b, n
    return np.cumsum(n_bytes), np.cumsum(n_rows)


def _narrow(keys: DataFrame, cuts: list[dict], unit: int, close: float) -> None:
    """Moves each cut's range (lo, hi] towards the key below which its target of
    bytes lies, in steps of ``unit``, until an end is close enough."""
    open_cuts = [c for c in cuts if not c["done"]]
    while open_cuts:
        probes = set()
        for c in open_cuts:
            units = (c["hi"] - c["lo"]) // unit
            probes |= {c["lo"] + units * i // (PROBES + 1) * unit for i in range(1, PROBES + 1)} | {c["lo"], c["hi"]}
        probes = np.array(sorted(probes), dtype=np.int64)
        below, rows = _histogram(keys, probes)
        for c in open_cuts:
            i = int(np.searchsorted(below[:-1], c["target"], side="right"))
            lo = max(i - 1, int(np.searchsorted(probes, c["lo"])))
            hi = min(lo + 1, int(np.searchsorted(probes, c["hi"])))
            c["lo"], c["hi"] = int(probes[lo]), int(probes[hi])
            near = min((lo, hi), key=lambda x: abs(int(below[x]) - c["target"]))
            c["cut"], c["off"] = int(probes[near]), abs(int(below[near]) - c["target"])
            c["done"] = c["off"] <= close / 100 or c["hi"] - c["lo"] <= unit or rows[hi] - rows[lo] <= 1
        open_cuts = [c for c in open_cuts if not c["done"]]


def find_cuts(keys: DataFrame, total: int, parts: int, close: float) -> np.ndarray:
    """Keys that part the bytes of ``keys`` (key, size) into equal parts."""
    lowest = _LOWEST
    cuts = [{"target": total * i // parts, "lo": lowest, "hi": _HIGHEST & ~((1 << COPY_BITS) - 1), "done": False} for i in range(1, parts)]
    _narrow(keys, cuts, 1 << COPY_BITS, close)
    for c in cuts:  # a group of copies that is too large stays open
        c["done"] = c["off"] <= close
        if not c["done"]:
            c["hi"] = max(c["hi"], c["lo"] + (1 << COPY_BITS) - 1)
    _narrow(keys, cuts, 1, close)
    return np.maximum.accumulate(np.array([c["cut"] for c in cuts], dtype=np.int64)) if cuts else np.empty(0, np.int64)


def shard(docs: DataFrame, shards: int = 40, tolerance: float = TOLERANCE, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All documents with ``size`` (bytes of the text plus 16), ``shard`` and
    ``slot``, their place in it from 0 without gaps.

    ``docs`` has ``doc_id`` and ``text``; other columns stay, but for any named
    size, shard or slot, which these replace.  A null text has no bytes and
    lies with the other null texts.  Repeated rows are placed each.  Shards
    differ by about ``tolerance``, or by one document where documents are larger
    than that; with fewer documents than shards, some stay empty.
    """
    placed = docs.withColumns(
        {"size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES, "_key": _key(F.col("doc_id"), F.col("text"))}
    )
    keys = stored(placed.selectExpr("_key as key", "size"), "shard-keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    per_shard = max(1, -(-total // (shards * range_bytes)))  # ranges that one shard is sorted in
    cuts = find_cuts(keys, total, shards * per_shard, tolerance * total / (shards * per_shard))
    before = np.concatenate([[0], _histogram(keys, cuts)[1][:-1]]) if len(cuts) else np.zeros(1, np.int64)
    first_rows = before - before[np.arange(len(before)) // per_shard * per_shard]

    @F.pandas_udf("long")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), side="right"))

    @F.pandas_udf("long")
    def rows_before(part: pd.Series) -> pd.Series:
        return pd.Series(first_rows[part.to_numpy()])

    ranges = placed.withColumn("_range", range_of("_key")).repartition(shards * per_shard, "_range")
    ordered = Window.partitionBy("_range").orderBy("_key", "doc_id")
    return (
        ranges.withColumn("slot", F.row_number().over(ordered).cast("long") - 1)
        .withColumn("shard", F.floor(F.col("_range") / per_shard).cast("int"))
        .withColumn("slot", F.col("slot") + (rows_before("_range") if per_shard > 1 else F.lit(0)))
        .drop("_key", "_range")
    )
