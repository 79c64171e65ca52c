"""A word trigram model with interpolated, modified Kneser-Ney smoothing.

Spark counts the words, word pairs and word triples of all training texts.  The
counts are stored as sorted hash arrays in the shared folder, by ranges of
hashes, and the tasks that score texts map those files into memory.  Neither the
driver nor any one task ever holds the model.

Tokens are the words of a text, A-Z as a-z, and one end.  A pair's key joins 32
bits of each word's hash, a triple's key 40 bits of the two words before and 24
of the last, so that a context's continuations lie side by side; the plain word
counts have 64-bit keys.

p(w | uv) = (c(uvw) - D(c(uvw))) / c(uv) + g(uv) p(w | v)
p(w | v)  = (m(vw) - E(m(vw))) / m(v) + h(v) p(w)
p(w)      = (m(w) - F(m(w))) / M + k / (V + 1)

c counts triples, m(vw) the different words before vw, m(w) those before w, M all
different pairs; the discounts D, E and F follow from how many counts are 1, 2, 3
and 4; g, h and k share out what the discounts take.  No word stands before the
start of a text, so pairs with the start count as often as they occur.  A model
of order 2 ends at pairs and counts how often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.blocks import BLOCK_SCHEMA, count_keys, map_buckets, n_buckets, pack_blocks
from storelens.llm.hash_tables import local_path, look_up, look_up_prefix, table_values, write_table
from storelens.llm.storage import fresh_folder, shuffles_freed, stored
from storelens.llm.textbytes import chunks, hash_spans, mix, text_bytes, word_spans

COUNT = np.dtype([("key", "<u8"), ("count", "<u4")])
#: ``rest`` has the bits of the last two words that the key leaves out.
TRIPLE = np.dtype([("key", "<u8"), ("rest", "<u4"), ("count", "<u4")])
END, START = mix(np.array([1, 2], np.uint64))
#: Tokens whose counts a task adds up before the shuffle.
GATHERED = 1 << 21
_STATS = "total long, ones long, twos long, threes long, fours long, more long"
_HIGH = np.uint64(32)
_BYTE, _THREE_BYTES = np.uint64(8), np.uint64(24)
#: Low bits of a key that stand for the last word.
LAST_WORD = {"pairs": _HIGH, "triples": _THREE_BYTES}
#: Counts from here on are in a table of their own; the others take one byte.
MANY = 255
#: Contexts with more continuations than this have their sums stored.
FEW = 8


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens and the index of each text's first one."""
    starts, ends, first = word_spans(data, offsets)
    texts = len(offsets) - 1
    out = np.full(len(starts) + texts, END)
    first = first + np.arange(texts + 1)
    inside = np.ones(len(out), dtype=bool)
    inside[first[1:] - 1] = False
    out[inside] = hash_spans(data, starts, ends, fold_case=True)
    return out, first


def _before(words: np.ndarray, first: np.ndarray, distance: int) -> np.ndarray:
    """The upper half of the hash of the word so many places before each token."""
    before = np.full_like(words, START)
    before[distance:] = words[:-distance]
    for i in range(distance):
        at = first[:-1] + i
        before[at[at < len(words)]] = START
    return before >> _HIGH


def pairs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it."""
    return _before(words, first, 1) << _HIGH | words >> _HIGH


def triples(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each token with the two before it, as entries with a count of 1."""
    u, v, w = _before(words, first, 2), _before(words, first, 1), words >> _HIGH
    out = np.empty(len(words), TRIPLE)
    # The upper half mixes both words, so that no frequent word fills a bucket.
    out["key"] = (u + np.uint64(3) * v) << _HIGH | v >> _THREE_BYTES << _THREE_BYTES | w >> _BYTE
    out["rest"] = (v << _BYTE | w & np.uint64(0xFF)) & np.uint64(0xFFFFFFFF)
    out["count"] = 1
    return out


def last_pairs(entries: np.ndarray) -> np.ndarray:
    """Key of the last two words of each triple."""
    key, rest = entries["key"], entries["rest"].astype(np.uint64)
    v = (key >> _THREE_BYTES & np.uint64(0xFF)) << _THREE_BYTES | rest >> _BYTE
    return v << _HIGH | (key & np.uint64(0xFFFFFF)) << _BYTE | rest & np.uint64(0xFF)


def _entries(keys: np.ndarray, counts: np.ndarray | int = 1) -> np.ndarray:
    out = np.empty(len(keys), COUNT)
    out["key"], out["count"] = keys, counts
    return count_keys(out)


def _stats(counts: np.ndarray) -> list[int]:
    kinds = np.bincount(np.minimum(counts, 5), minlength=6)
    return [int(counts.sum()), *kinds[1:].tolist()]


def _row(stats: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([s], pa.int64()) for s in stats], names=[field.split()[0] for field in _STATS.split(", ")])


def _total(stats: DataFrame) -> dict[str, int]:
    names = [field.split()[0] for field in _STATS.split(", ")]
    row = stats.agg(*(F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names)).first()
    return row.asDict()


def discounts(stats: dict[str, int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (max(stats[n], 1) for n in ("ones", "twos", "threes", "fours"))
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.1 * i), 0.9 * i) for i, d in enumerate(found, 1))])


def _write_grams(folder: str, name: str, keys: np.ndarray, counts: np.ndarray, buckets: int) -> None:
    """Stores pairs or triples, and of each context the sum of its counts and how many are 1, 2 and more."""
    write_table(folder, name, keys, np.minimum(counts, MANY).astype(np.uint8), buckets)
    many = counts >= MANY
    write_table(folder, f"{name}-many", keys[many], counts[many], buckets)
    context = keys >> LAST_WORD[name]
    begins = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
    sums = np.stack([np.add.reduceat(k, begins, dtype=np.int64) for k in (counts, counts == 1, counts == 2, counts >= 3)], axis=1)
    # Few and small counts are as quickly added up from the table itself.
    large = (sums[:, 1:].sum(axis=1) > FEW) | (sums[:, 0] >= MANY)
    write_table(folder, f"{name}-contexts", context[begins[large]] << LAST_WORD[name], sums[large], buckets)


def _gram_stats(spark: SparkSession, folder: str, name: str, buckets: int) -> dict[str, int]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket in batch.column("id").to_pylist():
                yield _row(_stats(table_values(folder, name, bucket)))

    return _total(spark.range(buckets).mapInArrow(read, _STATS))


class Model:
    """Where the counts are and what all tasks need besides."""

    def __init__(self, folder: str, buckets: int, order: int, words: dict[str, int], grams: dict[str, dict[str, int]], before: dict[str, int]):
        self.folder, self.buckets, self.order = folder, buckets, order
        self.n_tokens = words["total"]
        self.n_words = sum(words[n] for n in ("ones", "twos", "threes", "fours", "more"))
        self.discounts, self.word_discounts = {name: discounts(stats) for name, stats in grams.items()}, discounts(before)
        self.n_pairs = before["total"]
        kinds = np.array([before["ones"], before["twos"], before["threes"] + before["fours"] + before["more"]])
        self.n_followers = int(kinds.sum())
        self.left_over = float(kinds @ self.word_discounts[1:]) / self.n_pairs if self.n_pairs else 1.0

    def word_probability(self, low: np.ndarray) -> np.ndarray:
        """p(w) for keys of words (upper half of their hashes)."""
        m = look_up(self.folder, "before", low, self.buckets)
        taken = self.word_discounts[np.minimum(m, 3)]
        return (m - taken) / max(self.n_pairs, 1) + self.left_over / (self.n_followers + 1)

    def _interpolated(self, name: str, keys: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """The probabilities by pairs or triples, given those by the shorter context."""
        taken, bits = self.discounts[name], LAST_WORD[name]
        count = look_up(self.folder, name, keys, self.buckets)
        many = np.flatnonzero(count == MANY)
        count[many] = look_up(self.folder, f"{name}-many", keys[many], self.buckets)
        context = look_up(self.folder, f"{name}-contexts", keys >> bits << bits, self.buckets, width=4)
        small = np.flatnonzero(context[:, 0] == 0)
        counts = look_up_prefix(self.folder, name, keys[small], bits, self.buckets, FEW)
        context[small] = np.stack([k.sum(axis=1) for k in (counts, counts == 1, counts == 2, counts >= 3)], axis=1)
        total = np.maximum(context[:, 0], 1)
        rest = np.where(context[:, 0] > 0, context[:, 1:] @ taken[1:] / total, 1.0)
        return (count - taken[np.minimum(count, 3)]) / total + rest * lower

    def log10(self, pairs: np.ndarray, triples: np.ndarray | None = None) -> np.ndarray:
        """log10 p(w | v) for keys of pairs, or p(w | uv) with those of the triples that end in them."""
        found = self._interpolated("pairs", pairs, self.word_probability(pairs << _HIGH))
        return np.log10(found if triples is None else self._interpolated("triples", triples, found))


def train(docs: DataFrame, order: int = 3) -> Model:
    """Counts the texts of ``docs`` (column text) and stores the model.  ``order`` is
    the number of words in the longest counted sequence, 2 or 3."""
    if order not in (2, 3):
        raise ValueError(f"order must be 2 or 3, not {order}")
    buckets = n_buckets(docs)
    folder = local_path(fresh_folder(docs.sparkSession, "language-model"))
    docs = docs.select("text")

    def counted(entries_of) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = (count_keys(entries_of(*tokens(*text_bytes(b.column("text"))))) for b in chunks(batches))
            return pack_blocks(found, buckets, count_keys, GATHERED)

        return docs.mapInArrow(count, BLOCK_SCHEMA)

    def store_triples(entries: np.ndarray) -> Iterator[pa.RecordBatch]:
        entries = count_keys(entries)
        _write_grams(folder, "triples", np.ascontiguousarray(entries["key"]), np.ascontiguousarray(entries["count"]), buckets)
        ends = _entries(last_pairs(entries), np.where(last_pairs(entries) >> _HIGH == START >> _HIGH, entries["count"], 1))
        yield from pack_blocks(iter([ends]), buckets, size=1)

    def store_pairs(entries: np.ndarray) -> Iterator[pa.RecordBatch]:
        entries = count_keys(entries)
        keys = np.ascontiguousarray(entries["key"])
        _write_grams(folder, "pairs", keys, np.ascontiguousarray(entries["count"]), buckets)
        yield from pack_blocks(iter([_entries(keys << _HIGH)]), buckets, size=1)

    def store(name: str):
        def write(entries: np.ndarray) -> Iterator[pa.RecordBatch]:
            entries = count_keys(entries)
            write_table(folder, name, entries["key"], entries["count"], buckets)
            yield _row(_stats(entries["count"]))

        return write

    with shuffles_freed(docs.sparkSession):
        words = _total(map_buckets(counted(lambda words, first: _entries(words)), COUNT, store("words"), _STATS))
        if order == 3:
            found = stored(map_buckets(counted(triples), TRIPLE, store_triples, BLOCK_SCHEMA), "last-pairs")
        else:
            found = counted(lambda words, first: _entries(pairs(words, first)))
        before = _total(map_buckets(map_buckets(found, COUNT, store_pairs, BLOCK_SCHEMA), COUNT, store("before"), _STATS))
        grams = {name: _gram_stats(docs.sparkSession, folder, name, buckets) for name in ("pairs", "triples")[: order - 1]}
    return Model(folder, buckets, order, words, grams, before)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Every text's tokens and log10 probabilities.

    ``docs`` has ``doc_id``, ``held_out`` and ``text``; other columns are
    ignored.  ``n_known`` tokens occur in the training texts.  ``base_score``
    is that of single words with one added to each count, ``score`` that of the
    model.  A null or empty text is one end.  Repeated rows are scored each.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, first = tokens(*text_bytes(batch.column("text")))
            counts = look_up(model.folder, "words", words, model.buckets)
            base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
            longest = np.ascontiguousarray(triples(words, first)["key"]) if model.order == 3 else None
            logs = model.log10(pairs(words, first), longest)
            columns = {
                "n_tokens": np.diff(first),
                "n_known": np.add.reduceat((counts > 0).astype(np.int64), first[:-1]),
                "train_tokens": np.full(batch.num_rows, model.n_tokens, np.int64),
                "base_score": np.add.reduceat(base, first[:-1]),
                "score": np.add.reduceat(logs, first[:-1]),
            }
            arrays = [batch.column("doc_id"), batch.column("held_out"), *map(pa.array, columns.values())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "held_out", *columns])

    return docs.selectExpr("cast(doc_id as long) doc_id", "held_out", "text").mapInArrow(
        score_batches,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
