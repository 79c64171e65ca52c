"""Near-duplicate documents: an exact n-gram Jaccard join by parity sketches.

A document is its set of word shingles.  Two sets with a high enough Jaccard
similarity differ in at most D shingles, where D follows from their sizes.  A
parity sketch deals the shingles by hash into more than D parts and XORs the hashes
in each; one differing shingle changes one part, so a similar pair differs in D
parts at most.  All parts have one order, those with the most shingles first.  The
first part on which a pair agrees has at most D others before it in either set, so
the first D + 1 parts of every set are its join keys, per band of set sizes.  No
similar pair is without a common key, whatever its texts are.

1. Equal sets become one: all copies of a text share a set id.
2. Sets that agree in a key are candidates.  Each key carries a short bit sketch
   of its set; per key, sets are tied if their sketches are close, directly or
   through others, and the tied sets form clusters.  So pages of one template,
   which agree in some parts by chance, don't end up in one large cluster.
3. In a cluster, bit sketches, whose Hamming distance also is a lower bound of
   the difference, rule out most pairs; the rest are compared exactly.  A pair
   that is already connected needs no comparison, and only links that connect
   something are returned.  Large clusters are compared in blocks.

A short bit sketch can't tell many differing shingles.  Large sets are therefore cut
into slices by hash: of S slices, one at least has no more than D / S of the differing
shingles.  Each slice has its own parts, keys and bit sketch.

There are more parts than keys, so that those with few shingles, where unrelated texts
would meet, are seldom keys.  Sets so small that similar ones differ in one shingle at
most have other keys: the parity of the whole set and that of the set without each one
of its shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.blocks import BLOCK_SCHEMA, map_buckets, n_buckets, pack_blocks
from storelens.llm.components import connected_components
from storelens.llm.storage import stored
from storelens.llm.textbytes import chunks, hash_spans, mix, ngram_hashes, text_bytes, word_spans

#: Parts for each key.
PARTS_PER_KEY = 1.35
#: Sets of one block; two blocks are compared in one task.
BLOCK_SETS = 4096
#: The bit sketch beside a key: 64-bit words, and how many differing shingles it can tell well.
SKETCH = ["w0", "w1", "w2"]
SLICE_DIFFERENT = 36
KEY = np.dtype([("key", "<u8"), ("set", "<i8"), *((w, "<u8") for w in SKETCH), ("most", "u1")])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The distinct n-word shingles of each text, as sorted hashes.  A text with
    fewer words is one shingle; one without words has none.  A-Z equal a-z."""
    starts, ends, first = word_spans(data, offsets)
    words = hash_spans(data, starts, ends, fold_case=True)
    grams = ngram_hashes(words, n)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= n:
            yield np.unique(grams[begin : end - n + 1])
        else:
            yield ngram_hashes(words[begin:end], end - begin) if end > begin else grams[:0]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


class Similarity:
    """The threshold num / den and what it means for sets of given sizes."""

    def __init__(self, num: int, den: int, exact: bool = True):
        """``exact`` makes no difference: no similar pair is missed either way."""
        self.num, self.den = num, den
        self.edges = [1]

    def most_different(self, a, b):
        """Shingles in which similar sets of sizes a and b differ at most."""
        return (a + b) * (self.den - self.num) // (self.den + self.num)

    def similar(self, common: int, a: int, b: int) -> bool:
        return self.den * common >= self.num * (a + b - common)

    @lru_cache(maxsize=1 << 16)
    def schemes(self, size: int) -> list[tuple[int, int, int, int]]:
        """How a set is cut for its own band of sizes, and for the band below if a
        similar set can lie there: the band, its slices, the parts of a slice (0: the
        set without each one of its shingles) and the shingles in which a slice differs at most."""
        while self.edges[-1] <= size:
            low = self.edges[-1]
            self.edges.append(max(low + 1, low * self.den * self.den // (self.num * self.num)))
        band = next(i for i in range(len(self.edges) - 1, -1, -1) if self.edges[i] <= size)
        out = []
        for i in (band, band - 1):
            if i < 0:
                continue
            largest = self.edges[i + 1] - 1
            if i < band and size * self.num > largest * self.den:
                continue
            different = self.most_different(size, size * self.den // self.num if i == band else largest)
            most = self.most_different(largest, largest * self.den // self.num)
            if different:
                slices = -(-most // SLICE_DIFFERENT)
                parts = math.ceil(PARTS_PER_KEY * (most // slices + 1)) if most > 1 else 0
                out.append((i, slices, parts, different // slices))
        return out


def sketch_keys(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Join keys of a set: hashes of the first parts of its parity sketches."""
    out = [np.empty(0, KEY)]
    mixed = np.sort(mix(shingles))
    bits = 64 * len(SKETCH)
    for band, slices, parts, different in similarity.schemes(len(shingles)):
        if parts:
            # In order of the hashes, the shingles of a part are neighbours.
            part = ((mixed >> np.uint64(32)) * np.uint64(slices * parts) >> np.uint64(32)).astype(np.int64)
            sizes = np.bincount(part, minlength=slices * parts)
            used = np.flatnonzero(sizes)
            parity = np.zeros(len(sizes), np.uint64)
            parity[used] = np.bitwise_xor.reduceat(mixed, np.cumsum(sizes)[used] - sizes[used])
            every = np.arange(len(sizes))
            keys = mix(parity + mix(every.astype(np.uint64) + np.uint64(band << 32)))
            first = np.lexsort((keys, -sizes, every // parts)).reshape(slices, parts)[:, : different + 1]
            keys, own_slice = keys[first.ravel()], np.repeat(np.arange(slices), different + 1)
            bit = part // parts * bits + (mixed % np.uint64(bits)).astype(np.int64)
        else:
            whole = np.bitwise_xor.reduce(mixed)
            keys = mix(np.append(whole ^ mixed, whole) + np.uint64(band))
            own_slice = np.zeros(len(keys), np.int64)
            bit = (mixed % np.uint64(bits)).astype(np.int64)
        flips = np.bincount(bit, minlength=slices * bits) & 1
        sketches = np.packbits(flips.astype(np.uint8)).view(np.uint64).reshape(slices, -1)
        entries = np.empty(len(keys), KEY)
        for word, column in zip(SKETCH, sketches[own_slice].T):
            entries[word] = column
        entries["key"], entries["set"], entries["most"] = keys, set_id(shingles), different
        out.append(entries)
    return np.concatenate(out)


def _distinct(entries: np.ndarray) -> np.ndarray:
    """Each key of a set once, however many copies of its text there are."""
    entries = entries[np.lexsort((entries["set"], entries["key"]))]
    new = (entries["key"][1:] != entries["key"][:-1]) | (entries["set"][1:] != entries["set"][:-1])
    return entries[np.concatenate([[True], new])]


def _close(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the sketches beside two keys are those of sets that may be similar."""
    distance = sum(np.bitwise_count(some[word] ^ others[word]) for word in SKETCH)
    return distance <= np.minimum(some["most"], others["most"])


def _representatives(entries: np.ndarray) -> np.ndarray:
    """For each set of one key, the position of one that it is tied to."""
    label = np.arange(len(entries))
    for i in range(len(entries) - 1):
        others = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        close = others[_close(entries[i], entries[others])]
        if len(close):
            label[np.isin(label, label[close])] = label[i]
            if (label == label[0]).all():
                break
    return label


def _shared_keys(entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Ties the sets that share a key and have close sketches, directly or through others."""
    entries = _distinct(entries)
    keys = entries["key"]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(begins, len(keys)))
    tied_to = np.repeat(begins, sizes)
    close = _close(entries, entries[tied_to])
    tied_to[~close] = np.flatnonzero(~close)
    # Only where three or more sets share a key can some be tied through others.
    for g in np.flatnonzero((sizes > 2) & ~np.logical_and.reduceat(close, begins)):
        own = slice(begins[g], begins[g] + sizes[g])
        tied_to[own] = begins[g] + _representatives(entries[own])
    pairs = np.rec.fromarrays([entries["set"], entries["set"][tied_to]], dtype=[("a", "<i8"), ("b", "<i8")])
    pairs = pairs[pairs["a"] != pairs["b"]]
    pairs = pairs[np.lexsort((pairs["b"], pairs["a"]))]
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
    yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[c])) for c in "ab"], names=["a", "b"])


def find_links(ids: np.ndarray, sets: list[np.ndarray], similarity: Similarity) -> list[tuple[int, int]]:
    """Links that connect all similar sets, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sets, sizes = ids[order], [sets[i] for i in order], sizes[order]
    bits = 1 << min(16, max(9, int(sizes[-1]).bit_length() + 1))
    sketches = np.empty((len(sets), bits // 64), np.uint64)
    for i, s in enumerate(sets):
        flips = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        sketches[i] = np.packbits(flips.astype(np.uint8)).view(np.uint64)
    group = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        last = int(np.searchsorted(sizes, sizes[i] * similarity.den // similarity.num, side="right"))
        others = i + 1 + np.flatnonzero(group[i + 1 : last] != group[i])
        if not len(others):
            continue
        distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        for j in others[distance <= similarity.most_different(sizes[i], sizes[others])].tolist():
            if group[i] == group[j]:
                continue
            at = np.minimum(np.searchsorted(sets[j], sets[i]), len(sets[j]) - 1)
            if similarity.similar(int((sets[j][at] == sets[i]).sum()), len(sets[i]), len(sets[j])):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def similar_groups(docs: DataFrame, n: int = 5, num: int = 80, den: int = 100, exact: bool = True) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that is
    reachable through documents whose sets have a similarity of num / den or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document
    without words, or with a null text, has no shingles and only itself.
    Repeated rows stay, with the same result each.  ``exact`` makes no difference:
    no link is missed either way.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    similarity = Similarity(num, den, exact)
    buckets = n_buckets(docs)

    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids, sizes = [], []
            for doc_id, s in zip(batch.column("doc_id").to_pylist(), shingle_sets(*text_bytes(batch.column("text")), n)):
                sizes.append(len(s))
                ids.append(set_id(s if len(s) else np.array([doc_id or 0], np.int64).view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], names=["doc_id", "n_shingles", "set"]
            )

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> Iterator[np.ndarray]:
            for batch in chunks(batches):
                for s in shingle_sets(*text_bytes(batch.column("text")), n):
                    if len(s):
                        yield sketch_keys(s, similarity)

        return pack_blocks(entries(), buckets, _distinct)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((c, i, j, s, t) for b in batches for c, i, j, s, t in zip(*(col.to_pylist() for col in b.columns)))
        links: list[tuple[int, int]] = []
        for _, cluster in groupby(rows, key=lambda r: r[:3]):
            _, _, _, ids, texts = zip(*cluster)
            sets = list(shingle_sets(*text_bytes(pa.array(texts, pa.large_string())), n))
            links += find_links(np.array(ids, np.int64), sets, similarity)
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    named = stored(docs.mapInArrow(name_sets, "doc_id long, n_shingles long, set long"), "sets")
    candidates = map_buckets(docs.mapInArrow(keys, BLOCK_SCHEMA), KEY, _shared_keys, "a long, b long")
    clusters = stored(connected_components(candidates), "clusters")

    first = named.groupBy("set").agg(F.min("doc_id").alias("first_doc"))
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own),
            lambda other: F.struct(F.least(other, own).alias("i"), F.greatest(other, own).alias("j")),
        )
    )
    members = (
        clusters.withColumnRenamed("node", "set").join(blocks, "component").join(first, "set")
        .select("component", "set", F.col("first_doc").alias("doc_id"), F.explode(pairs).alias("p"))
    )
    texts = docs.join(members, "doc_id").select("component", "p.i", "p.j", "set", "text")
    links = texts.repartition(buckets, "component", "i", "j").sortWithinPartitions("component", "i", "j")
    groups = connected_components(links.mapInArrow(compare, "a long, b long"))

    in_group = groups.join(first, groups.node == first.set)
    smallest = in_group.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = in_group.join(smallest, "component").select("set", "component_id")
    labels = first.join(labels, "set", "left").select("set", F.coalesce("component_id", "first_doc").alias("component_id"))
    return named.join(labels, "set").select("doc_id", "n_shingles", "component_id")
