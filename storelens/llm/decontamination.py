"""Benchmark passages in documents, found by latent semantic retrieval.

1. One pass over all documents counts in how many of them each benchmark word
   occurs, which gives the words' weights (inverse document frequency).
2. A randomised singular value decomposition of the weighted benchmark passages
   gives a latent space.  Spark sums the products with the passages' matrix.
3. A second pass slides windows over every document, of several widths, so that
   short and long passages fill one of them.  A window whose words weigh too
   little to reach the cosine with any passage is passed over; the others are
   placed in the latent space, and passages with a high cosine are candidates.
4. A candidate counts if the longest common subsequence of words covers enough
   of the passage, or somewhat less together with the passage's answer, its
   last words.  So small changes of wording do not hide a passage.

The benchmark is a bounded set of queries: it is taken in blocks of passages,
each held against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.textbytes import chunks, hash_spans, text_bytes, word_spans

#: Passages that one pass over the documents looks for, about.
BLOCK = 4096
WINDOW, STRIDE = 48, 24
#: Ratio of one window's width to the next.
WIDER = 2.4
RANK, POWER_STEPS = 256, 2
MIN_COSINE = 0.6
#: Share of a passage's words, in order, that a document must repeat.
MIN_COVERED = 0.6
#: The same where the passage's answer is there too, and the answer's own share.
MIN_COVERED_WITH_ANSWER, MIN_ANSWER, ANSWER_WORDS = 0.5, 0.8, 8


def common_subsequence(passage: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, 64 words and more at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(passage)) - 1
    for word in text:
        matched = row & places.get(word, 0)
        row = (row + matched | row - matched) & full
    return len(passage) - row.bit_count()


def covered_share(passage: list[int], text: list[int]) -> float:
    """Share of the passage that the text repeats, 0 if too little.

    The words must stand together: in stretches half as long again as the
    passage, else common words from all over the text would add up."""
    if common_subsequence(passage, text) < MIN_COVERED_WITH_ANSWER * len(passage):
        return 0.0
    best, answer = 0.0, passage[-ANSWER_WORDS:]
    width, step = len(passage) + len(passage) // 2 + 1, max(1, len(passage) // 4)
    for start in range(0, max(1, len(text) - width + step), step):
        near = text[start : start + width]
        covered = common_subsequence(passage, near) / len(passage)
        if covered >= MIN_COVERED or (
            covered >= MIN_COVERED_WITH_ANSWER and common_subsequence(answer, near) >= MIN_ANSWER * len(answer)
        ):
            best = max(best, covered)
    return best


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words in lower case and the index of each text's first one."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first


def _places(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Index of each word in the vocabulary, -1 outside it."""
    ends = np.zeros(1 << 16, dtype=bool)
    ends[vocabulary & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(ends[words & np.uint64(0xFFFF)])  # spares most other words the search
    at = np.minimum(np.searchsorted(vocabulary, words[maybe]), len(vocabulary) - 1)
    out = np.full(len(words), -1)
    out[maybe] = np.where(vocabulary[at] == words[maybe], at, -1)
    return out


def word_weights(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Squared inverse document frequency of each word of the vocabulary, over all
    documents.  The square lets rare words decide, as common ones meet everywhere."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(len(vocabulary), np.int64), 0
        for batch in chunks(batches):
            words, first = _words(batch.column("text"))
            at = _places(vocabulary, words)
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))[at >= 0]
            seen = np.unique(text * len(vocabulary) + at[at >= 0])
            found += np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.flatnonzero(found), -1)), pa.array(np.append(found[found > 0], n))], names=["word", "n"]
        )

    counts = dict(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    n = counts.pop(-1, 0)
    weights = np.full(len(vocabulary), math.log(n + 2) ** 2)
    for word, found in counts.items():
        weights[word] = math.log((n + 2) / (found + 1)) ** 2
    return weights


def latent_space(passages: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Right singular vectors (words x rank) of the passages' tf-idf matrix A, by
    subspace iteration: Spark sums A'A Q over the passages, from a random Q on."""
    rank = min(rank, len(vocabulary))
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((len(vocabulary), rank)))[0]

    def multiply(basis: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                words, first = _words(batch.column("text"))
                at = _places(vocabulary, words)
                for begin, end in zip(first[:-1], first[1:]):
                    places, counts = np.unique(at[begin:end], return_counts=True)
                    row = counts * weights[places]
                    row = row / max(np.linalg.norm(row), 1e-12)
                    total[places] += np.outer(row, row @ basis[places])
            used = np.flatnonzero(np.abs(total).sum(axis=1))
            rows = [total[i].tobytes() for i in used]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(rows, pa.binary())], names=["word", "row"])

        return run

    for _ in range(POWER_STEPS):
        product = np.zeros_like(basis)
        for word, row in passages.select("text").mapInArrow(multiply(basis), "word long, row binary").toLocalIterator():
            product[word] += np.frombuffer(row)
        basis, values, _ = np.linalg.svd(product, full_matrices=False)
        basis = basis[:, values > 1e-9 * values[0]]
    return basis.astype(np.float32)


def window_sizes(shortest: int, longest: int) -> list[tuple[int, int]]:
    """Widths and strides of windows for passages of these lengths.  In a much wider
    window a passage's neighbours hide it, and a much narrower one holds too little of it."""
    sizes = [(WINDOW, STRIDE)]
    while sizes[0][0] > 1.4 * shortest:
        width = int(sizes[0][0] / WIDER)
        sizes.insert(0, (width, max(1, int(0.4 * width))))
    while 1.25 * sizes[-1][0] < longest:
        width = int(sizes[-1][0] * WIDER)
        sizes.append((width, int(0.4 * width)))
    return sizes


class Passages:
    """A block of benchmark passages in the latent space."""

    def __init__(self, ids: list[int], words: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray, space: np.ndarray):
        self.ids, self.words, self.vocabulary, self.weights = ids, [w.tolist() for w in words], vocabulary, weights
        self.projection = (space * weights[:, None]).astype(np.float32)
        vectors = np.stack([self.projection[_places(vocabulary, w)].sum(axis=0) for w in words])
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        self.windows = window_sizes(min(map(len, words)), max(map(len, words)))
        # A window with a cosine of c holds c * c of the passage's squared weight at least.
        self.least = MIN_COSINE**2 * min(float((weights[_places(vocabulary, w)] ** 2).sum()) for w in words)

    def _cosines(self, at: np.ndarray, begin: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
        """Cosine of each window with each passage; ``at`` has the words' places in the vocabulary."""
        spans = begin[:, None] + np.arange(width)
        places = np.where(spans < end[:, None], at[np.minimum(spans, len(at) - 1)], -1)
        rows, columns = np.nonzero(places >= 0)
        vectors = np.zeros((len(begin), self.projection.shape[1]), np.float32)
        used, starts = np.unique(rows, return_index=True)
        if len(used):
            vectors[used] = np.add.reduceat(self.projection[places[rows, columns]], starts, axis=0)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9) @ self.vectors.T

    def matches(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Text, passage and covered share of every passage found in the texts."""
        at = _places(self.vocabulary, words)
        weight = np.concatenate([[0.0], np.cumsum(np.where(at >= 0, self.weights[at] ** 2, 0.0))])
        hits: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for width, stride in self.windows:
            counts = np.maximum(1, -(-(np.diff(first) - width + stride) // stride)) * (np.diff(first) > 0)
            text = np.repeat(np.arange(len(counts)), counts)
            begin = first[text] + stride * (np.arange(len(text)) - (np.cumsum(counts) - counts)[text])
            end = np.minimum(begin + width, first[text + 1])
            heavy = np.flatnonzero(weight[end] - weight[begin] >= self.least)
            for some in np.array_split(heavy, max(1, len(heavy) * max(width, WINDOW) // (1024 * WINDOW))):
                for window, passage in zip(*np.nonzero(self._cosines(at, begin[some], end[some], width) >= MIN_COSINE)):
                    i = some[window]
                    hits.setdefault((int(text[i]), int(passage)), []).append((int(begin[i]), int(end[i])))
        for (doc, passage), windows in hits.items():
            wanted, best = self.words[passage], 0.0
            reach, done = len(wanted) + WINDOW, -1
            for start, end in sorted(windows, key=lambda w: (w[0], -w[1])):
                if end <= done:
                    continue  # inside an earlier window, whose span reaches as far
                low, high = max(first[doc], start - reach), min(first[doc + 1], end + reach)
                done = end
                span = words[low:high].tolist()
                if sum(map(set(span).__contains__, wanted)) < MIN_COVERED_WITH_ANSWER * len(wanted):
                    continue  # too few of its words, in any order
                best = max(best, covered_share(wanted, span))
            if best:
                yield doc, passage, best


def find_passages(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``item_id`` and ``covered``, the share of the passage's words, for
    every benchmark passage in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored.  Texts without words, or null, match nothing; an
    empty benchmark gives no rows.  Repeated documents and repeated passages
    are found each.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    benchmark = benchmark.selectExpr("cast(item_id as long) item_id", "text").where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    schema = "doc_id long, item_id long, covered double"
    blocks = -(-benchmark.count() // block)
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        rows = items.toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        words, first = _words(rows.column("text").combine_chunks())
        vocabulary = np.unique(words)
        weights = word_weights(docs, vocabulary)
        space = latent_space(items, vocabulary, weights)
        passages = Passages(
            rows.column("item_id").to_pylist(), [words[a:b] for a, b in zip(first[:-1], first[1:])], vocabulary, weights, space
        )
        found = found.unionByName(_search(docs, passages, schema))
    return found


def _search(docs: DataFrame, passages: Passages, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in chunks(batches):
            found = list(passages.matches(*_words(batch.column("text"))))
            if found:
                texts, items, covered = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(texts)), pa.array([passages.ids[i] for i in items], pa.int64()), pa.array(covered)],
                    names=["doc_id", "item_id", "covered"],
                )

    return docs.mapInArrow(search, schema)
