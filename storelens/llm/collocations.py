"""Phrases whose words keep company more often than chance, mined per language.

The words of a text, A-Z as a-z, lie in pieces that end at punctuation and line
breaks; a phrase is two or three words in a row within a piece.

1. Words are counted as strings.  A word that is rarer than a phrase has to be
   is in no phrase, so it ends a piece, as far as a sieve of fixed size knows it.
2. Every task sorts the word sequences of its shard and builds a weighted acyclic
   automaton from them: a state for each pair of words, with an arc for each
   third word, weighted by how often it was read.  Automata travel in ranges of
   their two-word prefixes, hashed so that no frequent word fills a range, and a
   range's automata are united as they arrive, adding up weights.  A pair's count
   is the sum of its arcs, as an arc is also read where a piece ends.
3. Looking up a phrase's parts, which are words and pairs, composes the automaton
   with itself.  That is a join of the frequent sequences alone, and so is the
   choice of each phrase's weakest cut and of what longer phrases leave over.

Words are known by 64-bit hashes that include the language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.blocks import bucket_of, n_buckets
from storelens.llm.storage import stored
from storelens.llm.textbytes import chunks, hash_spans, mix, ngram_hashes, text_bytes, word_spans

#: Bytes of text that make one automaton.
SHARD_BYTES = 4 << 20
#: Words in a shard get numbers of so many bits, three of which fit 64.
ID_BITS = np.uint64(21)
SHARD_WORDS = (1 << 21) - 2
#: The sieve has 2 ** SIEVE_BITS bits (8 MB), whatever the number of frequent words.
SIEVE_BITS = 26
#: Prefix ranges for each shuffle partition: many small ones even out their sizes.
RANGES = 8
#: Arcs of a range that a task gathers before it unites their automata.
GATHERED = 1 << 19

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x20, 0x09]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """All words of some texts: where they are, in which text, and their hashes with
    the language.  Words that follow each other in a piece have places that do."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    symbols: np.ndarray
    places: np.ndarray


def read_words(batch: pa.RecordBatch) -> Words:
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, first = word_spans(data, offsets, SEPARATORS)
    text = np.repeat(np.arange(batch.num_rows), np.diff(first))
    names, bounds = text_bytes(batch.column("lang"))
    langs = hash_spans(names, bounds[:-1], bounds[1:])
    symbols = mix(hash_spans(data, starts, ends, fold_case=True) + np.uint64(3) * langs[text])
    places = np.arange(len(starts)) + text + np.searchsorted(np.flatnonzero(BREAKS[data]), starts)
    return Words(data, starts, ends, text, symbols, places)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``symbol`` and ``f``, how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=SHARD_BYTES):
            words = read_words(batch)
            symbols, at, counts = np.unique(words.symbols, return_index=True, return_counts=True)
            starts, lengths = words.starts[at], words.ends[at] - words.starts[at]
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            letters = LOWER[words.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]]
            strings = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
            columns = [batch.column("lang").take(pa.array(words.text[at])), strings, pa.array(symbols.view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "symbol", "f"])

    counts = docs.mapInArrow(count, "lang string, word string, symbol long, f long")
    return counts.groupBy("lang", "word", "symbol").agg(F.sum("f").alias("f"))


def word_sieve(words: DataFrame) -> np.ndarray:
    """Bits by the first bits of a symbol; a word whose bit is 0 is not in ``words``."""
    place = words.selectExpr(f"shiftrightunsigned(symbol, {64 - SIEVE_BITS}) place")
    rows = place.groupBy(F.expr("place div 8").alias("byte")).agg(F.expr("bit_or(shiftleft(1, cast(place % 8 as int)))").alias("bits"))
    rows = rows.selectExpr("cast(byte as int) byte", "cast(bits as short) bits").toArrow()
    sieve = np.zeros(1 << SIEVE_BITS - 3, np.uint8)
    sieve[rows.column("byte").to_numpy()] = rows.column("bits").to_numpy().astype(np.uint8)
    return sieve


def sifted(words: Words, sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and places of the words whose bit is 1."""
    place = words.symbols >> np.uint64(64 - SIEVE_BITS)
    known = sieve[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
    return words.symbols[known], words.places[known]


class Automaton(NamedTuple):
    """State i is reached by the words ``first[i]`` and ``second[i]`` and has
    ``arcs[i]`` arcs.  Arcs lie in the order of their states; each reads the word
    ``third``, or 0 where the piece ends, and was read ``weight`` times."""

    first: np.ndarray
    second: np.ndarray
    arcs: np.ndarray
    third: np.ndarray
    weight: np.ndarray

    def pair_counts(self) -> np.ndarray:
        begins = np.cumsum(self.arcs, dtype=np.int64) - self.arcs
        return np.add.reduceat(self.weight, begins, dtype=np.int64) if len(begins) else np.empty(0, np.int64)


AUTOMATON_TYPES = Automaton("<u8", "<u8", "<u4", "<u8", "<u4")
AUTOMATON_SCHEMA = "bucket int, " + ", ".join(f"{name} binary" for name in Automaton._fields)


def build(symbols: np.ndarray, places: np.ndarray, owned: int, buckets: int) -> Iterator[tuple[int, Automaton]]:
    """The automata of the sequences that begin at the first ``owned`` words, by
    ranges of prefixes."""
    alphabet, ids = np.unique(symbols, return_inverse=True)
    alphabet = np.concatenate([np.zeros(1, np.uint64), alphabet])
    first = ids.astype(np.uint64) + np.uint64(1)
    near = np.diff(places) == 1
    second, third = np.zeros_like(first), np.zeros_like(first)
    second[:-1] = first[1:] * near
    third[:-1] = second[1:] * near
    paths = (first << np.uint64(2) * ID_BITS | second << ID_BITS | third)[:owned]
    paths, weights = np.unique(paths[second[:owned] > 0], return_counts=True)
    low = np.uint64((1 << int(ID_BITS)) - 1)
    first, second, third = alphabet[paths >> np.uint64(2) * ID_BITS], alphabet[paths >> ID_BITS & low], alphabet[paths & low]
    bucket = bucket_of(mix(np.uint64(5) * first + second), buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for b, (begin, end) in enumerate(zip([0, *ends[:-1]], ends)):
        if end > begin:
            own = order[begin:end]
            yield b, _joined(first[own], second[own], third[own], weights[own])


def _joined(first: np.ndarray, second: np.ndarray, third: np.ndarray, weights: np.ndarray) -> Automaton:
    """The automaton of sorted sequences: equal prefixes share their state."""
    fresh = np.ones(len(first), dtype=bool)
    fresh[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    begins = np.flatnonzero(fresh)
    return Automaton(first[begins], second[begins], np.diff(begins, append=len(first)), third, weights)


def unite(automata: list[Automaton]) -> Automaton:
    """One automaton that reads what any of them reads, with the sums of the weights."""
    if len(automata) == 1:
        return automata[0]
    first = np.concatenate([np.repeat(a.first, a.arcs) for a in automata])
    second = np.concatenate([np.repeat(a.second, a.arcs) for a in automata])
    third = np.concatenate([a.third for a in automata])
    weight = np.concatenate([a.weight for a in automata]).astype(np.int64)
    order = np.lexsort((third, second, first))
    first, second, third = first[order], second[order], third[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1])
    begins = np.flatnonzero(fresh)
    return _joined(first[begins], second[begins], third[begins], np.add.reduceat(weight[order], begins))


def _frequent(whole: Automaton, least: int) -> pa.RecordBatch:
    """The pairs and triples that were read often."""
    counts = whole.pair_counts()
    pairs = np.flatnonzero(counts >= least)
    triples = np.flatnonzero((whole.weight >= least) & (whole.third > 0))
    state = np.repeat(np.arange(len(whole.arcs)), whole.arcs)[triples]
    columns = [
        np.concatenate([whole.first[pairs], whole.first[state]]).view(np.int64),
        np.concatenate([whole.second[pairs], whole.second[state]]).view(np.int64),
        np.concatenate([np.zeros(len(pairs), np.uint64), whole.third[triples]]).view(np.int64),
        np.concatenate([counts[pairs], whole.weight[triples]]).astype(np.int64),
    ]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["a", "b", "c", "f"])


def count_sequences(docs: DataFrame, sieve: np.ndarray, least: int) -> DataFrame:
    """Pairs (``c`` is 0) and triples of words by their symbols, with ``f``, their
    count, where it is ``least`` or more."""
    ranges = RANGES * n_buckets(docs)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=SHARD_BYTES):
            symbols, places = sifted(read_words(batch), sieve)
            for begin in range(0, len(symbols), SHARD_WORDS - 2):
                reach = slice(begin, begin + SHARD_WORDS)
                found = list(build(symbols[reach], places[reach], SHARD_WORDS - 2, ranges))
                if found:
                    numbers, automata = zip(*found)
                    columns = [
                        pa.array([part.astype(kind).tobytes() for part in parts], pa.binary())
                        for kind, parts in zip(AUTOMATON_TYPES, zip(*automata))
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *columns], names=["bucket", *Automaton._fields])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[Automaton]] = defaultdict(list)
        for batch in batches:
            for number, *parts in zip(batch.column("bucket").to_pylist(), *(batch.column(name) for name in Automaton._fields)):
                own = held[number]
                own.append(Automaton(*(np.frombuffer(part.as_buffer(), kind) for part, kind in zip(parts, AUTOMATON_TYPES))))
                if sum(len(a.third) for a in own[1:]) > GATHERED + len(own[0].third):
                    held[number] = [unite(own)]
        while held:
            yield _frequent(unite(held.popitem()[1]), least)

    blocks = docs.mapInArrow(shards, AUTOMATON_SCHEMA)
    return blocks.repartition(n_buckets(docs), "bucket").mapInArrow(merge, "a long, b long, c long, f long")


def scored_phrases(words: DataFrame, sequences: DataFrame) -> DataFrame:
    """``lang``, the symbols ``a``, ``b`` and ``c``, the count ``f``, and the counts ``l``
    and ``r`` of the parts and ``score`` of each phrase's weakest cut."""
    parts = words.selectExpr("symbol as x", "0L as y", "f", "lang").unionByName(
        sequences.where("c = 0").selectExpr("a as x", "b as y", "f", "cast(null as string) lang")
    )
    cuts = F.expr("""explode(if(c = 0,
        array(struct(1 k, a lx, 0L ly, b rx, 0L ry)),
        array(struct(1 k, a lx, 0L ly, b rx, c ry), struct(2 k, a lx, b ly, c rx, 0L ry)))) cut""")
    cut = sequences.select("*", cuts).select("a", "b", "c", "f", "cut.*")
    left = parts.selectExpr("x as lx", "y as ly", "f as l", "lang")
    right = parts.selectExpr("x as rx", "y as ry", "f as r")
    score = "cast(f as decimal(18)) * cast(f as decimal(18)) * 1000000BD div (cast(l as decimal(18)) * cast(r as decimal(18)))"
    scored = cut.join(left, ["lx", "ly"]).join(right, ["rx", "ry"]).withColumn("score", F.expr(score))
    weakest = scored.groupBy("a", "b", "c", "f").agg(F.max("lang").alias("lang"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "a", "b", "c", "f", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, share: int = 50) -> DataFrame:
    """The ``top`` phrases of each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A null text is
    empty, a null language is ``und``.  Phrases occur ``least`` times or more, within
    pieces and overlaps included.  Returns ``lang``, ``rank`` from 1, ``phrase``, its
    count ``a``, the counts ``l`` and ``r`` of the two parts at the cut with the lowest
    ``score``, floor(1000000 a a / (l r)), and ``n``, the language's words.  Phrases go
    by score, count and the phrase itself.  One that lies in a longer phrase with
    ``share`` percent of its count or more is left out.  Repeated rows count each;
    without texts there are no rows.
    """
    docs = docs.selectExpr("coalesce(lang, 'und') lang", "text")
    every = stored(count_words(docs), "words")
    words = every.where(F.col("f") >= least)
    sequences = stored(count_sequences(docs, word_sieve(words), least), "word-sequences")

    inside = sequences.where("c <> 0").select(F.expr("explode(array(struct(a, b), struct(b as a, c as b))) pair"), "f")
    longer = inside.groupBy("pair.a", "pair.b").agg(F.max("f").alias("longer")).withColumn("c", F.lit(0).cast("long"))
    phrases = scored_phrases(words, sequences).join(longer, ["a", "b", "c"], "left")
    phrases = phrases.where(F.expr(f"longer is null or 100 * longer < {share} * f"))

    # Words are looked up for the best phrases only, all that tie with the last one included.
    # Each part of a language drops its own losers first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("f")]
    part = F.pmod(F.xxhash64("a", "b", "c"), F.lit(n_buckets(docs)))
    best = phrases.withColumn("part", part)
    for group in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.rank().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    spelled = best.select("*", F.expr("posexplode(filter(array(a, b, c), s -> s <> 0)) as (at, symbol)"))
    spelled = spelled.join(words.select("symbol", "word"), "symbol").groupBy("lang", "a", "b", "c", "f", "l", "r", "score")
    spelled = spelled.agg(F.expr("array_join(transform(array_sort(collect_list(struct(at, word))), w -> w.word), ' ')").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    totals = every.groupBy("lang").agg(F.sum("f").alias("n"))
    ranked = spelled.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score")
