"""Collocations against a plain count of all word sequences."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storelens.llm import collocations
from tests.conftest import sf_dir

SCHEMA = "text string, lang string, word string, f string, n string"


def plain_phrases(rows, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(zip(*(words[i:] for i in range(n))))
    out = []
    for lang, f in counts.items():
        found, longer = [], Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (longer[phrase] and 100 * longer[phrase] >= 50 * a and len(phrase) == 2):
                score, k = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_sample_tables_match_a_plain_count(spark, name):
    docs = spark.read.parquet(f"{sf_dir(name)}/documents.parquet")
    found = sorted(map(tuple, collocations.collocations(docs).collect()))
    assert found and found == plain_phrases([(r.text, r.lang) for r in docs.collect()])


def test_odd_texts_ties_and_repeats_match_a_plain_count(spark):
    made = [("New York city\tnew york, the NEW YORK\x0bway. É é é é", "en"), ("a b " * 40, None), ("a b a c " * 9, "und"), (None, "en")]
    made += [("", "de"), (" \t.,;", "fr"), ("z" * 100_000 + " y", "en"), ("one two three. " * 12, ""), ("tie one tie two. " * 10, "xx")]
    rows = [row for row in made for _ in range(10)]
    docs = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == plain_phrases(rows)
    assert sorted(map(tuple, collocations.collocations(docs, top=3).collect())) == plain_phrases(rows, top=3)


def test_automata_read_and_unite_what_their_shards_hold():
    rng = np.random.default_rng(2)
    expected, automata = Counter(), []
    for _ in range(4):
        symbols = rng.integers(1, 12, 500).astype(np.uint64) << np.uint64(50)
        places = np.cumsum(rng.integers(1, 8, 500) // 6 + 1)
        near = [*(np.diff(places) == 1), False, False]
        for i in range(499):
            if near[i]:
                expected[int(symbols[i]), int(symbols[i + 1]), int(symbols[i + 2]) if near[i + 1] else 0] += 1
        # Cut as a very long text would be, with two words beyond what a part owns.
        for begin in range(0, 500, 98):
            automata.append([a for _, a in collocations.build(symbols[begin : begin + 100], places[begin : begin + 100], 98, 3)])
    whole = collocations.unite([a for part in automata for a in part])
    paths = zip(np.repeat(whole.first, whole.arcs), np.repeat(whole.second, whole.arcs), whole.third, whole.weight)
    assert {(int(a), int(b), int(c)): int(f) for a, b, c, f in paths} == expected
    assert int(whole.pair_counts().sum()) == sum(expected.values())


def test_no_texts_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
