"""Hard negatives against scoring all rows with all anchors."""

from __future__ import annotations

import numpy as np
import pytest

from storelens.llm import hard_negatives
from tests.conftest import sf_dir

SCHEMA = "vec_id long, label int, embedding array<double>, slot string, score string, rank string"


def brute_force(rows, every=100, positives=5, negatives=10):
    kept = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    vectors = {r[0]: np.floor(256 * np.array(r[2], float)).astype(int) for r in kept}
    labels, out = {r[0]: r[1] for r in kept}, []
    for a in labels:
        if a % every:
            continue
        scores = sorted((-int(vectors[a] @ v), i) for i, v in vectors.items())
        own = [(-s, i) for s, i in scores if labels[i] == labels[a] and i != a][:positives]
        for best, p in own:
            fit = [(-s, i) for s, i in scores if labels[i] != labels[a] and 30 * best <= -100 * s <= 90 * best]
            out += [(a, p, rank, i, best, s) for rank, (s, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("name,block", [("odd", 8192), ("sf0.001", 2), ("sf0.1", 8192)])
def test_sample_tables_match_brute_force(spark, name, block):
    rows = spark.read.parquet(f"{sf_dir(name)}/embeddings.parquet").select("vec_id", "label", "embedding")
    found = sorted(map(tuple, hard_negatives.hard_negatives(rows, block=block).collect()))
    assert found and found == brute_force([tuple(r) for r in rows.collect()])


def test_ties_copies_clusters_and_odd_rows_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    made = [(i, int(i % 3), (centres[i % 6] * (1 + i % 2) + rng.normal(size=8) * 0.1).round(1).tolist()) for i in range(600)]
    made += [(600 + i, int(i % 2), [1.0] * 8) for i in range(400)]  # one vector a hundred times over
    made += [(1000, None, [1.0] * 8), (1100, 1, None), (1200, 1, [1.0, None] * 4), (1300, 2, [float("nan")] * 8)]
    made += [(1400, 1, [0.0] * 8), (1500, 1, [float("-inf")] * 8), (1600, 77, [-1.0] * 8), (-100, 2, [2.0] * 8)]
    rows = spark.createDataFrame([(*r, "x", "y", "z") for r in made], SCHEMA)
    found = sorted(map(tuple, hard_negatives.hard_negatives(rows, every=20).collect()))
    assert found == brute_force(made, every=20)


def test_walk_ends_early_and_misses_nothing(monkeypatch):
    rng = np.random.default_rng(5)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    rows = np.floor(rng.normal(size=(5000, 3)) * 256)
    vectors = np.floor((rng.normal(size=(20, 3)) * 0.02 + [1, 0, 0]) * 256)
    ids, labels, one = np.arange(5000), np.zeros(5000, int), np.ones((20, 1))
    seen = []
    anchors = hard_negatives.Anchors(
        np.arange(20) + 9000, np.zeros(20, int), vectors, np.inf * one, -np.inf * one, True, [np.arange(20)]
    )
    best = hard_negatives._best
    monkeypatch.setattr(hard_negatives, "_best", lambda *a: seen.append(1) or best(*a))
    anchor, _, found, _ = hard_negatives.walk(anchors, np.arange(20), ids, labels, rows, 10)
    scores = vectors @ rows.T
    for a in range(20):
        assert sorted(found[anchor == a]) == sorted(np.lexsort((ids, -scores[a]))[:10])
    assert len(seen) < 100  # of 313 steps


def test_no_anchors_and_empty_tables_give_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    lonely = spark.createDataFrame([(100, 1, [1.0], "", "", ""), (7, 2, [1.0], "", "", "")], SCHEMA)
    assert hard_negatives.hard_negatives(lonely).collect() == []
