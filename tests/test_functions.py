"""Column helpers and the distributed running total, against brute force."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.functions.cumulative import running_total_desc
from storelens.functions.joins import join_dimension
from storelens.functions.payload import amount_of, offer_id_of, plain_amount, plain_offer_id, wrapped_payload
from storelens.functions.rates import percent_half_up
from storelens.functions.text import strip_whitespace


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=30))
def test_percent_half_up_equals_exact_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(percent_half_up("a", "b")).collect()]
    expected = [
        None if b == 0 else float((Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        for a, b in pairs
    ]
    assert got == expected


def test_percent_half_up_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 16), (1, 3), (2, 3), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(percent_half_up("a", "b")).collect()] == [12.5, 6.25, 33.33, 66.67, None]


def _brute(values_by_group):
    out = {}
    for g, vals in values_by_group.items():
        total = sum(v for v in vals if v is not None)
        for i, v in enumerate(vals):
            if v is None:
                out[(g, i)] = (None, None)
            else:
                out[(g, i)] = (sum(w for w in vals if w is not None and w >= v), sum(w for w in vals if w == v))
        out[(g, "total")] = total
    return out


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_running_total_matches_brute_force(spark, buckets):
    import random

    rnd = random.Random(buckets)
    data = []
    groups = {}
    for g in ["x", "y", None]:
        vals = [rnd.choice([None, *range(0, 40)]) for _ in range(300)]
        groups[g] = vals
        data += [(g, i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(data, "g string, i int, v long")
    got = running_total_desc(df, "v", "v", ["g"], buckets=buckets).collect()
    ref = _brute(groups)
    for r in got:
        assert (r.running_total, r.tie_total) == ref[(r.g, r.i)], r
        if r.v is not None:
            assert r.group_total == ref[(r.g, "total")]


def test_running_total_without_groups_and_all_ties(spark):
    df = spark.createDataFrame([(5,), (2,), (2,), (1,)], "v long")
    got = sorted((r.v, r.running_total) for r in running_total_desc(df, "v", "v").collect())
    assert got == [(1, 10), (2, 9), (2, 9), (5, 5)]
    same = spark.createDataFrame([(3,)] * 50, "v long")
    assert {r.running_total for r in running_total_desc(same, "v", "v").collect()} == {150}


def test_strip_matches_python_strip(spark):
    # made-up strings padded with assorted white space
    samples = [" a ", "\tb\n", "　c ", "\x1cd\x1f", "e ", " f g ", "", "   ", "\x85h\x0b"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_whitespace(F.col("s"))).collect()]
    assert got == [s.strip() for s in samples]


def test_join_dimension_broadcasts_only_small_sides(spark):
    facts = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(10).withColumnRenamed("id", "k")
    small = join_dimension(facts, dim, "k", max_rows=10)
    large = join_dimension(facts, dim, "k", max_rows=5)
    assert small.count() == large.count() == 10
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString() or "broadcast" in small._jdf.queryExecution().optimizedPlan().toString().lower()


def test_join_with_a_large_dimension_does_not_sort_the_facts(spark):
    facts = spark.range(100).selectExpr("id % 10 AS k", "id AS v")
    dim = spark.range(10).selectExpr("id AS k", "id * 2 AS w")
    plan = join_dimension(facts, dim, "k", max_rows=5)._jdf.queryExecution().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_plain_payloads_read_as_the_parser_reads_them(spark):
    # made-up payloads: the first five are in the plain form
    texts = ["{'offer id': 'ab12'}", "{'offer_id': 'ab12', 'reward': 5}", "{'amount': 12.5}", "{'amount': 0}"]
    texts += ["{'amount': 123456789012345678.123456789012345678}"]
    others = ["{'offer id': ''}", "{'offer id': 'a\\u0062'}", "{'amount': 1e2}", "{'amount': -3.5}", "{'reward': 5}", "{}", "{'amount': 7}\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts + others)], "id int, value string")
    parsed = df.withColumn("_w", wrapped_payload(F.col("value"))).withColumn("payload", F.col("_w.payload"))
    columns = [plain_offer_id(F.col("value")), plain_amount(F.col("value")), offer_id_of(F.col("payload")), amount_of(F.col("payload"))]
    found = [tuple(row) for row in parsed.orderBy("id").select(*columns).collect()]
    assert all((offer, amount) == (o, a) for offer, amount, o, a in found[: len(texts)])
    assert all((offer, amount) == (None, None) for offer, amount, _, _ in found[len(texts) :])
