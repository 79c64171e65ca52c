"""Loyalty programme preparation and analyses on hand-built tables."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from storelens.functions import bands
from storelens.operators import rewards as R
from tests import fixtures


@pytest.fixture(scope="module")
def tables(spark):
    return fixtures.events(spark), fixtures.customers(spark), fixtures.offers(spark)


@pytest.fixture(scope="module")
def clean(tables):
    return R.clean_events(*tables)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_enrichment_drops_unknown_members_and_keeps_unknown_offers(tables):
    enriched = R.enrich_events(*tables)
    assert enriched.count() == 14
    assert enriched.where("offer_id = 'zz'").count() == 1
    assert enriched.where("offer_id = 'zz' AND offer_type IS NULL").count() == 1
    assert enriched.columns == R.ENRICHED_COLUMNS


def test_reward_comes_from_the_catalogue_not_the_payload(tables):
    (reward,), = rows(R.enrich_events(*tables).where("event = 'offer completed' AND offer_id = 'b'").select("reward").limit(1))
    assert reward == 5
    assert rows(R.enrich_events(*tables).where("offer_id = 'd'").select("reward", "difficulty")) == [(2, 10)]


def test_duplicate_report_uses_four_keys(tables):
    events, customers, _ = tables
    assert sorted(rows(R.duplicate_events(events, customers)), key=str) == sorted(
        [(7, "transaction", "c1", None, 2), (12, "offer completed", "c2", "b", 2)], key=str
    )


def test_dedupe_keeps_same_time_purchases_of_different_amounts(tables, clean):
    assert R.dedupe_events(*tables).count() == 13
    assert clean.count() == 13
    amounts = sorted(r[0] for r in clean.where("customer_id = 'c1' AND time = 7 AND event = 'transaction'").select("amount").collect())
    assert amounts == [D("2.25"), D("5.5")]


def test_null_rules(tables, clean):
    assert R.customer_events_at(R.dedupe_events(*tables), "c2", 12).count() == 1
    missing = R.missing_gender_events(R.dedupe_events(*tables))
    assert rows(missing.select("customer_id", "age")) == [("c3", 118)]
    assert R.missing_gender_events(clean).count() == 0
    assert rows(clean.where("customer_id = 'c3'").select("gender", "age")) == [("Unknown", None)]


def test_dedupe_is_idempotent(tables, clean):
    again = R.clean_events(*tables).distinct()
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_offer_counts_and_rates(clean):
    assert sorted(rows(R.completed_offers_by_type(clean)), key=str) == sorted([("bogo", 1), (None, 1)], key=str)
    assert rows(R.offer_completion_rate(clean)) == [
        ("bogo", 1, 2, 50.0),
        ("discount", 0, 1, 0.0),
        ("informational", 0, 1, 0.0),
    ]


def test_completions_without_receipts_sort_first(spark):
    ev = fixtures.events(spark, [("c1", "offer completed", "{'offer_id': 'd'}", 3), ("c1", "offer received", "{'offer id': 'b'}", 1)])
    clean = R.clean_events(ev, fixtures.customers(spark), fixtures.offers(spark))
    assert rows(R.offer_completion_rate(clean)) == [("discount", 1, 0, None), ("bogo", 0, 1, 0.0)]


def test_post_view_pairs_count_each_view(clean):
    assert rows(R.post_view_transactions(clean)) == [(1, 4)]
    assert rows(R.post_view_transactions(clean, horizon=0)) == [(1, 2)]
    assert rows(R.post_view_transactions(clean, horizon=2)) == [(1, 5)]
    assert rows(R.post_view_transactions(clean, offer_type="bogo")) == [(0, 0)]
    assert rows(R.post_view_transactions_by_type(clean)) == [("informational", 1, 4)]


def test_post_view_pairs_match_a_brute_force_self_join(clean):
    for horizon in range(0, 4):
        views = [r for r in clean.collect() if r.event == "offer viewed" and r.offer_type == "informational"]
        txs = [r for r in clean.collect() if r.event == "transaction"]
        pairs = [(v, t) for v in views for t in txs if v.customer_id == t.customer_id and v.time <= t.time <= v.time + horizon]
        expected = (len({t.customer_id for _, t in pairs}), len(pairs))
        assert rows(R.post_view_transactions(clean, horizon=horizon)) == [expected]


def test_segments(spark, clean):
    segs = {r[0]: (r[1], r[2]) for r in R.customer_segments(fixtures.customers(spark)).collect()}
    assert segs == {
        "c1": (bands.AGE_GEN_Z, bands.INCOME_LOWER),
        "c2": (bands.AGE_BOOMER, bands.INCOME_UPPER_MIDDLE),
        "c3": (bands.AGE_BOOMER, bands.INCOME_UPPER),
        "c4": (bands.AGE_MILLENNIAL, bands.INCOME_UPPER),
    }
    pareto = rows(R.loyal_segment_pareto(clean))
    assert sorted(pareto) == sorted(
        [
            (bands.AGE_GEN_Z, bands.INCOME_LOWER, 1, 33.33, 100.0),
            (bands.AGE_BOOMER, bands.INCOME_UPPER_MIDDLE, 1, 33.33, 100.0),
            (bands.AGE_MILLENNIAL, bands.INCOME_UPPER, 1, 33.33, 100.0),
        ]
    )
    assert rows(R.offer_success_by_segment(clean)) == [
        ("bogo", bands.AGE_BOOMER, bands.INCOME_UPPER_MIDDLE, 1),
        (None, bands.AGE_MILLENNIAL, bands.INCOME_UPPER, 1),
    ]


def test_band_edges(spark):
    ages = [28, 29, 40, 41, 56, 57, 118]
    incomes = [29999, 30000, 58020, 58021, 94000, 94001]
    cust = spark.createDataFrame(
        [(f"a{a}", 20170101, "F", a, 50000) for a in ages] + [(f"i{i}", 20170101, "F", 30, i) for i in incomes],
        fixtures.REWARD_CUSTOMERS,
    )
    segs = {r[0]: (r[1], r[2]) for r in R.customer_segments(cust).collect()}
    assert [segs[f"a{a}"][0] for a in ages] == [
        bands.AGE_GEN_Z, bands.AGE_MILLENNIAL, bands.AGE_MILLENNIAL, bands.AGE_GEN_X, bands.AGE_GEN_X,
        bands.AGE_BOOMER, bands.AGE_BOOMER,
    ]
    assert [segs[f"i{i}"][1] for i in incomes] == [
        bands.INCOME_LOWER, bands.INCOME_LOWER_MIDDLE, bands.INCOME_LOWER_MIDDLE, bands.INCOME_UPPER_MIDDLE,
        bands.INCOME_UPPER_MIDDLE, bands.INCOME_UPPER,
    ]


def test_member_summaries(tables, clean):
    summary = {r[0]: tuple(r[1:]) for r in R.customer_event_summary(clean).collect()}
    assert summary["c1"] == (2, 2, 0, 3, D("8.75"), 0, 9)
    assert summary["c2"] == (2, 0, 1, 0, D("0"), 0, 12)
    cohorts = {r[0]: tuple(r[1:]) for r in R.member_cohort_activity(R.customer_event_summary(clean), tables[1]).collect()}
    assert cohorts[2017] == (1, 1, 3, D("8.75"))
    assert cohorts[2018] == (1, 0, 0, D("0"))
    gender = {r[0]: (r[1], r[2]) for r in R.loyal_customers_by_gender(clean).collect()}
    assert gender == {"F": (1, 33.33), "M": (1, 33.33), "O": (1, 33.33)}


def test_unknown_reference_audit(tables):
    got = sorted(rows(R.unknown_reference_events(*tables)))
    assert got == [("unknown_customer", "transaction", 1), ("unknown_offer", "offer completed", 1)]


def test_bad_payloads_fail_the_job(spark):
    # made-up malformed payloads for the test
    broken = ["{'amount': }", "[1, 2]", "", "not json", None]
    trailing = ["{'amount': 1} junk", "{'amount': 1}}", "{'amount': 1}{'amount': 2}", "{'amount': 1, 'x': NaN}"]
    trailing += ["{'amount': 1}, 'end': 1, 'payload': {'amount': 2}", "{'amount': 1}, 'end': 1} junk", "{'amount': 1}, '\\u0065nd': 1} junk"]
    for bad in broken + trailing:
        ev = fixtures.events(spark, [("c1", "transaction", bad, 1)])
        with pytest.raises(Exception):
            R.parse_event_payload(ev).collect()


def test_payload_variants(spark):
    ev = fixtures.events(
        spark,
        [
            ("c1", "transaction", '{"amount": 12.340000001}', 1),
            ("c1", "transaction", "{'amount':7}", 2),
            ("c1", "offer viewed", "{'offer id':'b','offer id':'d'}", 3),
            ("c1", "offer completed", "{'offer_id': 'b', 'reward': 5}", 4),
            ("c1", "offer viewed", "{'offer id': 'legend', 'end': {'a': [1]}}", 5),
        ],
    )
    got = rows(R.parse_event_payload(ev).select("time", "offer_id", "amount").orderBy("time"))
    assert got == [(1, None, D("12.340000001")), (2, None, D("7")), (3, "d", None), (4, "b", None), (5, "legend", None)]


ATTRIBUTION_EXTRA = [
    # A view after the offer closed (received at 0, closes at 0 + 7 * 24).
    ("c2", "offer viewed", "{'offer id': 'b'}", 200),
    # A view with no receipt before it.
    ("c4", "offer viewed", "{'offer id': 'b'}", 3),
    # Purchases before the view, at the close hour and just after it.
    ("c2", "offer viewed", "{'offer id': 'd'}", 5),
    ("c2", "transaction", "{'amount': 1}", 4),
    ("c2", "transaction", "{'amount': 1}", 240),
    ("c2", "transaction", "{'amount': 1}", 241),
]


def test_offer_attribution_runs_from_view_to_offer_close(spark):
    events = fixtures.events(spark, fixtures.EVENT_ROWS + ATTRIBUTION_EXTRA)
    v = R.clean_events(events, fixtures.customers(spark), fixtures.offers(spark))
    got = rows(R.offer_attribution_by_duration(R.open_window_purchases(v)))
    assert got == [
        ("bogo", 2, 0, 0, 0),
        ("discount", 1, 1, 1, 1),
        # Two views of c1, each followed by three purchases within the window.
        ("informational", 2, 2, 6, 1),
    ]


def test_offer_reward_cost_counts_known_completions_once(clean):
    # c2's two identical completions collapse; the completion of an unknown
    # offer has no type.
    assert rows(R.offer_reward_cost_by_type(clean)) == [("bogo", 1, 5, 5, 100.0)]


def test_offer_window_spend_sums_purchases_per_open_view(spark):
    events = fixtures.events(spark, fixtures.EVENT_ROWS + ATTRIBUTION_EXTRA)
    v = R.clean_events(events, fixtures.customers(spark), fixtures.offers(spark))
    got = [(t, n, tx, float(spend)) for t, n, tx, spend in rows(R.offer_window_spend_by_type(R.open_window_purchases(v)))]
    # c1's two informational views each see 5.5 + 2.25 + 1; c2's discount view
    # sees only the purchase at its close hour.
    assert got == [("bogo", 0, 0, 0.0), ("discount", 1, 1, 1.0), ("informational", 2, 6, 17.5)]
