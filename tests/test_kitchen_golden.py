"""Cookware sales analyses on a hand-built table with hand-derived answers."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from storelens.operators import kitchen as K
from tests import fixtures


@pytest.fixture(scope="module")
def orders(spark):
    return fixtures.kitchen(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_valid_orders_keeps_every_row_with_an_id(orders):
    assert K.valid_orders(orders).count() == 8


def test_shipping_by_product_ignores_null_fees(orders):
    assert rows(K.shipping_by_product(orders)) == [
        ("Pot", D("210.00"), 52.5),
        ("Cup", D("90.00"), 90.0),
        ("Pan", D("60.00"), 60.0),
        ("Jar", D("50.00"), 50.0),
    ]


def test_units_and_revenue_by_product(orders):
    assert rows(K.units_by_product(orders)) == [
        ("Cup", "complete", 10),
        ("Pot", "complete", 6),
        ("Jar", "complete", 2),
        ("Pan", "complete", 1),
    ]
    assert rows(K.revenue_by_product(orders)) == [
        ("Pot", "complete", D("600.00")),
        ("Cup", "complete", D("200.00")),
        ("Jar", "complete", D("100.00")),
        ("Pan", "complete", D("100.00")),
    ]


def test_period_sales_includes_both_end_days(orders):
    assert rows(K.period_sales(orders)) == [(2, D("500.00"))]
    assert rows(K.period_sales(orders, "2024-01-01", "2024-12-31")) == [(0, None)]


def test_quarterly_sales_has_four_rows_and_matches_the_period(orders):
    got = rows(K.quarterly_sales(orders))
    assert got == [(1, 3, D("400.00")), (2, 0, None), (3, 1, D("100.00")), (4, 2, D("500.00"))]
    assert got[3][1:] == rows(K.period_sales(orders))[0]


def test_city_shipping_spread_and_ranking(orders):
    assert rows(K.city_shipping_spread(orders)) == [(60.0, 50.0, 10.0)]
    assert rows(K.city_shipping_ranking(orders)) == [("Bogor", 2, 60.0, 1), ("Depok", 4, 50.0, 2)]


def test_refund_share_uses_unit_price(orders):
    (refund, gross, pct), = rows(K.refund_share(orders))
    assert (refund, gross) == (D("100.00"), D("670.00"))
    assert pct == pytest.approx(14.925373, abs=1e-6)


def test_avg_quantity_by_product_threshold_is_inclusive(orders):
    assert rows(K.avg_quantity_by_product(orders, min_orders=3)) == [("Pot", "Cook", 2.0)]
    assert rows(K.avg_quantity_by_product(orders, min_orders=4)) == []


def test_peak_month_by_category(orders):
    assert rows(K.peak_month_by_category(orders)) == [("Cook", 1, D("400.00")), ("Table", 12, D("200.00"))]


def test_peak_month_ties_go_to_the_earlier_month(spark):
    rows_in = [
        ("1", fixtures.d("2025-03-05"), "A", "P", "C", "X", "complete", 1, D("1"), D("50"), D("1")),
        ("2", fixtures.d("2025-02-05"), "A", "P", "C", "X", "complete", 1, D("1"), D("50"), D("1")),
    ]
    df = spark.createDataFrame(rows_in, fixtures.KITCHEN_ORDERS)
    assert rows(K.peak_month_by_category(df)) == [("C", 2, D("50.00"))]


def test_pareto_keeps_shares_up_to_the_threshold_and_ties_share(orders):
    assert rows(K.pareto_products(orders)) == [("Cup", D("200.00"), 80.0), ("Pot", D("600.00"), 60.0)]
    assert rows(K.pareto_products(orders, threshold=90)) == rows(K.pareto_products(orders))
    assert rows(K.pareto_products(orders, threshold=50)) == []
    assert len(rows(K.pareto_products(orders, threshold=100))) == 4


def test_pareto_of_a_category_without_revenue_has_no_share(spark):
    free = ("1", None, "A", "Gift", "Free", "X", "complete", 1, D("0"), D("0"), D("0"))
    sold = ("2", None, "A", "Pot", "Pots", "X", "complete", 1, D("9"), D("9"), D("0"))
    names = [f.name for f in fixtures.KITCHEN_ORDERS.fields]
    df = spark.createDataFrame([free[: len(names)], sold[: len(names)]], fixtures.KITCHEN_ORDERS)
    got = rows(K.pareto_products_by_category(df, threshold=100).select("category_clean", "cumulative_percentage"))
    assert sorted(got) == [("Free", None), ("Pots", 100.0)]


def test_repeat_customers_counts_rows_not_orders(orders):
    assert rows(K.repeat_customers(orders, more_than=2)) == [("Ana", 3)]


def test_purchase_gaps(orders):
    (gap,), = rows(K.avg_purchase_gap(orders))
    assert gap == pytest.approx(101 / 3)
    assert rows(K.fastest_repeat_customer(orders)) == [("Ana", 5.0)]


def test_refund_rate_by_product(orders):
    assert rows(K.refund_rate_by_product(orders)) == [
        ("Pot", 1, 4, 25.0),
        ("Cup", 0, 1, 0.0),
        ("Jar", 0, 1, 0.0),
        ("Pan", 0, 2, 0.0),
        (None, 0, 0, None),
    ]


def test_recoverable_revenue(orders):
    assert rows(K.recoverable_revenue(orders)) == [("Pot", D("200.00"), 0.25, D("160.00"))]


def test_recoverable_revenue_exactly_at_target_is_left_out(spark):
    # refund 5 of total 100 is exactly the 5% target
    rows_in = [
        ("1", fixtures.d("2025-01-01"), "A", "P", "C", "X", "refund", 1, D("5"), D("5"), D("1")),
        ("2", fixtures.d("2025-01-01"), "A", "P", "C", "X", "complete", 1, D("95"), D("95"), D("1")),
    ]
    df = spark.createDataFrame(rows_in, fixtures.KITCHEN_ORDERS)
    assert rows(K.recoverable_revenue(df)) == []


def test_customer_profile_and_category_breakdowns(orders):
    profile = {r[0]: tuple(r[1:]) for r in K.customer_purchase_profile(orders).collect()}
    assert profile["Ana"] == (3, D("400.00"), fixtures.d("2025-01-01"), fixtures.d("2025-01-11"), 5.0)
    assert profile["Cy"][4] is None
    assert rows(K.refund_by_category(orders)) == [
        ("Cook", 6, 1, D("1000.00"), D("200.00"), 16.67),
        ("Table", 2, 0, D("300.00"), D("0.00"), 0.0),
    ]
    monthly = rows(K.category_monthly_revenue(orders))
    assert ("Cook", 1, 3, D("400.00")) in monthly and (None, None, 0, None) not in monthly


def test_empty_input_gives_the_documented_single_rows(spark):
    empty = spark.createDataFrame([], fixtures.KITCHEN_ORDERS)
    assert rows(K.period_sales(empty)) == [(0, None)]
    assert rows(K.avg_purchase_gap(empty)) == [(None,)]
    assert rows(K.city_shipping_spread(empty)) == [(None, None, None)]
    assert rows(K.refund_share(empty)) == [(D("0.00"), None, None)]
    assert rows(K.pareto_products(empty)) == []
    assert [r[1:] for r in rows(K.quarterly_sales(empty))] == [(0, None)] * 4


def test_repeat_gap_by_category_pools_gaps_within_each_category(spark):
    got = [tuple(r) for r in K.repeat_gap_by_category(fixtures.kitchen(spark)).collect()]
    # Cook: Ana 2025-01-01, 01-01, 01-11 (gaps 0 and 10); Ben has one Cook row.
    assert got == [("Cook", 1, 2, 5.0)]


def test_refund_rate_by_city_sets_refunds_beside_shipping(spark):
    got = {r["city_clean"]: r for r in K.refund_rate_by_city(fixtures.kitchen(spark)).collect()}
    assert set(got) == {"Depok", "Bogor"}
    assert (got["Depok"]["orders"], got["Depok"]["refunds"], got["Depok"]["refund_rate"]) == (4, 1, 25.0)
    assert got["Depok"]["avg_shipping"] == 50.0
    assert (got["Bogor"]["refunds"], got["Bogor"]["refund_rate"], got["Bogor"]["avg_shipping"]) == (0, 0.0, 60.0)


def test_refund_rate_by_product_and_city_splits_routes(spark):
    got = [tuple(r) for r in K.refund_rate_by_product_and_city(fixtures.kitchen(spark)).collect()]
    assert got[0] == ("Pot", "Depok", 3, 1, D("200.00"), 33.33)
    assert ("Pot", "Bogor", 1, 0, D("0.00"), 0.0) in got
    # Both Pan rows ship to Bogor; the Cup row has no city.
    assert ("Pan", "Bogor", 2, 0, D("0.00"), 0.0) in got
    assert len(got) == 4
