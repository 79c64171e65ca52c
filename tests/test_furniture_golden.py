"""Furniture cleaning and promotion analyses on a hand-built export."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest

from storelens.operators import furniture as Fu
from storelens.operators import quality
from tests import fixtures


@pytest.fixture(scope="module")
def raw(spark):
    return fixtures.furniture(spark)


@pytest.fixture(scope="module")
def prepared(raw):
    return Fu.prepare_orders(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_audits_before_cleaning(raw):
    assert rows(quality.duplicate_row_count(raw)) == [(1,)]
    assert rows(Fu.unknown_address_count(raw)) == [(3,)]


def test_cleaning_keeps_every_row(raw, prepared):
    assert prepared.count() == raw.count() == 7
    assert prepared.columns == raw.columns + ["city"]
    first = prepared.orderBy("order_id").first()
    assert first.sales_date == dt.datetime(2025, 1, 1, 10, 0, 0)
    assert sorted({r.city for r in prepared.collect()}) == ["Bekasi", "Bogor", "Depok", "Unknown"]


def test_profile_after_fill(raw):
    before = {r[0]: r[2] for r in quality.profile_columns(raw).collect()}
    after = {r[0]: (r[1], r[2], r[3]) for r in quality.profile_columns(Fu.parse_sales_date(Fu.fill_missing_address(raw))).collect()}
    assert before["shipping_address"] == 5
    assert after["shipping_address"] == ("string", 7, 7)
    assert after["sales_date"] == ("timestamp_ntz", 7, 7)
    assert after["discount"][0] == "decimal(18,4)"


def test_city_extraction_edge_cases(spark):
    # made-up addresses covering the dirty forms of the export
    addrs = [
        ("Jl. A No. 1, Beji, Depok", "Depok"),
        ("Bekasi", "Bekasi"),
        ("Jl. B, Bogor,", ""),
        ("Jl. C, Tangerang \t\n", "Tangerang"),
        ("Jl. D, Cluster E, Blok F, Kota Baru ", "Kota Baru"),
        ("Unknown", "Unknown"),
        ("Jl. E,　 Depok", "Depok"),
    ]
    df = spark.createDataFrame(
        [(f"F{i}", None, None, None, "completed", a, None, None, None, None) for i, (a, _) in enumerate(addrs)],
        fixtures.FURNITURE_ORDERS,
    )
    got = {r.shipping_address: r.city for r in Fu.extract_city(df).collect()}
    assert got == {a: a.split(",")[-1].strip() for a, _ in addrs}
    assert all(got[a] == c for a, c in addrs)


def test_bad_sales_date_fails(spark):
    bad = fixtures.FURNITURE_ROWS[:1] + [("FX", "2025-02-30 10:00:00", "S", "L", "completed", "X", D("1"), 1, D("0.1"), D("1"))]
    with pytest.raises(Exception):
        Fu.prepare_orders(fixtures.furniture(spark, bad)).collect()


def test_revenue_and_labels(prepared):
    assert rows(Fu.city_revenue_labels(prepared)) == [
        ("Depok", D("1350000000.00"), "Rp 1.35 Miliar"),
        ("Bogor", D("1125000.00"), "Rp 1.12 Juta"),
        ("Unknown", D("3800.00"), "Rp 3,800"),
        ("Bekasi", D("500.00"), "Rp 500"),
    ]


def test_label_rounding_matches_python_format(spark):
    from storelens.functions.text import rupiah_label
    from pyspark.sql import functions as F

    values = [0.0, 499.5, 500.5, 999999.5, 1e6, 1125000.0, 1135000.0, 2.5e9, 999_999_999.0, 1.005e12, 12345678.9]

    def expected(x):
        if x >= 1e9:
            return f"Rp {x / 1e9:.2f} Miliar"
        if x >= 1e6:
            return f"Rp {x / 1e6:.2f} Juta"
        return f"Rp {x:,.0f}"

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(rupiah_label(F.col("x"))).collect()]
    assert got == [expected(v) for v in values]


def test_promotion_summaries(prepared):
    promo = Fu.promo_orders(prepared)
    assert promo.count() == 5
    summary = rows(Fu.promo_product_summary(prepared))
    assert [r[:2] for r in summary] == [("Sofa", D("1350000000.00")), ("Desk", D("1125000.00")), ("Lamp", D("3800.00"))]
    assert summary[2][2] == pytest.approx(0.7 / 3) and summary[2][3] == 2.0
    assert rows(Fu.top_promo_products(prepared, n=2)) == summary[:2]
    split = {r[0]: r[1:3] for r in rows(Fu.promo_vs_full_price(prepared))}
    assert split == {True: (5, D("1351128800.00")), False: (1, D("500.00"))}


def test_box_plot_statistics(prepared):
    got = {r[0]: tuple(r[1:]) for r in Fu.discount_distribution(prepared).collect()}
    n, q1, med, q3, wl, wh, out = got["Living"]
    assert (n, out) == (4, 1)
    assert (q1, med, q3) == pytest.approx((0.1, 0.1, 0.2))
    assert (wl, wh) == pytest.approx((0.1, 0.2))
    assert got["Office"] == (1, 0.1, 0.1, 0.1, 0.1, 0.1, 0)


def _box_reference(values):
    v = np.sort(np.asarray(values, dtype=float))
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    wl = min(v[v >= lo].min(), q1)
    wh = max(v[v <= hi].max(), q3)
    return len(v), q1, med, q3, wl, wh, int(((v < lo) | (v > hi)).sum())


def test_box_plot_matches_numpy_on_random_discounts(spark):
    rng = np.random.default_rng(3)
    rows_in = []
    for cat in ["A", "B", "C"]:
        for i in range(int(rng.integers(1, 60))):
            disc = D(str(round(float(rng.choice([0.05, 0.1, 0.1, 0.1, 0.15, 0.2, 0.5])), 4)))
            rows_in.append((f"{cat}{i}", "2025-01-01 00:00:00", "P", cat, "completed", "X", D("10"), 1, disc, D("9")))
    df = Fu.prepare_orders(fixtures.furniture(spark, rows_in))
    got = {r[0]: tuple(r[1:]) for r in Fu.discount_distribution(df).collect()}
    for cat in ["A", "B", "C"]:
        values = [float(r[8]) for r in rows_in if r[3] == cat]
        assert got[cat] == pytest.approx(_box_reference(values))


def test_correlation_and_fit_match_numpy(spark):
    rng = np.random.default_rng(5)
    price = rng.integers(1000, 100000, 200)
    sales = price * rng.integers(1, 5, 200) * 0.9
    rows_in = [
        (f"F{i}", "2025-01-01 00:00:00", "P", "C", "completed", "X", D(int(p)), 1, D("0.1"), D(str(round(s, 2))))
        for i, (p, s) in enumerate(zip(price, sales))
    ]
    df = Fu.prepare_orders(fixtures.furniture(spark, rows_in))
    (pairs, r), = rows(Fu.price_sales_correlation(df))
    x = np.array([float(t[6]) for t in rows_in])
    y = np.array([float(t[9]) for t in rows_in])
    assert pairs == 200 and r == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)
    (pairs, slope, intercept), = rows(Fu.promo_price_sales_fit(df))
    ref_slope, ref_intercept = np.polyfit(x, y, 1)
    assert slope == pytest.approx(ref_slope, rel=1e-9) and intercept == pytest.approx(ref_intercept, rel=1e-6)
    assert y.mean() == pytest.approx(intercept + slope * x.mean(), rel=1e-9)


def test_correlation_is_null_for_constant_or_single_pairs(spark):
    rows_in = [
        ("F1", "2025-01-01 00:00:00", "P", "C", "completed", "X", D("10"), 1, D("0.1"), D("9")),
        ("F2", "2025-01-01 00:00:00", "P", "C", "completed", "X", D("10"), 2, D("0.1"), D("18")),
    ]
    df = Fu.prepare_orders(fixtures.furniture(spark, rows_in))
    assert rows(Fu.price_sales_correlation(df)) == [(2, None)]
    assert rows(Fu.promo_price_sales_fit(df)) == [(2, None, None)]
    one = Fu.prepare_orders(fixtures.furniture(spark, rows_in[:1]))
    assert rows(Fu.price_sales_correlation(one)) == [(1, None)]


def test_approx_quartiles_are_values_near_the_target_rank(spark):
    rng = np.random.default_rng(11)
    rows_in = [
        (f"F{i}", "2025-01-01 00:00:00", "P", "C", "completed", "X", D("10"), 1, D(str(round(float(rng.uniform(0.01, 0.5)), 4))), D("9"))
        for i in range(3000)
    ]
    df = Fu.prepare_orders(fixtures.furniture(spark, rows_in))
    (cat, n, q1, med, q3), = rows(Fu.approx_discount_quartiles(df))
    values = np.sort([float(r[8]) for r in rows_in])
    assert n == 3000
    for p, q in [(0.25, q1), (0.5, med), (0.75, q3)]:
        ranks = np.nonzero(values == q)[0] + 1
        assert len(ranks) > 0
        assert np.min(np.abs(ranks - p * n)) <= 0.01 * n


def test_discount_effect_by_category_keeps_full_price_and_repeats(prepared):
    got = [
        (r["category"], r["discount"], r["orders"], r["units"], r["total_sales"])
        for r in Fu.discount_effect_by_category(prepared).collect()
    ]
    assert got == [
        ("Living", D("0"), 1, 1, D("500")),
        ("Living", D("0.1"), 3, 5, D("1350001800")),
        ("Living", D("0.5"), 1, 4, D("2000")),
        ("Office", D("0.1"), 1, 1, D("1125000")),
    ]
