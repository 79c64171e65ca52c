"""Stock levels and refund chances on made-up orders."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import functions as F

from storelens.operators import stock

SCHEMA = "order_id string, product_name string, status_clean string, sales_date date, quantity int, total_sales decimal(18,2)"


def test_the_first_fullest_period_counts(spark):
    day = lambda n: dt.date(2025, 3, 1) + dt.timedelta(n)
    sold = [("a", 0, 5), ("a", 6, 5), ("a", 7, 5), ("a", 20, 10), ("b", 3, None), ("b", 4, -2)]
    rows = [("x", p, "complete", day(d), q, None) for p, d, q in sold] + [("x", "a", "refund", day(1), 99, None)]
    found = {(r.product_name, r.delivery_days): (r.stock_needed, r.peak_end) for r in stock.stock_levels(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        ("a", 7): (10, day(6)), ("a", 14): (15, day(7)), ("a", 30): (25, day(20)),
        ("b", 7): (0, None), ("b", 14): (0, None), ("b", 30): (0, None),
    }


def test_binomial_tail_matches_exact_fractions(spark):
    cases = [(k, n, p) for n in (1, 2, 19, 20, 21, 22, 60, 700) for p in (0.001, 0.08, 0.5, 0.97) for k in {1, 2, n // 10, n // 2, n - 1, n} if 0 < k <= n]
    frame = spark.createDataFrame(cases, "k long, n long, p double")
    found = frame.select("k", "n", "p", stock.binomial_tail(F.col("k"), F.col("n"), F.col("p")).alias("chance")).collect()
    assert len(found) == len(cases)
    for r in found:
        p = Fraction(r.p)
        exact = float(sum(math.comb(r.n, x) * p**x * (1 - p) ** (r.n - x) for x in range(r.k, r.n + 1)))
        assert math.isclose(r.chance, exact, rel_tol=1e-9, abs_tol=1e-300), (r, exact)


def test_a_product_with_one_month_raises_no_alarm(spark):
    month = lambda m: dt.date(2025, m, 5)
    rows = [("x", "once", "refund" if i < 30 else "complete", month(1), 1, None) for i in range(60)]
    rows += [("x", "bad", "refund" if m == 6 and i < 25 else "complete", month(m), 1, None) for m in range(1, 13) for i in range(50)]
    rows += [("x", "all", "refund", month(2), 1, None), ("x", "all", "refund", month(3), 1, None), (None, "all", "complete", month(3), 1, None)]
    found = stock.refund_alarms(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.product_name, r.month.month) for r in found if r.alarm] == [("bad", 6)]
    assert {r.chance for r in found if r.product_name == "all"} == {1.0}
