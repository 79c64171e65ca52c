"""Product pairs and customer groups on made-up orders."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from storelens.operators import baskets, value_groups
from storelens.plans import kitchen as jobs
from tests.conftest import sf_dir

SCHEMA = "customer_name string, product_name string, status_clean string, sales_date date, total_sales decimal(18,2)"


def order(customer, product, day=0, total=10, status="complete"):
    return (customer, product, status, dt.date(2025, 1, 1) + dt.timedelta(day), None if total is None else Decimal(total))


def test_a_buyer_of_everything_is_split_and_counted_once(spark):
    rows = [order("all", f"p{i:03}") for i in range(300)] * 2
    rows += [order(f"c{i}", f"p{i % 7:03}") for i in range(50)] + [order(f"c{i}", f"p{i % 3:03}") for i in range(50)]
    expected = Counter()
    for customer in {r[0] for r in rows}:
        expected.update(combinations(sorted({r[1] for r in rows if r[0] == customer}), 2))
    bought = baskets.purchases(spark.createDataFrame(rows, SCHEMA))
    for per_part in (7, 1000):
        found = baskets.shared_customers(bought, per_part).collect()
        assert len(found) == len(expected)
        assert {(r["product"], r["other"]): r["shared"] for r in found} == expected


def check_groups(rows, groups=5):
    """The groups are complete, ordered by revenue, and nearly all customers are nearest to their own."""
    x = np.array([[r.days_since_last, r.orders, float(r.revenue)] for r in rows])
    group = np.array([r.value_group for r in rows])
    n = min(groups, len({tuple(p) for p in x.tolist()}))
    assert sorted(set(group)) == list(range(1, n + 1))
    means = [x[group == g, 2].mean() for g in range(1, n + 1)]
    assert means == sorted(means, reverse=True)
    assert len({(*p, g) for p, g in zip(x.tolist(), group)}) == len({tuple(p) for p in x.tolist()})
    scaled = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    centres = np.array([scaled[group == g].mean(axis=0) for g in range(1, n + 1)])
    distance = np.square(scaled[:, None] - centres).sum(axis=2)
    own = distance[np.arange(len(x)), group - 1]
    assert (own <= distance.min(axis=1) + 1e-9).mean() >= 0.99


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_customers_are_nearest_to_their_own_group(spark, scale):
    check_groups(jobs.customer_value_groups(spark, sf_dir(scale)).collect())


def test_groups_hold_when_the_centres_come_from_a_small_sample(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(value_groups, "SAMPLE", 200)
    orders = jobs.orders(spark, sf_dir("sf0.1"))
    check_groups(value_groups.customer_value_groups(orders, f"{scratch_dir}/small-sample").collect())


@pytest.mark.parametrize("different", [0, 1, 3, 5, 6])
def test_few_different_customers_make_few_groups(spark, scratch_dir, different):
    rows = [order(f"c{i}", "p", total=10 ** (i % different)) for i in range(40 if different else 0)]
    rows += [order("x", "p", total=5, status="refund"), (None, "p", "complete", dt.date(2025, 1, 1), None)]
    found = value_groups.customer_value_groups(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/few-{different}").collect()
    assert len(found) == (40 if different else 0)
    if found:
        check_groups(found)
