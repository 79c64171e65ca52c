"""Physical plans: no Python UDFs, no cartesian or nested-loop joins, no
window that gathers fact rows into one task, filters and projections reaching
the parquet scan."""

from __future__ import annotations

import re

import pytest

from storelens.plans import furniture, kitchen, rewards
from tests.conftest import sf_dir

JOBS = [
    getattr(kitchen, n)
    for n in [
        "shipping_by_product", "units_by_product", "revenue_by_product", "period_sales", "quarterly_sales",
        "city_shipping_spread", "city_shipping_ranking", "refund_share", "avg_quantity_by_product",
        "category_monthly_revenue", "peak_month_by_category", "pareto_products", "pareto_products_by_category",
        "repeat_customers", "avg_purchase_gap", "fastest_repeat_customer", "customer_purchase_profile",
        "refund_rate_by_product", "recoverable_revenue", "refund_by_category", "kitchen_orders_profile",
    ]
] + [
    getattr(rewards, n)
    for n in [
        "clean_events", "duplicate_events", "customer_events_at", "missing_gender_events", "unknown_reference_events",
        "completed_offers_by_type", "offer_completion_rate", "offer_funnel_by_type", "offer_completion_rate_by_offer",
        "post_view_transactions", "post_view_transactions_by_type", "loyal_segment_pareto", "loyal_customers_by_gender",
        "offer_success_by_segment", "completion_rate_by_segment", "customer_event_summary", "member_cohort_activity",
        "approx_loyal_segment_customers", "approx_successful_customers_by_type",
    ]
] + [
    getattr(furniture, n)
    for n in [
        "extract_city", "duplicate_row_count", "unknown_address_count", "profile_columns", "revenue_by_city",
        "city_revenue_labels", "revenue_by_city_and_category", "furniture_monthly_revenue", "promo_orders",
        "promo_vs_full_price", "promo_product_summary", "top_promo_products", "price_sales_correlation",
        "promo_price_sales_fit", "discount_distribution", "approx_discount_quartiles",
    ]
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j in JOBS])
def test_plan_has_no_slow_operators(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad


def _unpartitioned_windows(df):
    """Window expressions whose definition starts with a sort order or a frame,
    so without a partition; those over one row per bucket don't count."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    lines = [line for line in plan.splitlines() if "Window [" in line and "_btotal" not in line]
    firsts = [first for line in lines for first in re.findall(r"windowspecdefinition\(([^,)]*)", line)]
    return [first for first in firsts if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe")]


def test_windows_are_partitioned(spark):
    for job in JOBS:
        assert _unpartitioned_windows(job(spark, sf_dir("sf0.001"))) == []
    everything = spark.range(3).selectExpr("sum(id) over (order by id) s", "id")
    assert len(_unpartitioned_windows(everything)) == 1


def test_filters_and_projections_reach_the_scan(spark):
    df = kitchen.period_sales(spark, sf_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status_clean), EqualTo(status_clean,complete)" in plan or "EqualTo(status_clean,complete)" in plan
    assert "ReadSchema: struct<order_id:string,sales_date:date,status_clean:string,total_sales:decimal(18,2)>" in plan


def test_event_filters_reach_the_scan_through_the_dedupe(spark):
    plan = _plan(rewards.completed_offers_by_type(spark, sf_dir("sf0.001")))
    assert "EqualTo(event,offer completed)" in plan


def test_payload_is_parsed_once(spark):
    for job in (rewards.offer_funnel_by_type, rewards.parse_event_payload):
        plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1


def test_member_join_comes_after_the_count_per_member(spark):
    """A busy member's events are summed up before they meet in one task."""
    jobs = ["customer_event_summary", "member_cohort_activity", "offer_window_spend_by_type", "offer_attribution_by_duration"]
    jobs += ["unseen_completions_by_type", "received_offers"]
    for name in jobs:
        plan = getattr(rewards, name)(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        join = next(i for i, line in enumerate(plan.splitlines()) if re.search(r"Join (LeftSemi|Inner), \(customer_id", line))
        left = next(line for line in plan.splitlines()[join + 1 :] if "Project" not in line and "Filter" not in line)
        assert "Aggregate [customer_id" in left, name


def test_spend_lift_reads_stored_journeys(spark):
    """The journeys, which start from receipts, are not computed anew for each use."""
    plan = rewards.offer_spend_lift(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "transaction" in plan and "offer received" not in plan
