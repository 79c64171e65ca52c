"""Rewards analyses against their reference SQL on the sample tables and on
the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from storelens.operators import journeys as J
from storelens.operators import reach
from storelens.operators import rewards as R
from storelens.plans import rewards as jobs
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    ("parse_event_payload", R.PARSE_EVENT_PAYLOAD_SQL),
    ("enrich_events", R.ENRICH_EVENTS_SQL),
    ("dedupe_events", R.DEDUPE_EVENTS_SQL),
    ("clean_events", R.CLEAN_EVENTS_SQL),
    ("duplicate_events", R.DUPLICATE_EVENTS_SQL),
    ("customer_events_at", R.CUSTOMER_EVENTS_AT_BUSIEST_SQL),
    ("missing_gender_events", R.MISSING_GENDER_EVENTS_SQL),
    ("unknown_reference_events", R.UNKNOWN_REFERENCE_EVENTS_SQL),
    ("customer_segments", R.CUSTOMER_SEGMENTS_SQL),
    ("loyal_segments_by_gender", R.LOYAL_SEGMENTS_BY_GENDER_SQL),
    ("unseen_completions_by_type", R.UNSEEN_COMPLETIONS_BY_TYPE_SQL),
    ("offer_completion_curve", reach.OFFER_COMPLETION_CURVE_SQL),
    ("channel_reach", reach.CHANNEL_REACH_SQL),
    ("completed_offers_by_type", R.COMPLETED_OFFERS_BY_TYPE_SQL),
    ("offer_completion_rate", R.OFFER_COMPLETION_RATE_SQL),
    ("offer_funnel_by_type", R.OFFER_FUNNEL_BY_TYPE_SQL),
    ("offer_completion_rate_by_offer", R.OFFER_COMPLETION_RATE_BY_OFFER_SQL),
    ("post_view_transactions", R.POST_VIEW_TRANSACTIONS_SQL),
    ("post_view_transactions_by_type", R.POST_VIEW_TRANSACTIONS_BY_TYPE_SQL),
    ("loyal_segment_pareto", R.LOYAL_SEGMENT_PARETO_SQL),
    ("loyal_customers_by_gender", R.LOYAL_CUSTOMERS_BY_GENDER_SQL),
    ("offer_success_by_segment", R.OFFER_SUCCESS_BY_SEGMENT_SQL),
    ("completion_rate_by_segment", R.COMPLETION_RATE_BY_SEGMENT_SQL),
    ("customer_event_summary", R.CUSTOMER_EVENT_SUMMARY_SQL),
    ("member_cohort_activity", R.MEMBER_COHORT_ACTIVITY_SQL),
    ("offer_attribution_by_duration", R.OFFER_ATTRIBUTION_BY_DURATION_SQL),
    ("offer_reward_cost_by_type", R.OFFER_REWARD_COST_BY_TYPE_SQL),
    ("offer_window_spend_by_type", R.OFFER_WINDOW_SPEND_BY_TYPE_SQL),
    ("offer_journeys", J.OFFER_JOURNEYS_SQL),
    ("offer_targeting_plan", J.OFFER_TARGETING_PLAN_SQL),
    ("offer_spend_lift", J.OFFER_SPEND_LIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    base = sf_dir(scale)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, base, sql)
