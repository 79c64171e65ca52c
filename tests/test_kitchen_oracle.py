"""Cookware sales analyses against their reference SQL on the sample tables
and on the small table with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from storelens.operators import baskets, stock
from storelens.operators import customers as C
from storelens.operators import kitchen as K
from storelens.plans import kitchen as jobs
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    ("valid_orders", K.VALID_ORDERS_SQL),
    ("shipping_by_product", K.SHIPPING_BY_PRODUCT_SQL),
    ("units_by_product", K.UNITS_BY_PRODUCT_SQL),
    ("revenue_by_product", K.REVENUE_BY_PRODUCT_SQL),
    ("period_sales", K.PERIOD_SALES_SQL),
    ("quarterly_sales", K.QUARTERLY_SALES_SQL),
    ("city_shipping_spread", K.CITY_SHIPPING_SPREAD_SQL),
    ("city_shipping_ranking", K.CITY_SHIPPING_RANKING_SQL),
    ("refund_share", K.REFUND_SHARE_SQL),
    ("avg_quantity_by_product", K.AVG_QUANTITY_BY_PRODUCT_SQL),
    ("category_monthly_revenue", K.CATEGORY_MONTHLY_REVENUE_SQL),
    ("peak_month_by_category", K.PEAK_MONTH_BY_CATEGORY_SQL),
    ("pareto_products", K.PARETO_PRODUCTS_SQL),
    ("pareto_products_by_category", K.PARETO_PRODUCTS_BY_CATEGORY_SQL),
    ("repeat_customers", K.REPEAT_CUSTOMERS_SQL),
    ("avg_purchase_gap", K.AVG_PURCHASE_GAP_SQL),
    ("fastest_repeat_customer", K.FASTEST_REPEAT_CUSTOMER_SQL),
    ("customer_purchase_profile", K.CUSTOMER_PURCHASE_PROFILE_SQL),
    ("refund_rate_by_product", K.REFUND_RATE_BY_PRODUCT_SQL),
    ("recoverable_revenue", K.RECOVERABLE_REVENUE_SQL),
    ("refund_by_category", K.REFUND_BY_CATEGORY_SQL),
    ("refund_rate_by_city", K.REFUND_RATE_BY_CITY_SQL),
    ("repeat_gap_by_category", K.REPEAT_GAP_BY_CATEGORY_SQL),
    ("refund_rate_by_product_and_city", K.REFUND_RATE_BY_PRODUCT_AND_CITY_SQL),
    ("customer_retention", C.CUSTOMER_RETENTION_SQL),
    ("free_shipping_cost", C.FREE_SHIPPING_COST_SQL),
    ("weekly_demand_forecast", C.WEEKLY_DEMAND_FORECAST_SQL),
    ("product_bundles", baskets.PRODUCT_BUNDLES_SQL),
    ("stock_levels", stock.STOCK_LEVELS_SQL),
    ("refund_alarms", stock.REFUND_ALARMS_SQL),
    ("repurchase_after_refund", stock.REPURCHASE_AFTER_REFUND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    base = sf_dir(scale)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, base, sql)
