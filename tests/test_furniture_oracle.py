"""Furniture cleaning and analyses against their reference SQL on the sample
tables and on the small tables with nulls, repeats and dirty addresses."""

from __future__ import annotations

import pytest

from storelens.operators import furniture as Fu
from storelens.plans import furniture as jobs
from tests.compare import assert_same
from tests.conftest import sf_dir

PROFILE_SQL = """
WITH prep AS (
  SELECT order_id, CAST(strptime(sales_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS sales_date, product_name,
         category, status, COALESCE(shipping_address, 'Unknown') AS shipping_address, price, quantity,
         discount, total_sales FROM furniture_orders
)
SELECT 'order_id' AS column_name, 'string' AS data_type, COUNT(order_id) AS non_null_count, COUNT(*) AS row_count FROM prep
UNION ALL SELECT 'sales_date', 'timestamp_ntz', COUNT(sales_date), COUNT(*) FROM prep
UNION ALL SELECT 'product_name', 'string', COUNT(product_name), COUNT(*) FROM prep
UNION ALL SELECT 'category', 'string', COUNT(category), COUNT(*) FROM prep
UNION ALL SELECT 'status', 'string', COUNT(status), COUNT(*) FROM prep
UNION ALL SELECT 'shipping_address', 'string', COUNT(shipping_address), COUNT(*) FROM prep
UNION ALL SELECT 'price', 'decimal(18,2)', COUNT(price), COUNT(*) FROM prep
UNION ALL SELECT 'quantity', 'int', COUNT(quantity), COUNT(*) FROM prep
UNION ALL SELECT 'discount', 'decimal(18,4)', COUNT(discount), COUNT(*) FROM prep
UNION ALL SELECT 'total_sales', 'decimal(18,2)', COUNT(total_sales), COUNT(*) FROM prep
"""

CASES = [
    ("extract_city", Fu.PREPARE_ORDERS_SQL),
    ("duplicate_row_count", Fu.DUPLICATE_ROW_COUNT_SQL),
    ("unknown_address_count", Fu.UNKNOWN_ADDRESS_COUNT_SQL),
    ("profile_columns", PROFILE_SQL),
    ("revenue_by_district", Fu.REVENUE_BY_DISTRICT_SQL),
    ("city_product_gaps", Fu.CITY_PRODUCT_GAPS_SQL),
    ("city_revenue_trend", Fu.CITY_REVENUE_TREND_SQL),
    ("revenue_by_city", Fu.REVENUE_BY_CITY_SQL),
    ("city_revenue_labels", Fu.CITY_REVENUE_LABELS_SQL),
    ("revenue_by_city_and_category", Fu.REVENUE_BY_CITY_AND_CATEGORY_SQL),
    ("furniture_monthly_revenue", Fu.FURNITURE_MONTHLY_REVENUE_SQL),
    ("promo_orders", Fu.PROMO_ORDERS_SQL),
    ("promo_vs_full_price", Fu.PROMO_VS_FULL_PRICE_SQL),
    ("promo_product_summary", Fu.PROMO_PRODUCT_SUMMARY_SQL),
    ("top_promo_products", Fu.TOP_PROMO_PRODUCTS_SQL),
    ("discount_distribution", Fu.DISCOUNT_DISTRIBUTION_SQL),
    ("discount_effect_by_category", Fu.DISCOUNT_EFFECT_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    base = sf_dir(scale)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, base, sql)
