"""Cookware customers and demand: who comes back, what free shipping would cost
and how much to keep in stock.

Inputs and conventions are those of ``storelens.operators.kitchen``: completed
rows only, exact names, and each ``*_SQL`` constant states the same result over
a view named ``kitchen_orders``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.rates import percent_half_up, ratio
from storelens.operators.kitchen import COMPLETE, MONEY_SUM

#: Minimum order values in rupiah that a shipping voucher could ask for.
MIN_ORDER_VALUES = range(100_000, 1_000_001, 100_000)
#: Earlier weeks that a forecast averages.
FORECAST_WEEKS = 8


def _completed(orders: DataFrame, *needed: str) -> DataFrame:
    return orders.where(F.col("status_clean") == COMPLETE).dropna(subset=list(needed))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers per month of first purchase who buy again in a later month."""
    months = _completed(orders, "customer_name", "sales_date").select("customer_name", F.trunc("sales_date", "MM").alias("month"))
    first = F.min("month").over(Window.partitionBy("customer_name"))
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    counted = (
        months.distinct()
        .withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # Everyone of a cohort buys in its first month.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        counted.withColumn("cohort_customers", size)
        .select("cohort_month", "months_since", "cohort_customers", "customers", percent_half_up("customers", "cohort_customers").alias("retention_rate"))
        .orderBy("cohort_month", "months_since")
    )


CUSTOMER_RETENTION_SQL = """
WITH o AS (
  SELECT DISTINCT customer_name, CAST(date_trunc('month', sales_date) AS DATE) AS m FROM kitchen_orders
  WHERE status_clean = 'complete' AND customer_name IS NOT NULL AND sales_date IS NOT NULL
), c AS (SELECT customer_name, MIN(m) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_customers FROM c GROUP BY 1)
SELECT *, CAST((20000 * customers + cohort_customers) // (2 * cohort_customers) AS DOUBLE) / 100.0 AS retention_rate
FROM (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_customers,
         COUNT(*) AS customers
  FROM o JOIN c USING (customer_name) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
)
"""


def free_shipping_cost(orders: DataFrame, minimums: Sequence[int] = MIN_ORDER_VALUES) -> DataFrame:
    """Per city and minimum order value: the orders that would ship free, the fees
    waived and their share of those orders' revenue.

    Orders are first summed by how many of the minimums they reach, so only a
    few sums per city are compared with each minimum."""
    steps = F.array(*(F.lit(m) for m in minimums))
    reached = F.when(F.col("total_sales").isNull(), 0).otherwise(F.size(F.filter(steps, lambda m: m <= F.col("total_sales"))))
    levels = (
        _completed(orders, "city_clean")
        .groupBy("city_clean", reached.alias("_reached"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("shipping_fee").alias("_fees"), F.sum("total_sales").alias("_sales"))
        .select("*", F.posexplode(steps).alias("_step", "min_order_value"))
    )
    free = lambda c: F.coalesce(F.sum(F.when(F.col("_step") < F.col("_reached"), F.col(c))), F.lit(0))
    return (
        levels.groupBy("city_clean", "min_order_value")
        .agg(free("_n").alias("free_orders"), free("_fees").cast(MONEY_SUM).alias("waived_fees"), free("_sales").cast(MONEY_SUM).alias("revenue"))
        .withColumn("cost_rate", F.lit(100.0) * ratio("waived_fees", "revenue"))
        .orderBy("city_clean", "min_order_value")
    )


FREE_SHIPPING_COST_SQL = """
WITH o AS (SELECT * FROM kitchen_orders WHERE status_clean = 'complete' AND city_clean IS NOT NULL),
m AS (SELECT CAST(x AS INTEGER) AS min_order_value FROM range(100000, 1000001, 100000) t(x)),
g AS (
  SELECT c.city_clean, min_order_value, COUNT(o.city_clean) AS free_orders,
         CAST(COALESCE(SUM(shipping_fee), 0) AS DECIMAL(28,2)) AS waived_fees,
         CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(28,2)) AS revenue
  FROM (SELECT DISTINCT city_clean FROM o) c CROSS JOIN m
  LEFT JOIN o ON o.city_clean = c.city_clean AND o.total_sales >= min_order_value GROUP BY 1, 2
)
SELECT *, CASE WHEN free_orders > 0 THEN 100.0 * (CAST(waived_fees AS DOUBLE) / CAST(revenue AS DOUBLE)) END AS cost_rate FROM g
"""


def weekly_demand_forecast(orders: DataFrame, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Units per product and week beside a forecast: the mean of up to ``weeks``
    weeks before.  The last row of a product is the week to come, whose units are
    not known.  Weeks start on Monday; a week without a sale counts as 0."""
    sold = (
        _completed(orders, "product_name", "sales_date")
        .groupBy("product_name", F.trunc("sales_date", "WEEK").alias("week_start"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("_units"))
    )
    calendar = sold.agg(F.array_sort(F.collect_set("week_start"))).scalar()  # a date per week
    last = sold.agg(F.max("week_start")).scalar()
    first = sold.groupBy("product_name").agg(F.min("week_start").alias("_first"))
    every = first.select("*", F.explode(F.array_append(calendar, F.date_add(last, 7))).alias("week_start")).where("week_start >= _first")
    before = Window.partitionBy("product_name").orderBy("week_start").rowsBetween(-weeks, -1)
    units = F.when(F.col("week_start") <= last, F.coalesce("_units", F.lit(0)))
    return (
        every.join(sold, ["product_name", "week_start"], "left")
        .select("product_name", "week_start", units.alias("units"))
        .withColumn("_mean", F.avg("units").over(before))
        .select("product_name", "week_start", "units", F.when(F.col("_mean") < 0, 0.0).otherwise(F.col("_mean")).alias("forecast"))
    )


WEEKLY_DEMAND_FORECAST_SQL = """
WITH o AS (
  SELECT product_name, CAST(date_trunc('week', sales_date) AS DATE) AS w, quantity FROM kitchen_orders
  WHERE status_clean = 'complete' AND product_name IS NOT NULL AND sales_date IS NOT NULL
), weeks AS (SELECT DISTINCT w FROM o UNION SELECT CAST(MAX(w) + 7 AS DATE) FROM o),
p AS (SELECT product_name, MIN(w) AS first_week FROM o GROUP BY 1),
g AS (
  SELECT p.product_name, weeks.w AS week_start,
         CASE WHEN weeks.w <= (SELECT MAX(w) FROM o) THEN CAST(COALESCE(SUM(quantity), 0) AS BIGINT) END AS units
  FROM p JOIN weeks ON weeks.w >= first_week LEFT JOIN o ON o.product_name = p.product_name AND o.w = weeks.w GROUP BY 1, 2
)
SELECT *, AVG(units) OVER (PARTITION BY product_name ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS forecast
FROM g
"""


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: the weeks with both units and a forecast, the mean absolute and
    root mean square error, and that of taking the week before instead."""
    before = F.lag("units").over(Window.partitionBy("product_name").orderBy("week_start"))
    known = forecast.withColumn("_before", before).where("units is not null and forecast is not null")
    rms = lambda c: F.sqrt(F.avg(F.pow(F.col("units") - F.col(c), F.lit(2))))
    return known.agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg(F.abs(F.col("units") - F.col("forecast"))).alias("mean_error"),
        rms("forecast").alias("rms_error"),
        rms("_before").alias("rms_error_of_last_week"),
    )
