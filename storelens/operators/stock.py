"""Cookware stock and refunds: how much to keep in stock, which products come back
more often than usual, and whether refunded customers buy again.

Inputs and conventions are those of ``storelens.operators.kitchen``.  Rows are
summed per day or month before any window, so a window holds no more rows than
the calendar has days, however busy its product or customer is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.rates import percent_half_up
from storelens.operators.kitchen import COMPLETE, PARETO_PRODUCTS_SQL, REFUND, pareto_products

#: Days between two deliveries.
DELIVERY_DAYS = (7, 14, 30)
#: Refunds in a month are alarming if chance alone brings as many less often than this.
ALARM_CHANCE = 0.001
#: Days after an order in which a purchase counts as coming back.
RETURN_DAYS = 30


def _day(date: str = "sales_date") -> Column:
    return F.unix_date(date)


def stock_levels(orders: DataFrame, delivery_days: Sequence[int] = DELIVERY_DAYS) -> DataFrame:
    """Per product and days between deliveries: the most units sold in so many days
    in a row, the last day of the first such period, and whether the product is
    among the best sellers."""
    units = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
    daily = (
        orders.where(F.col("status_clean") == COMPLETE)
        .dropna(subset=["product_name", "sales_date"])
        .groupBy("product_name", _day().alias("_day"))
        .agg(F.sum(units).alias("_units"))
    )
    # A fullest period that ends first ends on a day with sales.
    by_day = Window.partitionBy("product_name").orderBy("_day")
    periods = F.array(
        *(
            F.struct(F.lit(d).cast("int").alias("delivery_days"), F.sum("_units").over(by_day.rangeBetween(1 - d, 0)).alias("sold"))
            for d in delivery_days
        )
    )
    fullest = (
        daily.withColumn("_periods", periods)
        .select("product_name", "_day", F.inline("_periods"))
        .groupBy("product_name", "delivery_days")
        .agg(F.max(F.struct("sold", (-F.col("_day")).alias("day"))).alias("_most"))
    )
    best = pareto_products(orders).select("product_name", F.lit(True).alias("_best"))
    return fullest.join(best, "product_name", "left").select(
        "product_name",
        "delivery_days",
        F.col("_most.sold").alias("stock_needed"),
        F.when(F.col("_most.sold") > 0, F.date_from_unix_date(-F.col("_most.day"))).alias("peak_end"),
        F.coalesce("_best", F.lit(False)).alias("best_seller"),
    )


STOCK_LEVELS_SQL = f"""
WITH d AS (
  SELECT product_name, sales_date, SUM(GREATEST(COALESCE(quantity, 0), 0)) AS units FROM kitchen_orders
  WHERE status_clean = 'complete' AND product_name IS NOT NULL AND sales_date IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT a.product_name, n, a.sales_date, SUM(b.units) AS sold
  FROM d a CROSS JOIN (VALUES (7), (14), (30)) t(n)
  JOIN d b ON b.product_name = a.product_name AND b.sales_date BETWEEN a.sales_date - (n - 1) AND a.sales_date GROUP BY 1, 2, 3
), m AS (SELECT product_name, n, MAX(sold) AS most FROM p GROUP BY 1, 2)
SELECT product_name, n AS delivery_days, CAST(most AS BIGINT) AS stock_needed,
       MIN(CASE WHEN sold > 0 THEN sales_date END) AS peak_end,
       EXISTS (SELECT 1 FROM ({PARETO_PRODUCTS_SQL}) b WHERE b.product_name = m.product_name) AS best_seller
FROM m JOIN p USING (product_name, n) WHERE sold = most GROUP BY 1, 2, 3
"""


def _log_factorial(n: Column) -> Column:
    """ln(n!): Stirling's series, which is exact to 12 digits beyond the numbers
    whose factorial fits a long."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(x * 2 * math.pi) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5)))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(hits: Column, trials: Column, p: Column) -> Column:
    """The probability of ``hits`` or more in so many independent trials, for 0 < p < 1
    and hits > 0.  Terms are added from the one next to the mean outwards, as far
    as they count: nine standard deviations and some for small means."""
    q = 1 - p
    above = hits > trials * p
    start = F.when(above, hits).otherwise(hits - 1)
    log_first = _log_factorial(trials) - _log_factorial(start) - _log_factorial(trials - start) + start * F.log(p) + (trials - start) * F.log(q)
    reach = F.ceil(9 * F.sqrt(trials * p * q)) + 60
    steps = F.least(reach, F.when(above, trials - start).otherwise(start))

    def add(state: Column, step: Column) -> Column:
        up = (trials - start - step) / (start + step + 1) * (p / q)
        down = (start - step) / (trials - start + step + 1) * (q / p)
        return F.struct((state.sum + state.term).alias("sum"), (state.term * F.when(above, up).otherwise(down)).alias("term"))

    nothing = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term"))
    terms = F.aggregate(F.sequence(F.lit(0).cast("long"), steps), nothing, add, lambda state: state.sum)
    tail = F.exp(log_first) * terms
    return F.when(above, tail).otherwise(1 - tail)


def refund_alarms(orders: DataFrame, alarm_chance: float = ALARM_CHANCE) -> DataFrame:
    """Per product and month: orders, refunds, and the chance of that many refunds if
    the product's usual rate held.  A small chance raises the alarm."""
    months = (
        orders.dropna(subset=["order_id", "product_name", "sales_date"])
        .groupBy("product_name", F.trunc("sales_date", "MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.coalesce(F.col("status_clean") == REFUND, F.lit(False))).alias("refunds"))
    )
    product = Window.partitionBy("product_name")
    usual = F.sum("refunds").over(product) / F.sum("orders").over(product)
    tail = binomial_tail(F.col("refunds"), F.col("orders"), F.col("_usual"))
    return (
        months.withColumn("_usual", usual)
        .withColumn("chance", F.when((F.col("refunds") == 0) | (F.col("_usual") == 1), 1.0).otherwise(tail))
        .select(
            "product_name", "month", "orders", "refunds", percent_half_up("refunds", "orders").alias("refund_rate"),
            "chance", (F.col("chance") < alarm_chance).alias("alarm"),
        )
    )


REFUND_ALARMS_SQL = """
WITH m AS (
  SELECT product_name, CAST(date_trunc('month', sales_date) AS DATE) AS month, COUNT(*) AS orders,
         COUNT(*) FILTER (status_clean = 'refund') AS refunds
  FROM kitchen_orders WHERE order_id IS NOT NULL AND product_name IS NOT NULL AND sales_date IS NOT NULL GROUP BY 1, 2
), u AS (SELECT product_name, SUM(refunds) / SUM(orders) AS p FROM m GROUP BY 1),
c AS (
  SELECT m.*, CASE WHEN refunds = 0 OR p = 1 THEN 1.0::DOUBLE ELSE (
    SELECT SUM(EXP(LGAMMA(orders + 1) - LGAMMA(x + 1) - LGAMMA(orders - x + 1)
                   + x * LN(NULLIF(p, 0)) + (orders - x) * LN(NULLIF(1 - p, 0))))
    FROM (SELECT UNNEST(RANGE(refunds, orders + 1)) AS x)) END AS chance
  FROM m JOIN u USING (product_name)
)
SELECT product_name, month, orders, refunds, CAST((20000 * refunds + orders) // (2 * orders) AS DOUBLE) / 100.0 AS refund_rate,
       chance, chance < 0.001 AS alarm FROM c
"""


def repurchase_after_refund(orders: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Per order status: orders, those whose customer bought again within ``days``
    days, and what was spent then.  Orders of the latest days can't be followed that
    long and only count as later purchases."""
    complete = F.col("status_clean") == COMPLETE
    daily = (
        orders.dropna(subset=["customer_name", "sales_date", "status_clean"])
        .groupBy("customer_name", "status_clean", _day().alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_sales").alias("_sales"))
    )
    later = Window.partitionBy("customer_name").orderBy("_day").rangeBetween(1, days)
    last = orders.dropna(subset=["customer_name", "sales_date", "status_clean"]).agg(F.max(_day())).scalar()
    return (
        daily.withColumn("_bought", F.coalesce(F.sum(F.when(complete, F.col("_n"))).over(later), F.lit(0)))
        .withColumn("_spent", F.sum(F.when(complete, F.col("_sales"))).over(later).cast("decimal(28,2)"))
        .where(F.col("_day") <= last - days)
        .groupBy("status_clean")
        .agg(
            F.sum("_n").alias("orders"),
            F.sum(F.when(F.col("_bought") > 0, F.col("_n")).otherwise(0)).alias("returned"),
            F.coalesce(F.sum(F.col("_n") * F.col("_spent")), F.lit(0)).cast("decimal(38,2)").alias("later_revenue"),
        )
        .select("status_clean", "orders", "returned", percent_half_up("returned", "orders").alias("return_rate"), "later_revenue")
    )


REPURCHASE_AFTER_REFUND_SQL = """
WITH o AS (
  SELECT row_number() OVER () AS id, customer_name AS c, sales_date AS d, status_clean AS s, total_sales AS t FROM kitchen_orders
  WHERE customer_name IS NOT NULL AND sales_date IS NOT NULL AND status_clean IS NOT NULL
), f AS (
  SELECT a.id, a.s, COUNT(b.id) AS n, SUM(b.t) AS t
  FROM o a LEFT JOIN o b ON b.c = a.c AND b.s = 'complete' AND b.d BETWEEN a.d + 1 AND a.d + 30
  WHERE a.d <= (SELECT MAX(d) FROM o) - 30 GROUP BY 1, 2
), g AS (SELECT s, COUNT(*) AS orders, COUNT(*) FILTER (n > 0) AS returned, COALESCE(SUM(t), 0) AS revenue FROM f GROUP BY 1)
SELECT s AS status_clean, orders, returned, CAST((20000 * returned + orders) // (2 * orders) AS DOUBLE) / 100.0 AS return_rate,
       CAST(revenue AS DECIMAL(38,2)) AS later_revenue FROM g
"""
