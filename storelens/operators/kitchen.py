"""Cookware web shop sales analyses over the ``kitchen_orders`` table.

Every function takes the orders DataFrame (declared schema in
``storelens.sources.schemas.KITCHEN_ORDERS``) and returns a lazy DataFrame.
"Completed" means ``status_clean = 'complete'`` and "refunded" means
``status_clean = 'refund'``, compared exactly.  Revenue is the sum of
``total_sales``.  Money sums stay decimal(28,2), so ties and thresholds are
exact; means and unrounded ratios are doubles computed as exact sum over count.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``kitchen_orders``; the tests run it in DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.cumulative import running_total_desc
from storelens.functions.rates import mean, percent_half_up, ratio

COMPLETE = "complete"
REFUND = "refund"
MONEY_SUM = "decimal(28,2)"


def _completed(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status_clean") == COMPLETE)


def _is_refund():
    return F.col("status_clean") == REFUND


def valid_orders(orders: DataFrame) -> DataFrame:
    """Rows that carry an order id; nothing else is filtered."""
    return orders.where(F.col("order_id").isNotNull())


VALID_ORDERS_SQL = "SELECT * FROM kitchen_orders WHERE order_id IS NOT NULL"


def shipping_by_product(orders: DataFrame) -> DataFrame:
    """Total and mean shipping fee per named product, over every status."""
    return (
        orders.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            F.sum("shipping_fee").cast(MONEY_SUM).alias("total_shipping"),
            mean("shipping_fee").alias("avg_shipping"),
        )
        .orderBy(
            F.desc_nulls_last("total_shipping"),
            F.desc_nulls_last("avg_shipping"),
            F.asc("product_name"),
        )
    )


SHIPPING_BY_PRODUCT_SQL = """
SELECT product_name,
       CAST(SUM(shipping_fee) AS DECIMAL(28,2)) AS total_shipping,
       CAST(SUM(shipping_fee) AS DOUBLE) / NULLIF(CAST(COUNT(shipping_fee) AS DOUBLE), 0) AS avg_shipping
FROM kitchen_orders
WHERE product_name IS NOT NULL
GROUP BY product_name
ORDER BY total_shipping DESC NULLS LAST, avg_shipping DESC NULLS LAST, product_name
"""


def units_by_product(orders: DataFrame) -> DataFrame:
    """Units sold per product over completed rows; the missing product is kept
    as its own row."""
    return (
        _completed(orders)
        .groupBy("product_name", "status_clean")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .orderBy(F.desc_nulls_last("units"), F.asc_nulls_last("product_name"))
    )


UNITS_BY_PRODUCT_SQL = """
SELECT product_name, status_clean, CAST(SUM(quantity) AS BIGINT) AS units
FROM kitchen_orders
WHERE status_clean = 'complete'
GROUP BY product_name, status_clean
ORDER BY units DESC NULLS LAST, product_name NULLS LAST
"""


def revenue_by_product(orders: DataFrame) -> DataFrame:
    """Completed revenue per named product."""
    return (
        _completed(orders)
        .where(F.col("product_name").isNotNull())
        .groupBy("product_name", "status_clean")
        .agg(F.sum("total_sales").cast(MONEY_SUM).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc("product_name"))
    )


REVENUE_BY_PRODUCT_SQL = """
SELECT product_name, status_clean, CAST(SUM(total_sales) AS DECIMAL(28,2)) AS revenue
FROM kitchen_orders
WHERE status_clean = 'complete' AND product_name IS NOT NULL
GROUP BY product_name, status_clean
ORDER BY revenue DESC NULLS LAST, product_name
"""

PERIOD_START = "2025-10-01"
PERIOD_END = "2025-12-31"


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def period_sales(orders: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Completed order rows with an id, and their revenue, between two dates
    inclusive.  Always one row; an empty period gives (0, null)."""
    start_d, end_d = _as_date(start), _as_date(end)
    return (
        _completed(orders)
        .where(F.col("sales_date").between(F.lit(start_d), F.lit(end_d)))
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("total_sales").cast(MONEY_SUM).alias("total_revenue"),
        )
    )


PERIOD_SALES_SQL = """
SELECT COUNT(order_id) AS order_count, CAST(SUM(total_sales) AS DECIMAL(28,2)) AS total_revenue
FROM kitchen_orders
WHERE status_clean = 'complete' AND sales_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
"""


def quarterly_sales(orders: DataFrame, year: int = 2025) -> DataFrame:
    """``period_sales`` for each of the four quarters of one year."""
    spark = orders.sparkSession
    per_quarter = (
        _completed(orders)
        .where(F.col("sales_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
        .groupBy(F.quarter("sales_date").alias("quarter"))
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("total_sales").cast(MONEY_SUM).alias("total_revenue"),
        )
    )
    quarters = spark.range(1, 5).select(F.col("id").cast("int").alias("quarter"))
    return (
        quarters.join(F.broadcast(per_quarter), "quarter", "left")
        .select(
            "quarter",
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            "total_revenue",
        )
        .orderBy("quarter")
    )


QUARTERLY_SALES_SQL = """
WITH q AS (
  SELECT CAST(quarter(sales_date) AS INTEGER) AS quarter, COUNT(order_id) AS order_count,
         CAST(SUM(total_sales) AS DECIMAL(28,2)) AS total_revenue
  FROM kitchen_orders
  WHERE status_clean = 'complete' AND sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  GROUP BY 1
)
SELECT CAST(k.quarter AS INTEGER) AS quarter, CAST(COALESCE(q.order_count, 0) AS BIGINT) AS order_count,
       q.total_revenue
FROM (SELECT unnest([1, 2, 3, 4]) AS quarter) k LEFT JOIN q ON q.quarter = k.quarter
ORDER BY 1
"""


def city_shipping_spread(orders: DataFrame) -> DataFrame:
    """Highest and lowest mean shipping fee among cities, and their gap."""
    per_city = (
        orders.where(F.col("city_clean").isNotNull())
        .groupBy("city_clean")
        .agg(mean("shipping_fee").alias("avg_fee"))
    )
    return per_city.agg(
        F.max("avg_fee").alias("max_avg_shipping"),
        F.min("avg_fee").alias("min_avg_shipping"),
        (F.max("avg_fee") - F.min("avg_fee")).alias("shipping_spread"),
    )


CITY_SHIPPING_SPREAD_SQL = """
WITH c AS (
  SELECT city_clean, CAST(SUM(shipping_fee) AS DOUBLE) / NULLIF(CAST(COUNT(shipping_fee) AS DOUBLE), 0) AS avg_fee
  FROM kitchen_orders WHERE city_clean IS NOT NULL GROUP BY city_clean
)
SELECT MAX(avg_fee) AS max_avg_shipping, MIN(avg_fee) AS min_avg_shipping,
       MAX(avg_fee) - MIN(avg_fee) AS shipping_spread
FROM c
"""


def city_shipping_ranking(orders: DataFrame) -> DataFrame:
    """Mean shipping fee per city with a competition rank (1 = dearest)."""
    per_city = (
        orders.where(F.col("city_clean").isNotNull() & F.col("shipping_fee").isNotNull())
        .groupBy("city_clean")
        .agg(F.count("shipping_fee").alias("fees"), mean("shipping_fee").alias("avg_shipping"))
        .withColumn("_one", F.lit(1).cast("bigint"))
    )
    ranked = running_total_desc(per_city, "avg_shipping", "_one", running_col="_at_least", ties_col="_ties")
    return ranked.select(
        "city_clean",
        "fees",
        "avg_shipping",
        (F.lit(1) + F.col("_at_least") - F.col("_ties")).cast("int").alias("fee_rank"),
    ).orderBy("fee_rank", "city_clean")


CITY_SHIPPING_RANKING_SQL = """
WITH c AS (
  SELECT city_clean, COUNT(shipping_fee) AS fees,
         CAST(SUM(shipping_fee) AS DOUBLE) / CAST(COUNT(shipping_fee) AS DOUBLE) AS avg_shipping
  FROM kitchen_orders WHERE city_clean IS NOT NULL AND shipping_fee IS NOT NULL GROUP BY city_clean
)
SELECT city_clean, fees, avg_shipping,
       CAST(RANK() OVER (ORDER BY avg_shipping DESC) AS INTEGER) AS fee_rank
FROM c ORDER BY fee_rank, city_clean
"""


def refund_share(orders: DataFrame) -> DataFrame:
    """Refunded unit-price value against all unit-price value, in percent."""
    refunded = F.coalesce(F.sum(F.when(_is_refund(), F.col("price")).otherwise(F.lit(0))), F.lit(0))
    gross = F.sum("price")
    return orders.agg(
        refunded.cast(MONEY_SUM).alias("refund_total"), gross.cast(MONEY_SUM).alias("gross_sales")
    ).select(
        "refund_total",
        "gross_sales",
        F.try_divide(F.lit(100.0) * F.col("refund_total").cast("double"), F.col("gross_sales").cast("double")).alias(
            "percentage_refund"
        ),
    )


REFUND_SHARE_SQL = """
WITH s AS (
  SELECT CAST(COALESCE(SUM(CASE WHEN status_clean = 'refund' THEN price ELSE 0 END), 0) AS DECIMAL(28,2)) AS refund_total,
         CAST(SUM(price) AS DECIMAL(28,2)) AS gross_sales
  FROM kitchen_orders
)
SELECT refund_total, gross_sales,
       100.0 * CAST(refund_total AS DOUBLE) / NULLIF(CAST(gross_sales AS DOUBLE), 0) AS percentage_refund
FROM s
"""

MIN_ORDERS = 50


def avg_quantity_by_product(orders: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Mean completed quantity per (product, category) with at least
    ``min_orders`` completed rows."""
    return (
        _completed(orders)
        .groupBy("product_name", "category_clean")
        .agg(F.count(F.lit(1)).alias("_rows"), mean("quantity").alias("avg_quantity"))
        .where(F.col("_rows") >= min_orders)
        .select("product_name", "category_clean", "avg_quantity")
        .orderBy(F.desc_nulls_last("avg_quantity"), F.asc_nulls_last("product_name"), F.asc_nulls_last("category_clean"))
    )


AVG_QUANTITY_BY_PRODUCT_SQL = """
SELECT product_name, category_clean,
       CAST(SUM(quantity) AS DOUBLE) / NULLIF(CAST(COUNT(quantity) AS DOUBLE), 0) AS avg_quantity
FROM kitchen_orders
WHERE status_clean = 'complete'
GROUP BY product_name, category_clean
HAVING COUNT(*) >= 50
ORDER BY avg_quantity DESC NULLS LAST, product_name NULLS LAST, category_clean NULLS LAST
"""


def category_monthly_revenue(orders: DataFrame) -> DataFrame:
    """Completed rows and revenue per category and month number (years merged)."""
    return (
        _completed(orders)
        .groupBy("category_clean", F.month("sales_date").cast("int").alias("sales_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_sales").cast(MONEY_SUM).alias("revenue"))
        .orderBy(F.asc_nulls_last("category_clean"), F.asc_nulls_last("sales_month"))
    )


CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT category_clean, CAST(month(sales_date) AS INTEGER) AS sales_month, COUNT(*) AS orders,
       CAST(SUM(total_sales) AS DECIMAL(28,2)) AS revenue
FROM kitchen_orders
WHERE status_clean = 'complete'
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def peak_month_by_category(orders: DataFrame) -> DataFrame:
    """For each category, the month number with the highest completed revenue.
    Ties go to the earlier month; a null revenue or month ranks last."""
    monthly = category_monthly_revenue(orders).select(
        "category_clean", "sales_month", F.col("revenue").alias("total_revenue")
    )
    best_first = Window.partitionBy("category_clean").orderBy(
        F.desc_nulls_last("total_revenue"), F.asc_nulls_last("sales_month")
    )
    return (
        monthly.withColumn("_rank", F.row_number().over(best_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
        .orderBy(F.asc_nulls_last("category_clean"))
    )


PEAK_MONTH_BY_CATEGORY_SQL = """
WITH m AS (
  SELECT category_clean, CAST(month(sales_date) AS INTEGER) AS sales_month,
         CAST(SUM(total_sales) AS DECIMAL(28,2)) AS total_revenue
  FROM kitchen_orders WHERE status_clean = 'complete' GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category_clean
                               ORDER BY total_revenue DESC NULLS LAST, sales_month ASC NULLS LAST) AS rn
  FROM m
)
SELECT category_clean, sales_month, total_revenue FROM r WHERE rn = 1 ORDER BY 1 NULLS LAST
"""

PARETO_THRESHOLD = 80


def _pareto(revenue: DataFrame, groups: list[str], threshold) -> DataFrame:
    cum = running_total_desc(
        revenue, "revenue", "revenue", groups, running_col="_cum", ties_col="_ties", total_col="_total"
    )
    limit = F.lit(Decimal(str(threshold)))
    return cum.where(
        F.col("revenue").isNotNull() & (F.col("_cum") * F.lit(100) <= limit * F.col("_total"))
    ).select(
        *groups,
        "product_name",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        ratio(F.lit(100.0) * F.col("_cum").cast("double"), "_total").alias("cumulative_percentage"),
    )


def pareto_products(orders: DataFrame, threshold=PARETO_THRESHOLD) -> DataFrame:
    """Products that together make the first ``threshold`` percent of completed
    revenue, largest first.

    A product's cumulative share counts every product with revenue at least its
    own, so tied products share one share.  The product that crosses the line is
    left out; the test is exact (100 * cumulative <= threshold * total)."""
    revenue = _completed(orders).groupBy("product_name").agg(F.sum("total_sales").alias("revenue"))
    return _pareto(revenue, [], threshold).orderBy(F.desc("cumulative_percentage"), F.asc_nulls_last("product_name"))


PARETO_PRODUCTS_SQL = """
WITH rev AS (
  SELECT product_name, SUM(total_sales) AS revenue FROM kitchen_orders
  WHERE status_clean = 'complete' GROUP BY product_name
), cum AS (
  SELECT product_name, revenue,
         SUM(revenue) OVER (ORDER BY revenue DESC NULLS LAST) AS running,
         SUM(revenue) OVER () AS total
  FROM rev
)
SELECT product_name, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       100.0 * CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_percentage
FROM cum
WHERE revenue IS NOT NULL AND running * 100 <= 80 * total
ORDER BY cumulative_percentage DESC, product_name NULLS LAST
"""


def pareto_products_by_category(orders: DataFrame, threshold=PARETO_THRESHOLD) -> DataFrame:
    """``pareto_products`` computed separately inside each named category."""
    revenue = (
        _completed(orders)
        .where(F.col("category_clean").isNotNull())
        .groupBy("category_clean", "product_name")
        .agg(F.sum("total_sales").alias("revenue"))
    )
    return _pareto(revenue, ["category_clean"], threshold).orderBy(
        "category_clean", F.desc("cumulative_percentage"), F.asc_nulls_last("product_name")
    )


PARETO_PRODUCTS_BY_CATEGORY_SQL = """
WITH rev AS (
  SELECT category_clean, product_name, SUM(total_sales) AS revenue FROM kitchen_orders
  WHERE status_clean = 'complete' AND category_clean IS NOT NULL GROUP BY 1, 2
), cum AS (
  SELECT category_clean, product_name, revenue,
         SUM(revenue) OVER (PARTITION BY category_clean ORDER BY revenue DESC NULLS LAST) AS running,
         SUM(revenue) OVER (PARTITION BY category_clean) AS total
  FROM rev
)
SELECT category_clean, product_name, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       100.0 * CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_percentage
FROM cum
WHERE revenue IS NOT NULL AND running * 100 <= 80 * total
ORDER BY 1, cumulative_percentage DESC, product_name NULLS LAST
"""

REPEAT_MORE_THAN = 5


def repeat_customers(orders: DataFrame, more_than: int = REPEAT_MORE_THAN) -> DataFrame:
    """Customers with more than ``more_than`` completed rows that carry an
    order id (rows, not distinct orders).  Null names form one customer."""
    return (
        _completed(orders)
        .where(F.col("order_id").isNotNull())
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("transaction_frequency"))
        .where(F.col("transaction_frequency") > more_than)
        .orderBy(F.desc("transaction_frequency"), F.asc_nulls_last("customer_name"))
    )


REPEAT_CUSTOMERS_SQL = """
SELECT customer_name, COUNT(*) AS transaction_frequency
FROM kitchen_orders
WHERE status_clean = 'complete' AND order_id IS NOT NULL
GROUP BY customer_name
HAVING COUNT(*) > 5
ORDER BY transaction_frequency DESC, customer_name NULLS LAST
"""


def _customer_spans(orders: DataFrame) -> DataFrame:
    """Per customer: dated completed rows, first and last date.

    The gaps between a customer's consecutive dated rows sum to last - first and
    number rows - 1, so pooled and per-customer mean gaps are plain aggregates:
    no window has to hold a busy (or null-named) customer in one task.
    """
    return (
        _completed(orders)
        .where(F.col("sales_date").isNotNull())
        .groupBy("customer_name")
        .agg(
            F.count(F.lit(1)).alias("dated_rows"),
            F.min("sales_date").alias("first_date"),
            F.max("sales_date").alias("last_date"),
        )
    )


def avg_purchase_gap(orders: DataFrame) -> DataFrame:
    """Mean days between consecutive completed orders, pooled over all
    customers' gaps.  One row; null when there is no gap."""
    spans = _customer_spans(orders)
    return spans.agg(
        F.try_divide(
            F.sum(F.datediff("last_date", "first_date")).cast("double"),
            F.sum(F.col("dated_rows") - 1).cast("double"),
        ).alias("avg_day_break")
    )


AVG_PURCHASE_GAP_SQL = """
WITH h AS (
  SELECT customer_name, sales_date,
         LAG(sales_date) OVER (PARTITION BY customer_name ORDER BY sales_date) AS prev
  FROM kitchen_orders WHERE status_clean = 'complete' AND sales_date IS NOT NULL
)
SELECT CAST(SUM(date_diff('day', prev, sales_date)) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_day_break
FROM h WHERE prev IS NOT NULL
"""


def fastest_repeat_customer(orders: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` customers with the smallest mean gap between completed orders
    (two dated rows qualify).  Ties go to the name, nulls last."""
    spans = _customer_spans(orders).where(F.col("dated_rows") >= 2)
    return (
        spans.select(
            "customer_name",
            (F.datediff("last_date", "first_date").cast("double") / (F.col("dated_rows") - 1).cast("double")).alias(
                "avg_day_break"
            ),
        )
        .orderBy(F.asc("avg_day_break"), F.asc_nulls_last("customer_name"))
        .limit(n)
    )


FASTEST_REPEAT_CUSTOMER_SQL = """
WITH h AS (
  SELECT customer_name, sales_date,
         LAG(sales_date) OVER (PARTITION BY customer_name ORDER BY sales_date) AS prev
  FROM kitchen_orders WHERE status_clean = 'complete' AND sales_date IS NOT NULL
)
SELECT customer_name,
       CAST(SUM(date_diff('day', prev, sales_date)) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_day_break
FROM h WHERE prev IS NOT NULL
GROUP BY customer_name
ORDER BY avg_day_break, customer_name NULLS LAST
LIMIT 1
"""


def customer_purchase_profile(orders: DataFrame) -> DataFrame:
    """One row per customer with completed rows: orders, revenue, first and last
    purchase date and mean gap in days."""
    dated = F.count("sales_date")
    return (
        _completed(orders)
        .groupBy("customer_name")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("total_sales").cast(MONEY_SUM).alias("revenue"),
            F.min("sales_date").alias("first_date"),
            F.max("sales_date").alias("last_date"),
            dated.alias("_dated"),
        )
        .select(
            "customer_name",
            "orders",
            "revenue",
            "first_date",
            "last_date",
            F.when(
                F.col("_dated") >= 2,
                F.datediff("last_date", "first_date").cast("double") / (F.col("_dated") - 1).cast("double"),
            ).alias("avg_day_break"),
        )
    )


CUSTOMER_PURCHASE_PROFILE_SQL = """
SELECT customer_name, COUNT(order_id) AS orders, CAST(SUM(total_sales) AS DECIMAL(28,2)) AS revenue,
       MIN(sales_date) AS first_date, MAX(sales_date) AS last_date,
       CASE WHEN COUNT(sales_date) >= 2
            THEN CAST(date_diff('day', MIN(sales_date), MAX(sales_date)) AS DOUBLE) / CAST(COUNT(sales_date) - 1 AS DOUBLE)
       END AS avg_day_break
FROM kitchen_orders WHERE status_clean = 'complete'
GROUP BY customer_name
"""


def refund_rate_by_product(orders: DataFrame) -> DataFrame:
    """Refunded order rows as a percentage of all order rows, per product;
    rows without an order id are not counted."""
    return (
        orders.groupBy("product_name")
        .agg(
            F.count(F.when(_is_refund(), F.col("order_id"))).alias("total_refund"),
            F.count("order_id").alias("total_order"),
        )
        .withColumn("refund_rate", percent_half_up("total_refund", "total_order"))
        .orderBy(F.desc_nulls_last("refund_rate"), F.asc_nulls_last("product_name"))
    )


REFUND_RATE_BY_PRODUCT_SQL = """
WITH r AS (
  SELECT product_name,
         COUNT(CASE WHEN status_clean = 'refund' THEN order_id END) AS total_refund,
         COUNT(order_id) AS total_order
  FROM kitchen_orders GROUP BY product_name
)
SELECT product_name, total_refund, total_order,
       CAST((20000 * total_refund + total_order) // NULLIF(2 * total_order, 0) AS DOUBLE) / 100.0 AS refund_rate
FROM r ORDER BY refund_rate DESC NULLS LAST, product_name NULLS LAST
"""

REFUND_TARGET = "0.05"


def recoverable_revenue(orders: DataFrame, target=REFUND_TARGET) -> DataFrame:
    """Products whose refunded share of revenue is above ``target``, with the
    revenue that a drop to the target would keep: refund - target * total."""
    t = F.lit(Decimal(str(target)))
    per_product = orders.groupBy("product_name").agg(
        F.coalesce(F.sum(F.when(_is_refund(), F.col("total_sales")).otherwise(F.lit(0))), F.lit(0))
        .cast(MONEY_SUM)
        .alias("refund_money"),
        F.sum("total_sales").alias("_total"),
    )
    return (
        per_product.where(F.col("refund_money") > t * F.col("_total"))
        .select(
            "product_name",
            "refund_money",
            ratio("refund_money", "_total").alias("final_refund_rate"),
            F.round(F.col("refund_money") - t * F.col("_total"), 2).cast("decimal(38,2)").alias("potential_revenue"),
        )
        .orderBy(F.desc("potential_revenue"), F.asc_nulls_last("product_name"))
    )


RECOVERABLE_REVENUE_SQL = """
WITH r AS (
  SELECT product_name,
         CAST(COALESCE(SUM(CASE WHEN status_clean = 'refund' THEN total_sales ELSE 0 END), 0) AS DECIMAL(28,2)) AS refund_money,
         SUM(total_sales) AS total
  FROM kitchen_orders GROUP BY product_name
)
SELECT product_name, refund_money,
       CAST(refund_money AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS final_refund_rate,
       CAST(ROUND(refund_money - 0.05 * total, 2) AS DECIMAL(38,2)) AS potential_revenue
FROM r WHERE refund_money > 0.05 * total
ORDER BY potential_revenue DESC, product_name NULLS LAST
"""


def refund_by_category(orders: DataFrame) -> DataFrame:
    """Rows, refunds, revenue and refunded revenue per named category."""
    refund_sales = F.when(_is_refund(), F.col("total_sales"))
    return (
        orders.where(F.col("category_clean").isNotNull())
        .groupBy("category_clean")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(_is_refund()).alias("refunds"),
            F.sum("total_sales").cast(MONEY_SUM).alias("revenue"),
            F.coalesce(F.sum(refund_sales), F.lit(0)).cast(MONEY_SUM).alias("refund_revenue"),
        )
        .withColumn("refund_rate", percent_half_up("refunds", "orders"))
        .orderBy(F.desc("refund_revenue"), "category_clean")
    )


REFUND_BY_CATEGORY_SQL = """
WITH r AS (
  SELECT category_clean, COUNT(*) AS orders,
         CAST(COUNT(CASE WHEN status_clean = 'refund' THEN 1 END) AS BIGINT) AS refunds,
         CAST(SUM(total_sales) AS DECIMAL(28,2)) AS revenue,
         CAST(COALESCE(SUM(CASE WHEN status_clean = 'refund' THEN total_sales END), 0) AS DECIMAL(28,2)) AS refund_revenue
  FROM kitchen_orders WHERE category_clean IS NOT NULL GROUP BY category_clean
)
SELECT *, CAST((20000 * refunds + orders) // (2 * orders) AS DOUBLE) / 100.0 AS refund_rate
FROM r ORDER BY refund_revenue DESC, category_clean
"""


def refund_rate_by_city(orders: DataFrame) -> DataFrame:
    """Rows, refunds, revenue, refunded revenue and mean shipping fee per named
    city, with the refund rate as a percentage of rows: shipping fees follow
    the city, so the two columns side by side show whether distance goes with
    refunds."""
    refund_sales = F.when(_is_refund(), F.col("total_sales"))
    return (
        orders.where(F.col("city_clean").isNotNull())
        .groupBy("city_clean")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(_is_refund()).alias("refunds"),
            F.sum("total_sales").cast(MONEY_SUM).alias("revenue"),
            F.coalesce(F.sum(refund_sales), F.lit(0)).cast(MONEY_SUM).alias("refund_revenue"),
            mean("shipping_fee").alias("avg_shipping"),
        )
        .withColumn("refund_rate", percent_half_up("refunds", "orders"))
        .orderBy(F.desc_nulls_last("refund_rate"), "city_clean")
    )


REFUND_RATE_BY_CITY_SQL = """
WITH r AS (
  SELECT city_clean, COUNT(*) AS orders,
         CAST(COUNT(CASE WHEN status_clean = 'refund' THEN 1 END) AS BIGINT) AS refunds,
         CAST(SUM(total_sales) AS DECIMAL(28,2)) AS revenue,
         CAST(COALESCE(SUM(CASE WHEN status_clean = 'refund' THEN total_sales END), 0) AS DECIMAL(28,2)) AS refund_revenue,
         CAST(SUM(shipping_fee) AS DOUBLE) / CAST(NULLIF(COUNT(shipping_fee), 0) AS DOUBLE) AS avg_shipping
  FROM kitchen_orders WHERE city_clean IS NOT NULL GROUP BY city_clean
)
SELECT *, CAST((20000 * refunds + orders) // (2 * orders) AS DOUBLE) / 100.0 AS refund_rate
FROM r ORDER BY refund_rate DESC NULLS LAST, city_clean
"""


def repeat_gap_by_category(orders: DataFrame) -> DataFrame:
    """Mean days between a customer's consecutive completed orders within one
    named category, pooled over all customers' gaps in that category, with the
    number of repeating customers and of gaps.  Null customer names form one
    customer, as in the other gap analyses.

    As in ``avg_purchase_gap``, a customer's gaps within a category sum to
    last - first and number dated rows - 1, so no window holds a busy
    customer's rows in one task: two aggregations, both combined map-side."""
    spans = (
        _completed(orders)
        .where(F.col("sales_date").isNotNull() & F.col("category_clean").isNotNull())
        .groupBy("category_clean", "customer_name")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("sales_date").alias("_first"),
            F.max("sales_date").alias("_last"),
        )
        .where(F.col("_rows") >= 2)
    )
    return (
        spans.groupBy("category_clean")
        .agg(
            F.count(F.lit(1)).alias("repeat_customers"),
            F.sum(F.col("_rows") - 1).alias("gaps"),
            F.sum(F.datediff("_last", "_first")).alias("_days"),
        )
        .select(
            "category_clean",
            "repeat_customers",
            "gaps",
            (F.col("_days").cast("double") / F.col("gaps").cast("double")).alias("avg_day_break"),
        )
        .orderBy("avg_day_break", "category_clean")
    )


REPEAT_GAP_BY_CATEGORY_SQL = """
WITH h AS (
  SELECT category_clean, customer_name, sales_date,
         LAG(sales_date) OVER (PARTITION BY category_clean, customer_name ORDER BY sales_date) AS prev
  FROM kitchen_orders
  WHERE status_clean = 'complete' AND sales_date IS NOT NULL AND category_clean IS NOT NULL
)
SELECT category_clean,
       COUNT(DISTINCT customer_name) + MAX(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) AS repeat_customers,
       COUNT(*) AS gaps,
       CAST(SUM(date_diff('day', prev, sales_date)) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_day_break
FROM h WHERE prev IS NOT NULL
GROUP BY category_clean
ORDER BY avg_day_break, category_clean
"""


def refund_rate_by_product_and_city(orders: DataFrame) -> DataFrame:
    """Rows, refunds, refund rate and refunded revenue per named product and
    city, so that a product refunded on one route stands out from one refunded
    everywhere.  At most products x cities rows, however many orders."""
    refund_sales = F.when(_is_refund(), F.col("total_sales"))
    return (
        orders.where(F.col("product_name").isNotNull() & F.col("city_clean").isNotNull())
        .groupBy("product_name", "city_clean")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(_is_refund()).alias("refunds"),
            F.coalesce(F.sum(refund_sales), F.lit(0)).cast(MONEY_SUM).alias("refund_revenue"),
        )
        .withColumn("refund_rate", percent_half_up("refunds", "orders"))
        .orderBy(F.desc_nulls_last("refund_rate"), "product_name", "city_clean")
    )


REFUND_RATE_BY_PRODUCT_AND_CITY_SQL = """
WITH r AS (
  SELECT product_name, city_clean, COUNT(*) AS orders,
         CAST(COUNT(CASE WHEN status_clean = 'refund' THEN 1 END) AS BIGINT) AS refunds,
         CAST(COALESCE(SUM(CASE WHEN status_clean = 'refund' THEN total_sales END), 0) AS DECIMAL(28,2)) AS refund_revenue
  FROM kitchen_orders WHERE product_name IS NOT NULL AND city_clean IS NOT NULL
  GROUP BY product_name, city_clean
)
SELECT *, CAST((20000 * refunds + orders) // (2 * orders) AS DOUBLE) / 100.0 AS refund_rate
FROM r ORDER BY refund_rate DESC NULLS LAST, product_name, city_clean
"""
