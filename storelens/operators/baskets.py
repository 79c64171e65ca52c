"""Which cookware products go to the same customers, for bundles.

A customer buys a product by having one completed row with it, on any date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.kitchen import COMPLETE

#: Products of one customer that a task pairs with all others at a time.
PRODUCTS_PER_PART = 200


def purchases(orders: DataFrame) -> DataFrame:
    """Every customer and product once, from completed rows that name both."""
    completed = orders.where(F.col("status_clean") == COMPLETE).dropna(subset=["customer_name", "product_name"])
    return completed.select("customer_name", "product_name").distinct()


def shared_customers(bought: DataFrame, per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """``product``, ``other`` and ``shared``, the customers of both, for each pair once.

    Pairs are made within a customer.  Someone who bought very much would keep one
    task busy, so a customer's products are dealt into parts, and each part meets all
    products of the customer on its own."""
    parts = bought.groupBy("customer_name").agg(F.ceil(F.count(F.lit(1)) / per_part).cast("int").alias("parts"))
    sized = bought.join(parts, "customer_name")
    part = F.pmod(F.xxhash64("product_name"), F.col("parts")).cast("int")
    left = sized.select("customer_name", F.col("product_name").alias("product"), part.alias("part"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    right = sized.select("customer_name", F.col("product_name").alias("other"), every.alias("part"))
    pairs = left.join(right, ["customer_name", "part"]).where("product < other")
    return pairs.groupBy("product", "other").agg(F.count(F.lit(1)).alias("shared"))


def product_bundles(orders: DataFrame) -> DataFrame:
    """Pairs of products with customers in common: the popular one, the slower one and
    ``lift``, how many times more customers they share than by chance."""
    bought = purchases(orders)
    customers = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("customers"))
    total = bought.agg(F.count_distinct("customer_name")).scalar()
    sides = [customers.toDF(name, f"{name}_customers") for name in ("product", "other")]
    pairs = shared_customers(bought).join(sides[0], "product").join(sides[1], "other")
    # With equal numbers the smaller name, ``product``, counts as the popular one.
    first = F.col("product_customers") >= F.col("other_customers")
    pick = lambda a, b, name: F.when(first, F.col(a)).otherwise(F.col(b)).alias(name)
    return pairs.select(
        pick("product", "other", "popular_product"),
        pick("other", "product", "slow_product"),
        pick("product_customers", "other_customers", "popular_customers"),
        pick("other_customers", "product_customers", "slow_customers"),
        F.col("shared").alias("shared_customers"),
        (F.col("shared") * total / (F.col("product_customers") * F.col("other_customers"))).alias("lift"),
    )


PRODUCT_BUNDLES_SQL = """
WITH b AS (
  SELECT DISTINCT customer_name, product_name FROM kitchen_orders
  WHERE status_clean = 'complete' AND customer_name IS NOT NULL AND product_name IS NOT NULL
), c AS (SELECT product_name, COUNT(*) AS n FROM b GROUP BY 1)
SELECT p.product_name AS popular_product, s.product_name AS slow_product, p.n AS popular_customers, s.n AS slow_customers,
       COUNT(*) AS shared_customers,
       COUNT(*) * (SELECT COUNT(DISTINCT customer_name) FROM b) / CAST(p.n * s.n AS DOUBLE) AS lift
FROM b x JOIN b y ON x.customer_name = y.customer_name JOIN c p ON p.product_name = x.product_name
JOIN c s ON s.product_name = y.product_name AND (p.n > s.n OR p.n = s.n AND p.product_name < s.product_name)
GROUP BY 1, 2, 3, 4
"""
