"""Cookware customers grouped by how recently, how often and for how much they buy.

The groups are those of k-means over the three standardised measures.  Customers
with equal measures are one weighted point, so they stay together and the passes
run over the distinct points only.  The centres are first fitted to a bounded
sample; passes over all points then move them until they rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.kitchen import COMPLETE, MONEY_SUM

MEASURES = ["days_since_last", "orders", "revenue"]
#: Distinct points that the first centres are fitted to.
SAMPLE = 20_000
#: Share of customers that a last pass may still find nearer to another centre.
RESTLESS = 0.002
MAX_PASSES = 100


def customer_measures(orders: DataFrame) -> DataFrame:
    """Days since the last completed order, number of orders and revenue per customer."""
    completed = orders.where(F.col("status_clean") == COMPLETE).dropna(subset=["customer_name", "sales_date"])
    latest = completed.agg(F.max("sales_date")).scalar()
    return completed.groupBy("customer_name").agg(
        F.date_diff(latest, F.max("sales_date")).alias("days_since_last"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def weighted_points(measures: DataFrame) -> DataFrame:
    """The distinct measures with ``weight``, their customers, and ``x``, the measures
    less their means in standard deviations; one that is constant becomes 0."""
    as_double = [F.col(m).cast("double") for m in MEASURES]
    moments = measures.agg(*map(F.avg, as_double), *map(F.stddev_pop, as_double)).first()
    scaled = [(m - F.lit(moments[i])) / F.lit(moments[i + 3]) if moments[i + 3] else F.lit(0.0) for i, m in enumerate(as_double)]
    points = measures.groupBy(*MEASURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return points.select("*", F.array(*scaled).alias("x"))


def fit_sample(x: np.ndarray, weight: np.ndarray, k: int) -> np.ndarray:
    """Centres of ``k`` groups, none empty, or of as many as there are different points."""
    squares = lambda centres: np.square(x[:, None] - centres).sum(axis=2)
    centres = x[[np.argmax(weight)]]
    while len(centres) < k and squares(centres).min(axis=1).max() > 0:
        centres = np.vstack([centres, x[np.argmax(squares(centres).min(axis=1) * weight)]])
    for _ in range(MAX_PASSES):
        distance = squares(centres)
        groups = [distance.argmin(axis=1) == g for g in range(len(centres))]
        farthest = x[np.argmax(distance.min(axis=1) * weight)]  # where an empty group starts anew
        moved = np.array([np.average(x[own], axis=0, weights=weight[own]) if own.any() else farthest for own in groups])
        if np.allclose(moved, centres):
            break
        centres = moved
    return centres


def nearest_group(x: Column, centres: np.ndarray) -> Column:
    """Index of the nearest centre, the first of equally near ones."""
    distance = lambda c: sum((x[i] - F.lit(float(v))) * (x[i] - F.lit(float(v))) for i, v in enumerate(c))
    return F.array_min(F.array(*(F.struct(distance(c).alias("d"), F.lit(g).alias("g")) for g, c in enumerate(centres)))).getField("g")


def settle(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Moves the centres to the means of their groups until nearly all customers stay
    with the group whose mean is nearest."""
    x, weight = F.col("x"), F.col("weight")
    means = F.array(*(F.sum(x[i] * weight) / F.sum(weight) for i in range(len(MEASURES))))
    for _ in range(MAX_PASSES):
        moved = centres.copy()
        for row in points.groupBy(nearest_group(x, centres).alias("g")).agg(means.alias("x")).collect():
            moved[row["g"]] = row["x"]
        leaves = nearest_group(x, centres) != nearest_group(x, moved)
        if points.agg(F.sum(F.when(leaves, weight).otherwise(0.0)) / F.sum(weight)).first()[0] <= RESTLESS:
            return centres
        centres = moved
    return centres


def customer_value_groups(orders: DataFrame, checkpoint: str, groups: int = 5) -> DataFrame:
    """Each customer's measures and ``value_group``, numbered from 1 by mean revenue,
    highest first.  ``checkpoint`` is a folder for the measures and points, which the
    passes read again; earlier ones there are replaced."""
    spark = orders.sparkSession
    customer_measures(orders).write.mode("overwrite").parquet(f"{checkpoint}/measures")
    measures = spark.read.parquet(f"{checkpoint}/measures")
    weighted_points(measures).write.mode("overwrite").parquet(f"{checkpoint}/points")
    points = spark.read.parquet(f"{checkpoint}/points")

    sample = points.orderBy(F.xxhash64(*MEASURES), *MEASURES).limit(SAMPLE).select("x", "weight").collect()
    if not sample:
        return measures.withColumn("value_group", F.lit(None).cast("int"))
    centres = fit_sample(np.array([r["x"] for r in sample]), np.array([r["weight"] for r in sample]), groups)
    grouped = points.withColumn("g", nearest_group(F.col("x"), settle(points, centres)))
    revenue = F.sum(F.col("revenue").cast("double") * F.col("weight")) / F.sum("weight")
    order = [r["g"] for r in grouped.groupBy("g").agg(revenue.alias("mean")).orderBy(F.desc("mean"), "g").collect()]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("g")).cast("int")
    return measures.join(grouped.select(*MEASURES, number.alias("value_group")), MEASURES).select("customer_name", *MEASURES, "value_group")
