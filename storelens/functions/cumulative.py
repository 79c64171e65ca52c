"""Running totals over a descending order without a single-partition window.

``running_total_desc`` adds, to every row, the sum of a weight over the rows of
its group whose order value is at least its own (ties included, as SQL's
default RANGE frame does), the sum over exact ties, and the group total.

A plain ``sum().over(Window.orderBy(...))`` moves every row to one task.  Here
rows are cut into value buckets at approximate quantiles of the order value
(computed once, as a scalar subquery), so that

* a row's running total = total of all higher buckets + running total inside
  its own bucket;
* the inside part is a window partitioned by (group, bucket): many tasks;
* the higher-bucket part comes from a table of bucket totals with one row per
  (group, bucket), small whatever the input size.

Equal values always fall into one bucket, so ties share one total.  Rows with a
null order value get null results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def running_total_desc(
    df: DataFrame,
    order_col: str,
    weight_col: str,
    group_cols: Sequence[str] = (),
    *,
    running_col: str = "running_total",
    ties_col: str = "tie_total",
    total_col: str = "group_total",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    groups = list(group_cols)
    v = F.col(order_col)
    w = F.col(weight_col)

    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        splits = (
            df.where(v.isNotNull())
            .select(F.percentile_approx(v.cast("double"), probs, 10 * buckets).alias("s"))
            .scalar()
        )
        # Bucket 0 holds the largest values; no rows means no splits.
        above = F.coalesce(F.size(F.filter(F.col("_splits"), lambda s: s > v.cast("double"))), F.lit(0))
        b = df.withColumn("_splits", splits).withColumn("_bucket", F.when(v.isNull(), F.lit(-1)).otherwise(above))
        b = b.drop("_splits")
    else:
        b = df.withColumn("_bucket", F.when(v.isNull(), F.lit(-1)).otherwise(F.lit(0)))

    inside = Window.partitionBy(*groups, "_bucket").orderBy(v.desc())
    b = b.withColumn(
        "_inside", F.sum(w).over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn(ties_col, F.sum(w).over(inside.rangeBetween(Window.currentRow, Window.currentRow)))

    totals = (
        b.where(F.col("_bucket") >= 0)
        .groupBy(*groups, "_bucket")
        .agg(F.sum(w).alias("_btotal"))
    )
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col("_bucket").alias("_tb"),
        F.sum("_btotal").over(before).alias("_offset"),
        F.sum("_btotal").over(Window.partitionBy(*groups)).alias("_gtotal"),
    )

    cond = F.col("_bucket") == F.col("_tb")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = b.join(totals, cond, "left")
    offset = F.coalesce(F.col("_offset"), F.lit(0))
    return joined.select(
        *df.columns,
        F.when(v.isNotNull(), offset + F.col("_inside")).alias(running_col),
        F.when(v.isNotNull(), F.col(ties_col)).alias(ties_col),
        F.col("_gtotal").alias(total_col),
    )

