"""Storage layout of the clean enriched event table.

The table is partitioned by ``day`` = ``time div 24``: a day is the unit that
batch jobs write, and time-ranged reads (spot checks, rollups of
recent hours) prune to the days they need.  Within a day, rows are written in
``time`` order, so parquet row-group statistics narrow hour filters further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.schemas import ENRICHED_EVENTS

HOURS_PER_DAY = 24
STORED_CLEAN = T.StructType(ENRICHED_EVENTS.fields + [T.StructField("day", T.IntegerType())])
CLEAN_COLUMNS = [f.name for f in ENRICHED_EVENTS.fields]


def day_of(time_col: Column) -> Column:
    return F.floor(time_col / F.lit(HOURS_PER_DAY)).cast("int")


def write_by_day(df: DataFrame, path: str, mode: str) -> None:
    """Write ``df`` partitioned by day.

    Adaptive execution sizes the writing tasks: it splits a busy day and lets one
    task write several quiet ones, so small tables stay in few files."""
    by_day = df.withColumn("day", day_of(F.col("time"))).hint("rebalance", "day")
    by_day.sortWithinPartitions("day", "time").write.mode(mode).partitionBy("day").parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean table including its ``day`` column."""
    return spark.read.schema(STORED_CLEAN).parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean table with the 13 enriched columns."""
    return read_stored(spark, path).select(*CLEAN_COLUMNS)
