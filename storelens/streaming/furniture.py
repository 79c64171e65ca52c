"""Completed furniture revenue per city, kept current as order rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.operators import furniture as Fu
from storelens.sources.schemas import FURNITURE_ORDERS


def start_city_revenue(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream raw order files, clean them as the batch job does and keep the
    completed revenue per city as a streaming aggregation.

    Every row counts, repeats included.  The running totals live in the
    checkpointed state store (one entry per city); after each micro-batch the
    complete result replaces the table at ``target``, which makes a re-run
    batch harmless."""
    reader = spark.readStream.schema(FURNITURE_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    prepared = Fu.extract_city(Fu.fill_missing_address(reader.parquet(source_dir)))
    totals = (
        prepared.where(F.col("status") == Fu.COMPLETED)
        .groupBy("city")
        .agg(F.sum("total_sales").alias("total_sales"))
    )

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_result)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_city_revenue(spark: SparkSession, target: str) -> DataFrame:
    return (
        spark.read.parquet(target)
        .select("city", F.coalesce("total_sales", F.lit(0)).cast(Fu.MONEY_SUM).alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc("city"))
    )
