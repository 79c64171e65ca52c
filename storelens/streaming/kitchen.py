"""Valid-orders ingest from order files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storelens.operators.kitchen import valid_orders
from storelens.sources.schemas import KITCHEN_ORDERS


def start_valid_orders_ingest(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream parquet order files from ``source_dir`` with the declared schema
    (a file with a column of another type fails the query), keep rows with an
    order id and append them to the parquet table at ``target``.

    The file sink records each committed batch in its own log and the source
    records consumed files in the checkpoint, so after a restart every kept
    row is in the table exactly as often as in the input."""
    reader = spark.readStream.schema(KITCHEN_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    kept = valid_orders(reader.parquet(source_dir))
    writer = kept.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_valid_orders(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table (only rows of committed batches are visible)."""
    return spark.read.schema(KITCHEN_ORDERS).parquet(target)
