"""Typed access to the input tables stored as parquet.

``read_table`` reads ``<base_dir>/<name>.parquet`` and checks it against the
declared schema before any data is scanned: the check uses only the file
footers, so a wrong column type fails the job at once instead of part-way
through.  The result is a plain lazy DataFrame; filters and projections placed
on it still reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storelens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it in another type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in declared order, failing on any mismatch."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the declared tables from a folder of parquet tables."""
    df = spark.read.parquet(table_path(base_dir, name))
    return conform(df, SCHEMAS[name], name)
