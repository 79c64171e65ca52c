"""Table audits that work on any DataFrame: repeated rows, column profiles and
declared-constraint checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _grouped_rows(df: DataFrame) -> DataFrame:
    """Distinct rows (nulls equal) with their multiplicity ``_n``.

    Grouping by every column is one shuffle; repeats collapse in the map-side
    partial aggregate, so even a row repeated millions of times is cheap."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows that repeat an earlier identical row (rows minus distinct rows).
    Duplicates are counted, never removed.  One row."""
    return _grouped_rows(df).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("total_duplicated")
    )


def _type_names(df: DataFrame):
    pairs = []
    for field in df.schema.fields:
        pairs += [F.lit(field.name), F.lit(field.dataType.simpleString())]
    return F.create_map(*pairs)


def _unpivot_counts(stats: DataFrame, df: DataFrame, ids: list[str]) -> DataFrame:
    cols = df.columns
    long_form = stats.unpivot(ids, cols, "column_name", "non_null_count")
    return long_form.select(
        "column_name",
        _type_names(df)[F.col("column_name")].alias("data_type"),
        F.col("non_null_count").cast("bigint").alias("non_null_count"),
        *[F.col(i) for i in ids],
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Each column's Spark type, its non-null count and the row count: one
    aggregate pass, then one output row per column."""
    stats = df.agg(
        *[F.count(F.col(c)).alias(c) for c in df.columns],
        F.count(F.lit(1)).alias("row_count"),
    )
    return _unpivot_counts(stats, df, ["row_count"])


def profile_with_duplicates(df: DataFrame) -> DataFrame:
    """``profile_columns`` plus the repeated-row count, from one grouping of
    the table by all columns (non-null counts are weighted by multiplicity)."""
    grouped = _grouped_rows(df)
    stats = grouped.agg(
        *[F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("_n"))), F.lit(0)).alias(c) for c in df.columns],
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicated_rows"),
    )
    return _unpivot_counts(stats, df, ["row_count", "duplicated_rows"])


def constraint_violations(
    df: DataFrame,
    table_name: str,
    key: str | None,
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """Audit a table against its declared key and string lengths.

    One row per rule: ``null_key`` and ``duplicate_key`` on the key (when the
    table has one), and ``too_long`` per length-limited column, counting
    non-null values longer than the limit in characters.  Zero counts are
    kept.  Columns: table_name, rule, column_name, violations."""
    aggs = []
    labels: list[tuple[str, str, str]] = []
    if key is not None:
        null_keys = F.count_if(F.col(key).isNull())
        aggs.append(null_keys.alias("_null_key"))
        aggs.append((F.count(F.lit(1)) - F.count_distinct(F.col(key)) - null_keys).alias("_duplicate_key"))
        labels += [("_null_key", "null_key", key), ("_duplicate_key", "duplicate_key", key)]
    for i, (col_name, limit) in enumerate(max_lengths.items()):
        alias = f"_too_long_{i}"
        aggs.append(F.count_if(F.char_length(F.col(col_name)) > limit).alias(alias))
        labels.append((alias, "too_long", col_name))
    stats = df.agg(*aggs)
    rule_rows = [
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(alias).cast("bigint").alias("violations"))
        for alias, rule, col in labels
    ]
    return stats.select(F.explode(F.array(*rule_rows)).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.rule", "r.column_name", "r.violations"
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
