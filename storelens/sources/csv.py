"""CSV loaders for exports of the shop and loyalty tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.schemas import FURNITURE_ORDERS, SCHEMAS

# Cell texts that spreadsheet-style CSV readers (pandas among them) treat as
# missing by default.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


# Types that a column without a declared type is tried for, narrowest first.
INFERRED_TYPES = ["bigint", "double", "timestamp"]


def load_rewards_table(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read an offers, members or events CSV export with its declared column
    types.  The header must name the declared columns; a cell that does not
    fit its type fails the job (FAILFAST).  Doubled quotes inside quoted cells
    are read as one quote.  ``multi_line`` allows line breaks inside quoted
    cells; each file is then read by one task."""
    return (
        spark.read.schema(SCHEMAS[table])
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def load_orders_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = FURNITURE_ORDERS, multi_line: bool = False
) -> DataFrame:
    """Read an order export with a header.

    Cells are read as text, the usual missing-value tokens (``NA``, ``N/A``,
    ``null``, empty, ...) become null, and each column is then cast to its
    declared type; under ANSI mode a cell that does not fit fails the job.
    Without a schema, a column gets the first of whole number, double and
    timestamp that fits all its cells, else text.  Quoted cells may hold commas
    and doubled quotes, and line breaks with ``multi_line``; each file is then
    read by one task."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        reader = reader.schema(text_schema).option("enforceSchema", False)
    raw = reader.csv(path)
    missing = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    cells = raw.select(
        *[F.when(~F.array_contains(missing, raw[f"`{c}`"]), raw[f"`{c}`"]).alias(c) for c in raw.columns]
    )
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else _infer_types(cells)
    return cells.select(*[cells[f"`{c}`"].cast(types[c]).alias(c) for c in cells.columns])


def _infer_types(cells: DataFrame) -> dict[str, str]:
    """The narrowest type that fits all cells of each column, from all rows."""
    misfits = [
        F.count_if(cells[f"`{c}`"].isNotNull() & cells[f"`{c}`"].try_cast(kind).isNull()).alias(f"{i} {kind}")
        for i, c in enumerate(cells.columns)
        for kind in INFERRED_TYPES
    ]
    filled = [F.count(cells[f"`{c}`"]).alias(f"{i} filled") for i, c in enumerate(cells.columns)]
    found = cells.agg(*misfits, *filled).first().asDict()
    return {
        c: next((kind for kind in INFERRED_TYPES if found[f"{i} filled"] and not found[f"{i} {kind}"]), "string")
        for i, c in enumerate(cells.columns)
    }


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, keeping every cell's text exactly
    (no trimming; quotes doubled), so that the loaders above read it back
    unchanged."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
