"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever shipped to every executor.
BROADCAST_MAX_ROWS = 100_000


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition that treats null keys as equal."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension whose keys are unique, broadcasting the
    dimension only when it is proven small.

    The bound is checked with ``dim.limit(max_rows + 1).count()``, which stops
    scanning once the bound is exceeded.  Beyond it both are shuffled and each task
    looks its facts up in a hash table of its share of the dimension.  A merge join
    would sort the facts, which takes memory for all of a task's facts.
    """
    small = dim.limit(max_rows + 1).count() <= max_rows
    return facts.join(F.broadcast(dim) if small else dim.hint("shuffle_hash"), on, how)
