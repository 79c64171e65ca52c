"""Ratios and percentages with explicit rounding and null rules.

Divisions never raise: a zero or null divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as a double; null when den is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent_half_up(num, den) -> Column:
    """100 * num / den for non-negative integer counts, rounded half away from
    zero to 2 places, as a double; null when den is zero or null.

    The rounding is done in integer arithmetic on the exact ratio: the value in
    hundredths is floor((20000 * num + den) / (2 * den)).  ``a - pmod(a, b)``
    is an exact multiple of ``b``, so the division below is exact.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    a = n * F.lit(20000) + d
    b = d * F.lit(2)
    hundredths = F.try_divide(a - F.pmod(a, b), b)
    return F.when(d > 0, hundredths / F.lit(100.0))


def mean(col_name: str) -> Column:
    """Mean of the non-null values as a double: exact sum over the count."""
    return F.try_divide(
        F.sum(F.col(col_name)).cast("double"), F.count(F.col(col_name)).cast("double")
    )
