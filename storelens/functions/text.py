"""Text helpers for addresses and currency labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separator controls that Python's
# str.strip also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def strip_whitespace(s: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs,
    newlines, no-break and other Unicode spaces)."""
    return F.regexp_replace(s, _STRIP, "")


def city_from_address(address: Column) -> Column:
    """The part of an address after its last comma, stripped.  An address
    without a comma gives the whole stripped text; a trailing comma gives ''."""
    return strip_whitespace(F.substring_index(address, ",", -1))


def rupiah_label(amount: Column) -> Column:
    """Short rupiah label for chart bars.

    From one billion: ``Rp 1.35 Miliar``; from one million: ``Rp 1.12 Juta``;
    below: ``Rp 3,800`` with thousands separators.  Rounding is half to even
    on the double's exact binary value, as Python's format mini-language does.
    """
    x = amount.cast("double")
    return (
        F.when(x >= 1e9, F.concat(F.lit("Rp "), _two_decimals(x / 1e9), F.lit(" Miliar")))
        .when(x >= 1e6, F.concat(F.lit("Rp "), _two_decimals(x / 1e6), F.lit(" Juta")))
        .otherwise(F.concat(F.lit("Rp "), F.format_number(x, 0)))
    )


def _two_decimals(x: Column) -> Column:
    """Two decimals without thousands separators (pattern form of
    ``format_number``)."""
    return F.call_function("format_number", x, F.lit("0.00"))
