"""Demographic bands of the loyalty programme.

The band edges and labels are the programme's fixed segment definitions:
ages under 29, 29 to 40, 41 to 56 and the rest; yearly incomes under 30000,
30000 to 58020, 58021 to 94000 and the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band labels, youngest first.
AGE_GEN_Z = "Gen Z (<29 tahun)"
AGE_MILLENNIAL = "Gen Millenial (29-40)"
AGE_GEN_X = "Gen X (41-56)"
AGE_BOOMER = "Gen Boomer (> 56)"

# Income band labels, lowest first.
INCOME_LOWER = "Lower Class"
INCOME_LOWER_MIDDLE = "Lower Middle"
INCOME_UPPER_MIDDLE = "Upper Middle"
INCOME_UPPER = "Upper Class"

# Age recorded by the programme when a member's age is unknown.
UNKNOWN_AGE = 118


def age_band(age: Column) -> Column:
    """Age band; a null age falls through to the oldest band, so callers that
    want known ages only filter them first."""
    return (
        F.when(age < 29, AGE_GEN_Z)
        .when((age >= 29) & (age <= 40), AGE_MILLENNIAL)
        .when((age >= 41) & (age <= 56), AGE_GEN_X)
        .otherwise(AGE_BOOMER)
    )


def income_band(income: Column) -> Column:
    """Income band; a null income falls through to the top band."""
    return (
        F.when(income < 30000, INCOME_LOWER)
        .when((income >= 30000) & (income <= 58020), INCOME_LOWER_MIDDLE)
        .when((income >= 58021) & (income <= 94000), INCOME_UPPER_MIDDLE)
        .otherwise(INCOME_UPPER)
    )


def known_age(age: Column) -> Column:
    """Age with the unknown marker turned into null."""
    return F.nullif(age, F.lit(UNKNOWN_AGE))
