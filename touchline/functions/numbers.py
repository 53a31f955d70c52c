"""Exact ratios for the report tiles.

Percentages are computed in integers and rounded half away from zero before
the single conversion to double, so the result does not depend on floating
point rounding of the intermediate quotient. Counts are non-negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100·n/d rounded half away from zero to ``places`` decimals; NULL when d is 0.

    With s = 10**places, the rounded value is floor((200·s·n + d) / (2·d)) / s,
    evaluated on DECIMAL(38,0) so large counts cannot overflow.
    """
    scale = 10 ** places
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    top = n * F.lit(200 * scale) + d
    bottom = d * F.lit(2)
    # Exact integer quotient: the remainder is removed before dividing.
    scaled = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    return F.when(denominator > 0, scaled.cast("double") / F.lit(float(scale)))


def fraction(numerator: Column, denominator: Column) -> Column:
    """n / d as a double; NULL when d is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def fraction_or_zero(numerator: Column, denominator: Column) -> Column:
    """n / d as a double; 0 when d is 0 or NULL."""
    return F.coalesce(fraction(numerator, denominator), F.lit(0.0))
