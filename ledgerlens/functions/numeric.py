"""Rounding and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round half away from zero to two decimal places."""
    return F.round(x, 2)


def percent(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` to two places; null when the denominator is 0 or null."""
    return round2(F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double")))
