"""Aggregate expressions shared by the metric reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` decimals, exactly.

    The rounding is done on the exact rational in integer arithmetic, so no binary
    floating-point error can move a value across a rounding boundary.  NULL when ``count``
    is zero.
    """
    factor = 10**scale
    magnitude = F.floor(
        (F.abs(total) * F.lit(2 * factor) + count) / (count * F.lit(2))
    )
    return F.when(count > 0, F.signum(total) * magnitude / F.lit(float(factor)))


def avg_stay(column: str = "length_of_stay_days") -> Column:
    """Mean of the non-NULL stays, rounded half up to two decimals (NULL if none)."""
    stay = F.col(column)
    return round_half_up_mean(F.sum(stay), F.count(stay))


MICROS_PER_DAY = 86_400_000_000


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, at microsecond precision."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("int")
