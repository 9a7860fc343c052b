"""Numeric helpers: rates, half-even rounding and instant differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def round_half_even(x: Column, decimals: int) -> Column:
    """Scale by 10^d, round to the nearest integer with ties to even, scale back.

    This is the rounding a pandas report applies to a double, which differs
    from Spark's ``round`` (half up) and from ``bround`` on decimals.
    """
    scale = float(10**decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from one instant to another, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)
