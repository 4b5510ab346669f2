"""Rounding and ratios used by every reported figure.

Figures are rounded half to even, as NumPy rounds floating-point values.
Spark's ``round`` rounds half up on the decimal expansion and so differs on
ties; ``rint`` on the scaled value does not.
Adding ``0.0`` turns a ``-0.0`` result into ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int) -> Column:
    """``value`` rounded to ``places`` decimals, ties to even."""
    scale = float(10**places)
    return F.rint(value * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point ``numerator / denominator``; null when the base is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def basis_points(numerator: Column, denominator: Column) -> Column:
    """``10^4 * numerator / denominator`` rounded half to even, as an integer."""
    return F.rint(
        F.try_divide(numerator.cast("double") * F.lit(10000.0), denominator.cast("double"))
    ).cast("long")


def percent_change(current: Column, previous: Column, places: int) -> Column:
    """``(current / previous - 1) * 100`` on doubles, rounded half to even.

    Null when either side is null or the previous value is 0.
    """
    return round_half_even((ratio(current, previous) - F.lit(1.0)) * F.lit(100.0), places)
