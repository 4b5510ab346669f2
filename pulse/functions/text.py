"""Formatting of figures for the text digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What a digest prints for a missing or null figure.
MISSING = "n/a"


def count_text(value: Column) -> Column:
    """A count as a plain integer, or ``n/a``."""
    return F.coalesce(value.cast("long").cast("string"), F.lit(MISSING))


def figure_text(value: Column, places: int) -> Column:
    """A figure already rounded to ``places`` decimals, in its shortest form.

    At least one digit follows the point (``17.0``, ``-5.3``, ``-64.44``) and
    ``-0.0`` prints as ``0.0``.  Fixed-point formatting avoids the exponent
    form that a plain cast to string would use for large values.
    """
    fixed = F.format_string(f"%.{places}f", value + F.lit(0.0))
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    shortest = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    shortest = F.when(shortest == F.lit("-0.0"), F.lit("0.0")).otherwise(shortest)
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(shortest)


def day_text(value: Column) -> Column:
    """A date as ``dd-MM-yyyy``, or ``n/a``."""
    return F.coalesce(F.date_format(value, "dd-MM-yyyy"), F.lit(MISSING))


def iso_day_text(value: Column) -> Column:
    """A date as ``yyyy-MM-dd``, the key format of the pivoted tables."""
    return F.date_format(value, "yyyy-MM-dd")
