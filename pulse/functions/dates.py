"""Report calendar: event days, Monday weeks and the reporting window.

Event times are zone-less wall-clock timestamps, so the calendar day of an
event is simply its date part; no session time zone is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Days in the report window that ends the day before the run date.
WINDOW_DAYS = 31
#: A run date's cohorts start this many days before it, the run date included.
COHORT_DAYS = 20


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(day: dt.date) -> Column:
    """A DATE literal."""
    return F.lit(as_date(day))


def midnight(day: dt.date) -> Column:
    """A TIMESTAMP_NTZ literal at 00:00 of ``day``, for range filters on ``time``.

    Comparing the raw timestamp with literals, rather than ``to_date(time)``,
    lets the filter reach the Parquet reader as a pushed range predicate.
    """
    return F.lit(f"{as_date(day).isoformat()} 00:00:00").cast("timestamp_ntz")


def event_date(time: str | Column = "time") -> Column:
    """Calendar day of a zone-less event time."""
    return F.to_date(time)


def week_start(day: str | Column) -> Column:
    """Monday of the Monday-to-Sunday week holding ``day`` (a DATE)."""
    return F.trunc(day, "week")


def monday(day: dt.date) -> dt.date:
    day = as_date(day)
    return day - dt.timedelta(days=day.weekday())


def time_between(time: Column, first: dt.date | None, last: dt.date | None) -> Column:
    """``first <= to_date(time) <= last`` written as a pushable timestamp range.

    Either bound may be ``None`` for an open side.  Null times never match.
    """
    cond = time.isNotNull()
    if first is not None:
        cond = cond & (time >= midnight(first))
    if last is not None:
        cond = cond & (time < midnight(as_date(last) + dt.timedelta(days=1)))
    return cond


def report_window(as_of: dt.date, days: int = WINDOW_DAYS) -> tuple[dt.date, dt.date]:
    """First and last day of the window of ``days`` days before ``as_of``."""
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def microseconds_between(start: Column, end: Column) -> Column:
    """Length of time between two zone-less timestamps, the same in every session time zone."""
    parts = {"DAY": 86_400_000_000, "HOUR": 3_600_000_000, "MINUTE": 60_000_000, "SECOND": 1_000_000}
    length = end - start
    total = F.lit(0).cast("long")
    for unit, size in parts.items():
        total = total + (F.extract(F.lit(unit), length).cast("decimal(18,6)") * size).cast("long")
    return total
