"""Event tagging and the compact activity facts every user metric reads.

An *activity* frame has the columns ``app, date, user_id, source, action,
events``.  It is either the raw events, one row each with ``events = 1``
(see :func:`user_events`), or their daily roll-up :func:`user_daily_activity`,
in which ``events`` counts the rows it stands for.  Every user metric is
written against that shape, so a standalone query reads the raw tables with
its date range pushed into the scan, while the full report rolls the tables
up once and derives every metric from the much smaller facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.functions.dates import as_date, event_date, time_between, week_start
from pulse.functions.sqltext import with_ctes

FEED = "feed"
MESSAGE = "message"
MESSAGE_ACTION = "message"


def activity_events_union(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both event tables as one app-tagged table, matched by column name.

    Every input row is kept, duplicates and nulls included.  Messages get
    the action ``'message'``; ``post_id`` and ``receiver_id`` are null on
    the side that has no such column.
    """
    feed_rows = feed.select(
        F.lit(FEED).alias("app"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("time"),
        event_date("time").alias("date"),
        F.col("source"),
        F.col("action"),
        F.col("post_id").cast("long").alias("post_id"),
        F.lit(None).cast("long").alias("receiver_id"),
    )
    message_rows = messages.select(
        F.lit(MESSAGE).alias("app"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("time"),
        event_date("time").alias("date"),
        F.col("source"),
        F.lit(MESSAGE_ACTION).alias("action"),
        F.lit(None).cast("long").alias("post_id"),
        F.col("receiver_id").cast("long").alias("receiver_id"),
    )
    return feed_rows.unionByName(message_rows)


def _user_rows(df: DataFrame, app: str, action: Column, first, last) -> DataFrame:
    return df.where(time_between(F.col("time"), first, last) & F.col("user_id").isNotNull()).select(
        F.lit(app).alias("app"),
        event_date("time").alias("date"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("source"),
        action.alias("action"),
        F.lit(1).cast("long").alias("events"),
    )


def user_events(
    feed: DataFrame | None,
    messages: DataFrame | None,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Raw events as an activity frame, one row per event with ``events = 1``.

    Rows with a null time or user are dropped.  ``first`` and ``last`` bound
    the event day and are applied as timestamp ranges, so they reach the
    Parquet scan.  Either table may be ``None`` to read one app only.
    """
    parts = []
    if feed is not None:
        parts.append(_user_rows(feed, FEED, F.col("action"), first, last))
    if messages is not None:
        parts.append(_user_rows(messages, MESSAGE, F.lit(MESSAGE_ACTION), first, last))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def user_daily_activity(
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.date | None = None,
    since: dt.date | None = None,
) -> DataFrame:
    """Daily activity facts per app, user, source and action, from ``since`` up to ``as_of``.

    ``events`` counts the input rows of each combination, duplicates
    included.  Heavy users and duplicate rows are combined map-side before
    the shuffle, so the facts are a fraction of the events and every
    audience and activity metric can be derived from them.
    """
    last = as_date(as_of) if as_of is not None else None
    return (
        user_events(feed, messages, first=since, last=last)
        .groupBy("app", "date", "user_id", "source", "action")
        .agg(F.sum("events").alias("events"))
    )


def bounded(activity: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Activity rows whose day lies in ``[first, last]`` (either side open)."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("date") >= F.lit(as_date(first)))
    if last is not None:
        cond = cond & (F.col("date") <= F.lit(as_date(last)))
    return activity.where(cond)


def active_days(activity: DataFrame) -> DataFrame:
    """Distinct ``(app, date, user_id, source)`` of activity rows.

    Sets of days are collected from these.  Repeated events go in a hash aggregate before
    the first shuffle, where a set aggregate over raw events would fall back to sorting them.
    """
    return activity.select("app", "date", "user_id", "source").distinct()


def recent_days(activity: DataFrame, as_of: dt.date, cohort_days: int) -> DataFrame:
    """Per user, the distinct ``(app, date, source)`` days of the last ``cohort_days`` days."""
    as_of = as_date(as_of)
    rows = active_days(bounded(activity, as_of - dt.timedelta(days=cohort_days), as_of))
    return rows.groupBy("user_id").agg(
        F.collect_set(F.struct(F.col("app"), F.col("date"), F.col("source"))).alias("recent")
    )


def profiles_from_store(
    stored: DataFrame, activity: DataFrame, as_of: dt.date, cohort_days: int
) -> DataFrame:
    """:func:`user_profiles` rows from a merged profile store and recent activity.

    ``stored`` holds each user's first day, sources and weeks over all
    history; only the recent days are read from the day-partitioned facts.
    """
    recent = recent_days(activity, as_of, cohort_days)
    empty = F.array().cast("array<struct<app:string,date:date,source:string>>")
    return stored.join(recent, "user_id", "left").select(
        "user_id",
        "reg_date",
        "sources",
        F.coalesce(F.col("recent"), empty).alias("recent"),
        "feed_weeks",
        "message_weeks",
    )


def user_profiles(activity: DataFrame, as_of: dt.date, cohort_days: int) -> DataFrame:
    """One row per user with everything the audience metrics need about them.

    Columns: ``user_id``; ``reg_date``, the first active day in either app;
    ``sources``, the distinct sources the user was seen with (a null source
    is an entry of its own); ``recent``, the distinct ``(app, date, source)``
    activity days of the last ``cohort_days`` days up to ``as_of``; and
    ``feed_weeks`` and ``message_weeks``, the Mondays of the user's active
    weeks in each app.

    It is a single aggregation keyed by user, over distinct days.  Every set
    is bounded by the calendar (days or weeks times apps and sources), never
    by the number of events.
    """
    as_of = as_date(as_of)
    cohort_start = as_of - dt.timedelta(days=cohort_days)
    rows = active_days(bounded(activity, None, as_of))
    week = week_start(F.col("date"))
    return rows.groupBy("user_id").agg(
        F.min("date").alias("reg_date"),
        F.collect_set(F.struct(F.col("source").alias("source"))).alias("sources"),
        F.collect_set(
            F.when(
                F.col("date") >= F.lit(cohort_start),
                F.struct(F.col("app"), F.col("date"), F.col("source")),
            )
        ).alias("recent"),
        F.collect_set(F.when(F.col("app") == F.lit(FEED), week)).alias("feed_weeks"),
        F.collect_set(F.when(F.col("app") == F.lit(MESSAGE), week)).alias("message_weeks"),
    )



# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.

#: Feed and message events of known users and times, up to the run date.
USER_EVENTS_SQL = """
user_events AS (
    SELECT 'feed' AS app, CAST(time AS DATE) AS date, user_id, source, action
    FROM feed_actions
    WHERE time IS NOT NULL AND user_id IS NOT NULL AND CAST(time AS DATE) <= DATE '{as_of}'
    UNION ALL
    SELECT 'message' AS app, CAST(time AS DATE) AS date, user_id, source, 'message' AS action
    FROM message_actions
    WHERE time IS NOT NULL AND user_id IS NOT NULL AND CAST(time AS DATE) <= DATE '{as_of}'
)"""

#: Both event tables as one app-tagged table.
ACTIVITY_EVENTS_UNION_SQL = """
SELECT 'feed' AS app, user_id, time, CAST(time AS DATE) AS date, source, action,
       post_id, CAST(NULL AS BIGINT) AS receiver_id
FROM feed_actions
UNION ALL
SELECT 'message' AS app, user_id, time, CAST(time AS DATE) AS date, source, 'message' AS action,
       CAST(NULL AS BIGINT) AS post_id, receiver_id
FROM message_actions
"""

#: Daily activity facts per app, user, source and action up to the run date.
USER_DAILY_ACTIVITY_SQL = with_ctes(
    USER_EVENTS_SQL,
    select="""
SELECT app, date, user_id, source, action, CAST(count(*) AS BIGINT) AS events
FROM user_events GROUP BY app, date, user_id, source, action
""",
)
