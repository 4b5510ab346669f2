"""User sessions across the feed and the messenger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.functions.dates import (
    WINDOW_DAYS,
    as_date,
    event_date,
    microseconds_between,
    midnight,
    report_window,
)
from pulse.operators.events import FEED, MESSAGE

#: Longest pause within a session, in minutes.
GAP_MINUTES = 30


def user_sessions(
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.date,
    days: int = WINDOW_DAYS,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Number, length and events of the sessions that start on each window day.

    A session is a longest run of a user's events in either app without a pause longer than
    the gap.  It belongs as a whole to the day it starts on, also if it runs past midnight.
    Repeated rows only add to ``events``.

    The scan begins one gap before the window: an event there tells that a session was under
    way, and no earlier one can.
    """
    first, _ = report_window(as_of, days)
    start = midnight(first) - F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    stop = midnight(as_date(as_of) + dt.timedelta(days=1))

    def rows(events: DataFrame, app: str) -> DataFrame:
        wanted = (F.col("time") >= start) & (F.col("time") < stop) & F.col("user_id").isNotNull()
        return events.where(wanted).select("user_id", "time", F.lit(app).alias("app"))

    # Session windows that touch are merged, so a pause of exactly the gap ends none.
    session = F.session_window("time", f"{int(gap_minutes)} minutes")
    sessions = (
        rows(feed, FEED)
        .unionByName(rows(messages, MESSAGE))
        .groupBy("user_id", session)
        .agg(
            F.min("time").alias("begin"),
            F.max("time").alias("end"),
            F.count(F.lit(1)).alias("events"),
            (F.min("app") != F.max("app")).alias("both"),
        )
        .withColumn("date", event_date("begin"))
        .where(F.col("date").between(F.lit(first), F.lit(as_date(as_of) - dt.timedelta(days=1))))
    )
    length = microseconds_between(F.col("begin"), F.col("end"))
    return sessions.groupBy("date").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("both").alias("sessions_both_apps"),
        F.sum("events").alias("events"),
        (F.sum(length) / F.count(F.lit(1)) / 1e6).alias("mean_seconds"),
    )


#: Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.
USER_SESSIONS_SQL = """
WITH events AS (
    SELECT user_id, time, 'feed' AS app FROM feed_actions
    UNION ALL
    SELECT user_id, time, 'message' FROM message_actions
),
marked AS (
    SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time) <= INTERVAL 30 MINUTE
                   THEN 0 ELSE 1 END AS begins
    FROM events
    WHERE time IS NOT NULL AND user_id IS NOT NULL AND CAST(time AS DATE) <= DATE '{as_of}'
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY time) AS session
    FROM marked
),
sessions AS (
    SELECT user_id, CAST(min(time) AS DATE) AS date, count(*) AS events, count(DISTINCT app) AS apps,
           epoch_us(max(time)) - epoch_us(min(time)) AS length
    FROM numbered GROUP BY user_id, session
)
SELECT date, count(DISTINCT user_id) AS users, count(*) AS sessions,
       count(*) FILTER (WHERE apps = 2) AS sessions_both_apps, CAST(sum(events) AS BIGINT) AS events,
       CAST(sum(length) AS DOUBLE) / count(*) / 1e6 AS mean_seconds
FROM sessions WHERE date BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
GROUP BY date
"""
