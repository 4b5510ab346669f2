"""Audience metrics: daily active users, first-seen days and new users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.functions.dates import WINDOW_DAYS, as_date, report_window
from pulse.functions.sqltext import with_ctes
from pulse.operators.events import (
    USER_EVENTS_SQL,
    active_days,
    bounded,
    user_events,
    user_profiles,
)


def daily_active_users_from_activity(
    activity: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Exact distinct users per day and app over the window before ``as_of``."""
    first, last = report_window(as_of, days)
    return (
        bounded(activity, first, last)
        .groupBy("date", "app")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def daily_active_users(
    feed: DataFrame, messages: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Exact distinct active users per app and day in the ``days`` before ``as_of``.

    A user of both apps counts once in each.  Days without events have no
    row.  The distinct count is planned as a map-side de-duplication of
    ``(date, app, user_id)`` followed by a count, so heavy users cost one
    row per task.
    """
    first, last = report_window(as_of, days)
    return daily_active_users_from_activity(user_events(feed, messages, first, last), as_of, days)


def user_first_seen_from_activity(activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct ``(app, date, user_id, source)`` days tagged with ``reg_date``."""
    as_of = as_date(as_of)
    per_user = (
        active_days(bounded(activity, None, as_of))
        .groupBy("user_id")
        .agg(
            F.min("date").alias("reg_date"),
            F.collect_set(F.struct("app", "date", "source")).alias("days"),
        )
    )
    return per_user.select("user_id", "reg_date", F.explode("days").alias("d")).select(
        F.col("d.app").alias("app"),
        F.col("d.date").alias("date"),
        F.col("user_id"),
        F.col("d.source").alias("source"),
        F.col("reg_date"),
    )


def user_first_seen(feed: DataFrame, messages: DataFrame, as_of: dt.date) -> DataFrame:
    """Every distinct activity day per app, with the user's first day in either app.

    The first day is taken over all history up to ``as_of`` with no lower
    bound.  The days are collected per user in one aggregation, so the
    first-seen day needs no second shuffle; a user's set of days is bounded
    by the calendar.
    """
    return user_first_seen_from_activity(user_events(feed, messages, last=as_of), as_of)


def new_users_from_profiles(
    profiles: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """New users per first day and source from :func:`user_profiles` rows."""
    first, last = report_window(as_of, days)
    return (
        profiles.where(F.col("reg_date").between(F.lit(first), F.lit(last)))
        .select("reg_date", F.explode("sources").alias("s"))
        .groupBy("reg_date", F.col("s.source").alias("source"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def new_users(
    feed: DataFrame, messages: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Users whose first active day lies in the window, per first day and source.

    ``source`` is each event's own value, not the first touch: a user seen
    with two sources counts under both, and a null source is a group.
    """
    profiles = user_profiles(user_events(feed, messages, last=as_of), as_of, 0)
    return new_users_from_profiles(profiles, as_of, days)



# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.

#: Exact distinct users per day and app over the 31 days before the run date.
DAILY_ACTIVE_USERS_CTE = """
daily_active_users AS (
    SELECT date, app, CAST(count(DISTINCT user_id) AS BIGINT) AS users
    FROM user_events
    WHERE date BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
    GROUP BY date, app
)"""
DAILY_ACTIVE_USERS_SQL = with_ctes(
    USER_EVENTS_SQL, DAILY_ACTIVE_USERS_CTE, select="SELECT * FROM daily_active_users"
)

#: First active day of each user over all history up to the run date.
REG_DATES_CTE = """
reg_dates AS (
    SELECT user_id, min(date) AS reg_date FROM user_events GROUP BY user_id
)"""

#: Every distinct activity day, tagged with the user's first day.
USER_FIRST_SEEN_SQL = with_ctes(
    USER_EVENTS_SQL,
    REG_DATES_CTE,
    select="""
SELECT d.app, d.date, d.user_id, d.source, r.reg_date
FROM (SELECT DISTINCT app, date, user_id, source FROM user_events) AS d
JOIN reg_dates AS r ON r.user_id = d.user_id
""",
)

#: New users per first day and source, first days in the report window.
NEW_USERS_CTE = """
new_users AS (
    SELECT r.reg_date, s.source, CAST(count(*) AS BIGINT) AS new_users
    FROM reg_dates AS r
    JOIN (SELECT DISTINCT user_id, source FROM user_events) AS s ON s.user_id = r.user_id
    WHERE r.reg_date BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
    GROUP BY r.reg_date, s.source
)"""
NEW_USERS_SQL = with_ctes(
    USER_EVENTS_SQL, REG_DATES_CTE, NEW_USERS_CTE, select="SELECT * FROM new_users"
)
