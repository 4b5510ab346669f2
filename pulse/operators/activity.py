"""Activity metrics: actions per day, per-user rates and post freshness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.functions.dates import WINDOW_DAYS, as_date, event_date, report_window, time_between
from pulse.functions.numbers import ratio
from pulse.functions.sqltext import with_ctes
from pulse.functions.text import iso_day_text
from pulse.operators.events import FEED, MESSAGE, bounded, user_events

FRESHNESS_TYPES = ("new", "old")


def daily_actions_from_activity(
    activity: DataFrame, as_of: dt.date | None, days: int = WINDOW_DAYS
) -> DataFrame:
    """Rows per day and action; with ``as_of=None`` over every date present."""
    rows = activity
    if as_of is not None:
        rows = bounded(activity, *report_window(as_of, days))
    return rows.groupBy("date", "action").agg(F.sum("events").cast("long").alias("total_actions"))


def daily_actions(
    feed: DataFrame, messages: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Event counts per day and action over the window before ``as_of``.

    Feed actions are kept as stored; every message counts as ``'message'``.
    Exact duplicate rows count each time; rows without a user do not count.
    """
    first, last = report_window(as_of, days)
    return daily_actions_from_activity(user_events(feed, messages, first, last), as_of, days)


def actions_per_user_from_activity(
    activity: DataFrame, as_of: dt.date | None, days: int = WINDOW_DAYS
) -> DataFrame:
    """Per-user rates per day; with ``as_of=None`` over every date present."""
    rows = activity
    if as_of is not None:
        rows = bounded(activity, *report_window(as_of, days))
    feed_days = (
        rows.where(F.col("app") == F.lit(FEED))
        .groupBy("date")
        .agg(
            F.sum(F.when(F.col("action") == F.lit("like"), F.col("events"))).alias("likes"),
            F.sum(F.when(F.col("action") == F.lit("view"), F.col("events"))).alias("views"),
            F.count_distinct("user_id").alias("feed_users"),
        )
    )
    message_days = (
        rows.where(F.col("app") == F.lit(MESSAGE))
        .groupBy("date")
        .agg(
            F.sum("events").alias("messages"),
            F.count_distinct("user_id").alias("senders"),
        )
    )
    return _rates(feed_days, message_days, bounded_days=as_of is not None)


def _rates(feed_days: DataFrame, message_days: DataFrame, bounded_days: bool) -> DataFrame:
    # Both sides have one row per day.  Within a report window that is at
    # most ``days`` rows, a proven bound, so the message side is broadcast.
    if bounded_days:
        message_days = F.broadcast(message_days)
    joined = feed_days.join(message_days, "date", "left")
    return joined.select(
        "date",
        ratio(F.coalesce(F.col("likes"), F.lit(0)), F.col("feed_users")).alias("likes_per_user"),
        ratio(F.coalesce(F.col("views"), F.lit(0)), F.col("feed_users")).alias("views_per_user"),
        F.coalesce(ratio(F.col("messages"), F.col("senders")), F.lit(0.0)).alias(
            "messages_per_user"
        ),
    )


def actions_per_user(
    feed: DataFrame, messages: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Likes and views per feed user and messages per sender, per window day.

    Rates divide by the app's whole distinct users of the day.  Days with
    messages but no feed rows have no row; days with feed rows but no
    messages get ``messages_per_user = 0.0``.  Values are not rounded.
    """
    first, last = report_window(as_of, days)
    return actions_per_user_from_activity(user_events(feed, messages, first, last), as_of, days)


def post_days(feed: DataFrame, last: dt.date | None = None) -> DataFrame:
    """``(post_id, date)`` of every feed row with a post and a time, up to ``last``."""
    return feed.where(time_between(F.col("time"), None, last) & F.col("post_id").isNotNull()).select(
        F.col("post_id").cast("long").alias("post_id"), event_date("time").alias("date")
    )


def post_freshness_from_days(
    days_seen: DataFrame, first: dt.date | None, last: dt.date | None
) -> DataFrame:
    """New and old distinct posts per day from ``(post_id, date)`` rows.

    Repeated days go first, so the viral post sends a row per task and day into
    the shuffle.  One aggregation keyed by post then yields both its first day
    and the set of days it was seen in ``[first, last]``.
    """
    in_range = F.lit(True)
    if first is not None:
        in_range = in_range & (F.col("date") >= F.lit(as_date(first)))
    if last is not None:
        in_range = in_range & (F.col("date") <= F.lit(as_date(last)))
    per_post = days_seen.distinct().groupBy("post_id").agg(
        F.min("date").alias("first_date"),
        F.collect_set(F.when(in_range, F.col("date"))).alias("seen"),
    )
    return (
        per_post.select("first_date", F.explode("seen").alias("date"))
        .groupBy(
            "date",
            F.when(F.col("date") == F.col("first_date"), F.lit("new"))
            .otherwise(F.lit("old"))
            .alias("type"),
        )
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def post_freshness(feed: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Distinct posts seen per window day, split into new (first day seen) and old.

    A post's first day is its earliest view or like over all history.  Later
    events cannot move a window day's first-day test, so the scan stops at
    the window's last day.
    """
    first, last = report_window(as_of, days)
    return post_freshness_from_days(post_days(feed, last), first, last)


def post_freshness_pivot(freshness: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per day with new and old post counts side by side, 0 if missing."""
    return (
        freshness.groupBy(*by, iso_day_text(F.col("date")).alias("date"))
        .pivot("type", list(FRESHNESS_TYPES))
        .agg(F.sum("posts"))
        .fillna(0, subset=list(FRESHNESS_TYPES))
        .select(*by, "date", *[F.col(t).cast("long").alias(t) for t in FRESHNESS_TYPES])
    )



# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.

#: Event counts per day and action in the report window.
DAILY_ACTIONS_CTE = """
daily_actions AS (
    SELECT date, action, CAST(count(*) AS BIGINT) AS total_actions
    FROM (
        SELECT CAST(time AS DATE) AS date, action FROM feed_actions
        WHERE time IS NOT NULL AND user_id IS NOT NULL
        UNION ALL
        SELECT CAST(time AS DATE) AS date, 'message' AS action FROM message_actions
        WHERE time IS NOT NULL AND user_id IS NOT NULL
    ) AS e
    WHERE date BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
    GROUP BY date, action
)"""
DAILY_ACTIONS_SQL = with_ctes(DAILY_ACTIONS_CTE, select="SELECT * FROM daily_actions")

#: Likes and views per feed user and messages per sender, per window day.
ACTIONS_PER_USER_CTES = [
    """
feed_days AS (
    SELECT CAST(time AS DATE) AS date,
           count(*) FILTER (WHERE action = 'like') AS likes,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(DISTINCT user_id) AS users
    FROM feed_actions
    WHERE time IS NOT NULL AND user_id IS NOT NULL
      AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
    GROUP BY 1
)""",
    """
message_days AS (
    SELECT CAST(time AS DATE) AS date, count(*) AS messages, count(DISTINCT user_id) AS senders
    FROM message_actions
    WHERE time IS NOT NULL AND user_id IS NOT NULL
      AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
    GROUP BY 1
)""",
    """
actions_per_user AS (
    SELECT f.date,
           CAST(f.likes AS DOUBLE) / f.users AS likes_per_user,
           CAST(f.views AS DOUBLE) / f.users AS views_per_user,
           coalesce(CAST(m.messages AS DOUBLE) / m.senders, 0.0) AS messages_per_user
    FROM feed_days AS f LEFT JOIN message_days AS m ON m.date = f.date
)""",
]
ACTIONS_PER_USER_SQL = with_ctes(*ACTIONS_PER_USER_CTES, select="SELECT * FROM actions_per_user")

#: New and old distinct posts per window day.
POST_FRESHNESS_CTES = [
    """
post_days AS (
    SELECT DISTINCT post_id, CAST(time AS DATE) AS date
    FROM feed_actions WHERE time IS NOT NULL AND post_id IS NOT NULL
)""",
    """
post_freshness AS (
    SELECT d.date, CASE WHEN d.date = f.first_date THEN 'new' ELSE 'old' END AS type,
           CAST(count(*) AS BIGINT) AS posts
    FROM post_days AS d
    JOIN (SELECT post_id, min(date) AS first_date FROM post_days GROUP BY post_id) AS f
      ON f.post_id = d.post_id
    WHERE d.date BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
    GROUP BY 1, 2
)""",
]
POST_FRESHNESS_SQL = with_ctes(*POST_FRESHNESS_CTES, select="SELECT * FROM post_freshness")

#: New and old posts side by side per window day.
POST_FRESHNESS_PIVOT_CTE = """
post_freshness_pivot AS (
    SELECT strftime(date, '%Y-%m-%d') AS date,
           CAST(coalesce(sum(posts) FILTER (WHERE type = 'new'), 0) AS BIGINT) AS new,
           CAST(coalesce(sum(posts) FILTER (WHERE type = 'old'), 0) AS BIGINT) AS old
    FROM post_freshness GROUP BY 1
)"""
POST_FRESHNESS_PIVOT_SQL = with_ctes(
    *POST_FRESHNESS_CTES, POST_FRESHNESS_PIVOT_CTE, select="SELECT * FROM post_freshness_pivot"
)
