"""Weekly user lifecycle: new, retained and gone users per Monday week."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.functions.dates import as_date, monday
from pulse.functions.sqltext import with_ctes
from pulse.functions.text import iso_day_text
from pulse.operators.events import FEED, MESSAGE, user_events, user_profiles

STATUSES = ("gone", "new", "retained")


def _statuses(active, dropped: dt.date):
    """``(week, status)`` entries of one user's set of active Mondays."""
    return F.concat(
        F.transform(
            active,
            lambda w: F.struct(
                w.alias("week"),
                F.when(F.array_contains(active, F.date_sub(w, 7)), F.lit("retained"))
                .otherwise(F.lit("new"))
                .alias("status"),
            ),
        ),
        F.transform(
            F.filter(
                F.transform(active, lambda w: F.date_add(w, 7)),
                lambda nxt: ~F.array_contains(active, nxt) & (nxt != F.lit(dropped)),
            ),
            lambda nxt: F.struct(nxt.alias("week"), F.lit("gone").alias("status")),
        ),
    )


def _signed(counted: DataFrame) -> DataFrame:
    return counted.withColumn(
        "users", F.when(F.col("status") == F.lit("gone"), -F.col("n")).otherwise(F.col("n"))
    ).withColumn("previous_week", F.date_sub("current_week", 7))


def weekly_lifecycle_by_app(
    user_weeks: DataFrame, as_of: dt.date, weeks: dict[str, str]
) -> DataFrame:
    """Lifecycle counts of several apps from one row per user.

    ``weeks`` maps each app to the array column of the user's active
    Mondays in it.  For an active week ``w``: ``retained`` if ``w - 7`` is
    also active, else ``new`` (so returning users are new); for a week
    ``w - 7`` active but ``w`` not: ``gone`` at ``w``, counted negative.
    The ``gone`` row of the week after the run date's week is dropped; the
    unfinished current week is kept.  Every app is counted in the same
    pass, and each user's arrays are bounded by the number of weeks.
    """
    dropped = monday(as_date(as_of)) + dt.timedelta(days=7)

    def tagged(app: str, column: str):
        def tag(s):
            return F.struct(
                F.lit(app).alias("app"), s["week"].alias("week"), s["status"].alias("status")
            )

        return F.transform(_statuses(F.col(column), dropped), tag)

    entries = F.concat(*[tagged(app, column) for app, column in weeks.items()])
    counted = (
        user_weeks.select(F.explode(entries).alias("s"))
        .groupBy(
            F.col("s.app").alias("app"),
            F.col("s.week").alias("current_week"),
            F.col("s.status").alias("status"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _signed(counted).select("app", "current_week", "previous_week", "status", "users")


def weekly_lifecycle_from_weeks(user_weeks: DataFrame, as_of: dt.date, weeks: str) -> DataFrame:
    """Lifecycle counts of one app from one row per user with an array of active Mondays."""
    return weekly_lifecycle_by_app(user_weeks, as_of, {"app": weeks}).select(
        "current_week", "previous_week", "status", "users"
    )


def weekly_lifecycle(events: DataFrame, as_of: dt.date, app: str = FEED) -> DataFrame:
    """New, retained and gone users per Monday-based week of one event table.

    ``events`` is the feed or the message table; users are its ``user_id``.
    Only events dated on or before ``as_of`` count, over all history.  Each
    user's active weeks are collected in one aggregation keyed by user.
    """
    feed, messages = (events, None) if app == FEED else (None, events)
    weeks = "feed_weeks" if app == FEED else "message_weeks"
    profiles = user_profiles(user_events(feed, messages, last=as_of), as_of, 0)
    return weekly_lifecycle_from_weeks(profiles.select("user_id", weeks), as_of, weeks)


def weekly_lifecycle_feed(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Lifecycle of feed users."""
    return weekly_lifecycle(feed, as_of, FEED)


def weekly_lifecycle_messages(messages: DataFrame, as_of: dt.date) -> DataFrame:
    """Lifecycle of messenger senders."""
    return weekly_lifecycle(messages, as_of, MESSAGE)


def pivot_lifecycles(lifecycles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-app lifecycle rows as one row per app and week, 0 for missing statuses.

    The week is the Monday as ``yyyy-MM-dd`` text.  The status values are
    passed to ``pivot``, so the columns are fixed and no extra job runs to
    discover them.
    """
    return (
        lifecycles.groupBy(*by, "app", iso_day_text(F.col("current_week")).alias("current_week"))
        .pivot("status", list(STATUSES))
        .agg(F.sum("users"))
        .fillna(0, subset=list(STATUSES))
        .select(*by, "app", "current_week", *[F.col(s).cast("long").alias(s) for s in STATUSES])
    )


def weekly_lifecycle_pivot(feed_lifecycle: DataFrame, message_lifecycle: DataFrame) -> DataFrame:
    """The feed and message lifecycles side by side, one row per app and week."""
    tagged = feed_lifecycle.select(F.lit(FEED).alias("app"), "*").unionByName(
        message_lifecycle.select(F.lit(MESSAGE).alias("app"), "*")
    )
    return pivot_lifecycles(tagged)


# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.


def _lifecycle_ctes(name: str, table: str) -> list[str]:
    return [
        f"""
{name}_weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week
    FROM {table}
    WHERE time IS NOT NULL AND user_id IS NOT NULL AND CAST(time AS DATE) <= DATE '{{as_of}}'
)""",
        f"""
{name}_lifecycle AS (
    SELECT current_week, current_week - 7 AS previous_week, status,
           CAST(sum(sign) AS BIGINT) AS users
    FROM (
        SELECT a.week AS current_week,
               CASE WHEN p.user_id IS NULL THEN 'new' ELSE 'retained' END AS status, 1 AS sign
        FROM {name}_weeks AS a
        LEFT JOIN {name}_weeks AS p ON p.user_id = a.user_id AND p.week = a.week - 7
        UNION ALL
        SELECT a.week + 7 AS current_week, 'gone' AS status, -1 AS sign
        FROM {name}_weeks AS a
        LEFT JOIN {name}_weeks AS n ON n.user_id = a.user_id AND n.week = a.week + 7
        WHERE n.user_id IS NULL
          AND a.week + 7 <> CAST(date_trunc('week', DATE '{{as_of}}') AS DATE) + 7
    ) AS s
    GROUP BY current_week, status
)""",
    ]


#: Weekly lifecycle of feed users.
FEED_LIFECYCLE_CTES = _lifecycle_ctes("feed", "feed_actions")
#: Weekly lifecycle of messenger senders.
MESSAGE_LIFECYCLE_CTES = _lifecycle_ctes("message", "message_actions")

WEEKLY_LIFECYCLE_FEED_SQL = with_ctes(*FEED_LIFECYCLE_CTES, select="SELECT * FROM feed_lifecycle")
WEEKLY_LIFECYCLE_MESSAGES_SQL = with_ctes(
    *MESSAGE_LIFECYCLE_CTES, select="SELECT * FROM message_lifecycle"
)

#: Both lifecycles, one row per app and week; needs both lifecycle CTE lists.
LIFECYCLE_PIVOT_CTE = """
lifecycle_pivot AS (
    SELECT app, strftime(current_week, '%Y-%m-%d') AS current_week,
           CAST(coalesce(sum(users) FILTER (WHERE status = 'gone'), 0) AS BIGINT) AS gone,
           CAST(coalesce(sum(users) FILTER (WHERE status = 'new'), 0) AS BIGINT) AS new,
           CAST(coalesce(sum(users) FILTER (WHERE status = 'retained'), 0) AS BIGINT) AS retained
    FROM (SELECT 'feed' AS app, * FROM feed_lifecycle
          UNION ALL SELECT 'message' AS app, * FROM message_lifecycle) AS t
    GROUP BY app, current_week
)"""
WEEKLY_LIFECYCLE_PIVOT_SQL = with_ctes(
    *FEED_LIFECYCLE_CTES,
    *MESSAGE_LIFECYCLE_CTES,
    LIFECYCLE_PIVOT_CTE,
    select="SELECT * FROM lifecycle_pivot",
)
