"""Metrics by the attributes that events carry: audience segments and experiment groups."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pulse.functions.dates import event_date, report_window, time_between
from pulse.functions.numbers import ratio
from pulse.operators.events import FEED, MESSAGE, user_events

TEXT_SEGMENTS = ("source", "country", "city", "os")
NUMBER_SEGMENTS = ("gender", "exp_group")


@F.pandas_udf(StringType())
def plain_text(text: pd.Series) -> pd.Series:
    """Text without outer white space, in lower case and composed form; Spark has no such form."""
    return text.str.strip().str.lower().str.normalize("NFC")


def dau_change_by_segment(feed: DataFrame, messages: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct users per app and attribute value on the latest day and a week earlier.

    The latest day is the last one of the report window with an event in either app.  It is
    looked up first, so that the scans read two days only.  Spellings of a text value that
    differ in case, outer blanks or Unicode composition are one value, and null is a value
    of its own.  A user seen with two values counts under both.  Without events in the
    window there are no rows.
    """
    window = user_events(feed, messages, *report_window(as_of))
    last_day = window.agg(F.max("date")).first()[0]
    days = [last_day, last_day - dt.timedelta(days=7)] if last_day else []

    def rows(events: DataFrame, app: str) -> DataFrame:
        on_days = F.lit(False)
        for day in days:
            on_days = on_days | time_between(F.col("time"), day, day)
        return events.where(on_days & F.col("user_id").isNotNull()).select(
            F.lit(app).alias("app"),
            (event_date("time") == F.lit(last_day)).alias("now"),
            F.col("user_id").cast("long").alias("user_id"),
            *TEXT_SEGMENTS,
            *NUMBER_SEGMENTS,
        )

    # A user's many events of a day mostly become one row before any text is changed.
    seen = rows(feed, FEED).unionByName(rows(messages, MESSAGE)).distinct()
    plain = seen.withColumns({name: plain_text(name) for name in TEXT_SEGMENTS})
    segments = F.array(
        *(
            F.struct(F.lit(name).alias("segment"), F.col(name).cast("string").alias("value"))
            for name in (*TEXT_SEGMENTS, *NUMBER_SEGMENTS)
        )
    )
    users = (
        plain.select("app", "user_id", "now", F.inline(segments))
        .groupBy("app", "segment", "value", "user_id")
        .agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    )
    return (
        users.groupBy("app", "segment", "value")
        .agg(F.count_if("now").alias("users"), F.count_if("before").alias("users_week_ago"))
        .withColumn("change", F.col("users") - F.col("users_week_ago"))
    )


def experiment_report(feed: DataFrame, messages: DataFrame, as_of: dt.date) -> DataFrame:
    """Likes, views and messages per user of each experiment group over the report window.

    ``users`` are the group's users of the app that the action belongs to, also those
    without the action, and ``variance`` is the sample variance of their counts: null for a
    single user.  A user seen in two groups counts in both, with the events of each; a null
    group is one of its own.
    """
    first, last = report_window(as_of)

    def counts(events: DataFrame, **actions) -> DataFrame:
        users = (
            events.where(time_between(F.col("time"), first, last) & F.col("user_id").isNotNull())
            .groupBy("exp_group", "user_id")
            .agg(*(F.count_if(is_action).alias(name) for name, is_action in actions.items()))
        )
        groups = users.groupBy("exp_group").agg(
            F.count("*").alias("users"),
            *(
                F.struct(
                    F.lit(name).alias("action"),
                    F.sum(name).alias("total"),
                    F.var_samp(name).alias("variance"),
                ).alias(name)
                for name in actions
            ),
        )
        return groups.select("exp_group", "users", F.inline(F.array(*actions)))

    feed_counts = counts(feed, like=F.col("action") == "like", view=F.col("action") == "view")
    return feed_counts.unionByName(counts(messages, message=F.lit(True))).select(
        "exp_group",
        "action",
        "users",
        "total",
        ratio(F.col("total"), F.col("users")).alias("per_user"),
        "variance",
    )


# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.

_SEGMENT_ROWS = "\n    UNION ALL\n".join(
    f"    SELECT '{app}' AS app, CAST(time AS DATE) AS date, user_id, source, country, city, os,"
    f" gender, exp_group\n    FROM {table} WHERE time IS NOT NULL AND user_id IS NOT NULL"
    for app, table in (("feed", "feed_actions"), ("message", "message_actions"))
)
# DuckDB lowers the dotted capital I (304) to a plain i, and so would tell its composed form
# from the other; Unicode keeps the dot (775).
_SEGMENT_VALUES = "\n    UNION ALL\n".join(
    [
        f"    SELECT app, date, user_id, '{name}' AS segment,"
        f" nfc_normalize(lower(replace(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'),"
        " chr(304), 'i' || chr(775)))) AS value FROM events"
        for name in TEXT_SEGMENTS
    ]
    + [
        f"    SELECT app, date, user_id, '{name}', CAST({name} AS VARCHAR) FROM events"
        for name in NUMBER_SEGMENTS
    ]
)
DAU_CHANGE_BY_SEGMENT_SQL = f"""
WITH events AS (
{_SEGMENT_ROWS}
),
latest AS (
    SELECT max(date) AS last_day FROM events
    WHERE date BETWEEN DATE '{{as_of}}' - 31 AND DATE '{{as_of}}' - 1
),
segment_values AS (
{_SEGMENT_VALUES}
)
SELECT app, segment, value,
       count(DISTINCT user_id) FILTER (WHERE date = last_day) AS users,
       count(DISTINCT user_id) FILTER (WHERE date = last_day - 7) AS users_week_ago,
       users - users_week_ago AS change
FROM segment_values JOIN latest ON date IN (last_day, last_day - 7)
GROUP BY app, segment, value
"""

EXPERIMENT_REPORT_SQL = """
WITH counts AS (
    SELECT exp_group, user_id, a.action, count(*) FILTER (WHERE f.action = a.action) AS n
    FROM feed_actions AS f CROSS JOIN (VALUES ('like'), ('view')) AS a(action)
    WHERE user_id IS NOT NULL
      AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
    GROUP BY ALL
    UNION ALL
    SELECT exp_group, user_id, 'message', count(*)
    FROM message_actions
    WHERE user_id IS NOT NULL
      AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
    GROUP BY ALL
)
SELECT exp_group, action, count(*) AS users, CAST(sum(n) AS BIGINT) AS total,
       total / users AS per_user, var_samp(n) AS variance
FROM counts GROUP BY exp_group, action
"""
