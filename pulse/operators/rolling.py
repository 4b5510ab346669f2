"""Daily, weekly and monthly active users for each day of the report window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.functions.dates import WINDOW_DAYS, date_lit, report_window
from pulse.functions.numbers import ratio
from pulse.functions.sqltext import with_ctes
from pulse.operators.events import USER_EVENTS_SQL, user_events

WEEK_DAYS = 7
MONTH_DAYS = 31


def rolling_active_users(feed: DataFrame, messages: DataFrame, as_of: dt.date) -> DataFrame:
    """Exact distinct users per app on each window day, and in the 7 and 31 days ending on it.

    A day has a row if the app was used in the 31 days ending on it.  ``stickiness`` is the
    share of the month's users who were active on the day.

    A user's active days are the bits of one 64-bit integer: the window and the month before
    it have 61 days.  That takes one aggregation by user, whose state never grows, and every
    count is then a comparison of that integer.
    """
    first, last = report_window(as_of)
    start = first - dt.timedelta(days=MONTH_DAYS - 1)
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.date_diff("date", date_lit(start)))
    users = (
        user_events(feed, messages, start, last).groupBy("app", "user_id").agg(F.bit_or(day).alias("days"))
    )
    # The month that ends on window day n: its last day is the highest of 31 bits.
    month = F.call_function("shiftright", F.col("days"), F.col("n")).bitwiseAND(
        F.lit((1 << MONTH_DAYS) - 1).cast("long")
    )
    return (
        users.select("app", "days", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_DAYS - 1))).alias("n"))
        .select("app", F.date_add(date_lit(first), F.col("n")).alias("date"), month.alias("month"))
        .where(F.col("month") != 0)
        .groupBy("date", "app")
        .agg(
            F.count_if(F.col("month") >= 1 << (MONTH_DAYS - 1)).alias("users_day"),
            F.count_if(F.col("month") >= 1 << (MONTH_DAYS - WEEK_DAYS)).alias("users_week"),
            F.count("*").alias("users_month"),
        )
        .withColumn("stickiness", ratio(F.col("users_day"), F.col("users_month")))
    )


#: Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.
ROLLING_ACTIVE_USERS_SQL = with_ctes(
    USER_EVENTS_SQL,
    select="""
SELECT d.date, e.app,
       count(DISTINCT e.user_id) FILTER (WHERE e.date = d.date) AS users_day,
       count(DISTINCT e.user_id) FILTER (WHERE e.date > d.date - 7) AS users_week,
       count(DISTINCT e.user_id) AS users_month,
       users_day / users_month AS stickiness
FROM (SELECT DATE '{as_of}' - CAST(n AS INTEGER) AS date FROM range(1, 32) AS days(n)) AS d
JOIN user_events AS e ON e.date BETWEEN d.date - 30 AND d.date
GROUP BY d.date, e.app
""",
)
