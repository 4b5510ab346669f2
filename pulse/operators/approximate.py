"""Approximate variants of the distinct-user metrics for very large inputs.

They replace the exact distinct count, which shuffles one row per user and
day, with HyperLogLog++ sketches that are merged map-side and shuffle a
fixed-size sketch per group.  The relative standard deviation is 1%, so a
5% error bound sits five deviations out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.functions.dates import WINDOW_DAYS, report_window
from pulse.functions.numbers import ratio
from pulse.operators.events import FEED, MESSAGE, user_events

#: Relative standard deviation of the distinct-count sketches.
RELATIVE_SD = 0.01


def daily_active_users_approx(
    feed: DataFrame, messages: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimated distinct active users per app and day over the window; at least 1."""
    first, last = report_window(as_of, days)
    return (
        user_events(feed, messages, first, last)
        .groupBy("date", "app")
        .agg(F.greatest(F.approx_count_distinct("user_id", RELATIVE_SD), F.lit(1)).alias("users"))
    )


def actions_per_user_approx(
    feed: DataFrame, messages: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Per-user rates per window day with estimated distinct-user denominators."""
    first, last = report_window(as_of, days)
    events = user_events(feed, messages, first, last)
    feed_days = (
        events.where(F.col("app") == F.lit(FEED))
        .groupBy("date")
        .agg(
            F.count(F.when(F.col("action") == F.lit("like"), 1)).alias("likes"),
            F.count(F.when(F.col("action") == F.lit("view"), 1)).alias("views"),
            F.greatest(F.approx_count_distinct("user_id", RELATIVE_SD), F.lit(1)).alias("users"),
        )
    )
    message_days = (
        events.where(F.col("app") == F.lit(MESSAGE))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.greatest(F.approx_count_distinct("user_id", RELATIVE_SD), F.lit(1)).alias("senders"),
        )
    )
    # One row per window day on each side: at most ``days`` rows to broadcast.
    return feed_days.join(F.broadcast(message_days), "date", "left").select(
        "date",
        ratio(F.col("likes"), F.col("users")).alias("likes_per_user"),
        ratio(F.col("views"), F.col("users")).alias("views_per_user"),
        F.coalesce(ratio(F.col("messages"), F.col("senders")), F.lit(0.0)).alias(
            "messages_per_user"
        ),
    )
