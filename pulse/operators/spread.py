"""How unevenly activity is spread over users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.dates import WINDOW_DAYS, report_window
from pulse.operators.events import FEED, MESSAGE, MESSAGE_ACTION, user_events

PERCENTILES = (50, 90, 99)


def actions_per_user_percentiles(
    feed: DataFrame, messages: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Percentiles of likes, views and messages per user, for each window day.

    Likes and views are counted for every feed user of the day, and messages for every
    sender, 0 included.  A percentile is the smallest count that at least this share of the
    users doesn't exceed.  Users are first reduced to how many have each count, so the
    percentiles are exact and no day's users meet in one task.
    """
    actions = {"like": FEED, "view": FEED, MESSAGE_ACTION: MESSAGE}
    per_user = (
        user_events(feed, messages, *report_window(as_of, days))
        .groupBy("date", "app", "user_id")
        .agg(*[F.count_if((F.col("action") == a) & (F.col("app") == app)).alias(a) for a, app in actions.items()])
    )
    counts = F.array(
        *[
            F.when(F.col("app") == app, F.struct(F.lit(action).alias("action"), F.col(action).alias("n")))
            for action, app in actions.items()
        ]
    )
    shared = (
        per_user.select("date", F.inline(F.array_compact(counts)))
        .groupBy("date", "action", "n")
        .agg(F.count(F.lit(1)).alias("having"))
    )
    day = Window.partitionBy("date", "action")
    up_to = F.sum("having").over(day.orderBy("n"))
    placed = shared.withColumn("up_to", up_to).withColumn("users", F.sum("having").over(day))
    return placed.groupBy("date", "action", "users").agg(
        *[
            F.min(F.when(F.col("up_to") * 100 >= F.col("users") * p, F.col("n"))).alias(f"p{p}")
            for p in PERCENTILES
        ]
    )


#: Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.
ACTIONS_PER_USER_PERCENTILES_SQL = """
WITH counts AS (
    SELECT CAST(time AS DATE) AS date, unnest(['like', 'view']) AS action, user_id,
           unnest([count(*) FILTER (WHERE action = 'like'), count(*) FILTER (WHERE action = 'view')]) AS n
    FROM feed_actions WHERE user_id IS NOT NULL GROUP BY CAST(time AS DATE), user_id
    UNION ALL
    SELECT CAST(time AS DATE), 'message', user_id, count(*)
    FROM message_actions WHERE user_id IS NOT NULL GROUP BY CAST(time AS DATE), user_id
)
SELECT date, action, count(*) AS users, quantile_disc(n, 0.5) AS p50, quantile_disc(n, 0.9) AS p90,
       quantile_disc(n, 0.99) AS p99
FROM counts WHERE date BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
GROUP BY date, action
"""
