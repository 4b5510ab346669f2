"""How many of a post's viewers go on to like it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.functions.dates import (
    WINDOW_DAYS,
    as_date,
    event_date,
    microseconds_between,
    report_window,
    time_between,
)
from pulse.functions.numbers import ratio

#: Time after the first view within which a like counts, in hours.
LIMIT_HOURS = 24


def post_view_to_like(
    feed: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS, limit_hours: int = LIMIT_HOURS
) -> DataFrame:
    """Viewers, likers and the time between, for each post and day of its viewers' first view.

    A user views a post for the first time once, over all history.  The earliest like at or
    after that view, up to the limit, converts it.  Views and likes meet by user and post, so
    a viral post is dealt out by its viewers.
    """
    first, last = report_window(as_of, days)
    key = ["user_id", "post_id"]
    known = F.col("user_id").isNotNull() & F.col("post_id").isNotNull()
    views = feed.where(known & (F.col("action") == "view") & time_between(F.col("time"), None, last))
    views = views.groupBy(*key).agg(F.min("time").alias("viewed"))
    views = views.where(time_between(F.col("viewed"), first, last))
    likes = feed.where(known & (F.col("action") == "like") & time_between(F.col("time"), first, as_date(as_of)))
    likes = likes.select(*key, F.col("time").alias("liked")).distinct()
    limit = F.col("viewed") + F.expr(f"INTERVAL {int(limit_hours)} HOURS")
    in_time = F.when(F.col("liked").between(F.col("viewed"), limit), F.col("liked"))
    pairs = views.join(likes, key, "left").groupBy(*key, "viewed").agg(F.min(in_time).alias("liked"))
    delay = microseconds_between(F.col("viewed"), F.col("liked"))
    return (
        pairs.groupBy(event_date("viewed").alias("date"), "post_id")
        .agg(F.count(F.lit(1)).alias("viewers"), F.count("liked").alias("likers"), F.sum(delay).alias("delay"))
        .select(
            "date",
            "post_id",
            "viewers",
            "likers",
            ratio(F.col("likers"), F.col("viewers")).alias("conversion"),
            (ratio(F.col("delay"), F.col("likers")) / 1e6).alias("mean_delay_seconds"),
        )
    )


#: Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.
POST_VIEW_TO_LIKE_SQL = """
WITH views AS (
    SELECT user_id, post_id, min(time) AS viewed FROM feed_actions
    WHERE action = 'view' AND time IS NOT NULL AND user_id IS NOT NULL AND post_id IS NOT NULL
    GROUP BY user_id, post_id
),
pairs AS (
    SELECT v.user_id, v.post_id, v.viewed,
           (SELECT min(l.time) FROM feed_actions AS l
            WHERE l.user_id = v.user_id AND l.post_id = v.post_id AND l.action = 'like'
              AND l.time >= v.viewed AND l.time <= v.viewed + INTERVAL 24 HOUR
              AND CAST(l.time AS DATE) <= DATE '{as_of}') AS liked
    FROM views AS v
    WHERE CAST(v.viewed AS DATE) BETWEEN DATE '{as_of}' - 31 AND DATE '{as_of}' - 1
)
SELECT CAST(viewed AS DATE) AS date, post_id, count(*) AS viewers, count(liked) AS likers,
       CAST(count(liked) AS DOUBLE) / count(*) AS conversion,
       CAST(sum(epoch_us(liked) - epoch_us(viewed)) AS DOUBLE) / nullif(count(liked), 0) / 1e6
           AS mean_delay_seconds
FROM pairs GROUP BY 1, 2
"""
