"""How long users stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.dates import as_date
from pulse.operators.events import active_days, user_events

#: Days without any event, before the run date, after which a user counts as lost.
QUIET_DAYS = 7


def churn_curve(feed: DataFrame, messages: DataFrame, as_of: dt.date, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Share of users who stay beyond each age in days, per traffic source of their first day.

    Users who were active in the last ``quiet_days`` days may still stay for long.  They count
    as observed up to the day before those days, and neither as lost nor as staying for ever,
    which is the product-limit estimate of survival.  A user counts under every source of
    their first day.
    """
    as_of = as_date(as_of)
    end = F.lit(as_of - dt.timedelta(days=quiet_days + 1))
    days = active_days(user_events(feed, messages, last=as_of - dt.timedelta(days=1)))
    users = days.groupBy("user_id").agg(
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.collect_set(F.struct("date", "source")).alias("seen"),
    )
    sources = F.filter("seen", lambda day: day["date"] == F.col("first"))
    ages = (
        users.where(F.col("first") <= end)
        .select(
            F.datediff(F.least("last", end), "first").alias("age"),
            (F.col("last") <= end).alias("is_lost"),
            F.explode(sources).alias("day_one"),
        )
        .groupBy(F.col("day_one.source").alias("source"), "age")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("is_lost").alias("lost"))
    )
    # From here on there is at most a row for each source and day of history.
    oldest = ages.groupBy("source").agg(F.max("age").alias("oldest"))
    every_day = oldest.select("source", F.explode(F.sequence(F.lit(0), "oldest")).alias("day"))
    same = every_day["source"].eqNullSafe(ages["source"]) & (every_day["day"] == ages["age"])
    counted = every_day.join(ages, same, "left").select(
        every_day["source"],
        "day",
        F.coalesce("users", F.lit(0)).alias("users"),
        F.coalesce("lost", F.lit(0)).alias("lost"),
    )
    by_age = Window.partitionBy("source").orderBy("day")
    at_risk = F.sum("users").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    staying = F.lit(1.0) - F.col("lost") / F.col("at_risk")
    survival = F.product(staying).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return counted.withColumn("at_risk", at_risk).select(
        "source", "day", "at_risk", "lost", survival.alias("survival")
    )


#: Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.
CHURN_CURVE_SQL = """
WITH events AS (
    SELECT user_id, CAST(time AS DATE) AS date, source FROM feed_actions WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, CAST(time AS DATE), source FROM message_actions WHERE user_id IS NOT NULL
),
users AS (
    SELECT user_id, min(date) AS first, max(date) AS last FROM events
    WHERE date < DATE '{as_of}' GROUP BY user_id HAVING min(date) <= DATE '{as_of}' - 8
),
ages AS (
    SELECT DISTINCT u.user_id, e.source, u.last <= DATE '{as_of}' - 8 AS lost,
           CAST(least(u.last, DATE '{as_of}' - 8) - u.first AS INTEGER) AS age
    FROM users AS u JOIN events AS e ON e.user_id = u.user_id AND e.date = u.first
),
days AS (
    SELECT source, CAST(unnest(range(0, max(age) + 1)) AS INTEGER) AS day FROM ages GROUP BY source
),
counted AS (
    SELECT d.source, d.day, count(*) FILTER (WHERE a.age >= d.day) AS at_risk,
           count(*) FILTER (WHERE a.age = d.day AND a.lost) AS lost
    FROM days AS d JOIN ages AS a ON a.source IS NOT DISTINCT FROM d.source
    GROUP BY d.source, d.day
)
SELECT source, day, at_risk, lost,
       product(1 - CAST(lost AS DOUBLE) / at_risk) OVER (PARTITION BY source ORDER BY day) AS survival
FROM counted
"""
