"""Which active users will be gone for the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.dates import as_date, time_between
from pulse.functions.storage import store
from pulse.operators.events import FEED, MESSAGE

#: Weeks before the run date that the forecast looks back on.
WEEKS = 26
#: Weeks before the latest one whose active days tell how regular a user is.
EARLIER_WEEKS = 3

TRAITS = ("quiet_days", "quiet_days_squared", "days", "one_day", "earlier_days", "is_new", "events_log2", "both_apps")


def churn_forecast(feed: DataFrame, messages: DataFrame, as_of: dt.date, weeks: int = WEEKS) -> DataFrame:
    """Chance of each active user to have no event in the week from the forecast date on.

    There is a forecast for ``as_of`` and one for a week before it, whose outcome is known by
    now.  Each covers the users with an event in the seven days before its date, and learns
    from how the weeks before that date went, never from later events.
    """
    as_of = as_date(as_of)
    seen = store(_active_weeks(feed, messages, as_of, weeks), "week")
    # Users with the same traits and outcome are one weighted row, so the table that is
    # learned from stays small however many users there are.
    outcomes = store(
        seen.where("week > 0").groupBy("week", *TRAITS, "left").agg(F.count(F.lit(1)).alias("users"))
    )
    forecasts = None
    for week in (1, 0):
        chance = _learn(outcomes.where(F.col("week") > week))
        forecast = seen.where(F.col("week") == week).select(
            F.lit(as_of - dt.timedelta(days=7 * week)).alias("date"), "user_id", chance.alias("probability")
        )
        forecasts = forecast if forecasts is None else forecasts.unionByName(forecast)
    return forecasts


def _active_weeks(feed: DataFrame, messages: DataFrame, as_of: dt.date, weeks: int) -> DataFrame:
    """A row per user and week with an event: the user's traits by its end, and who ``left`` then.

    Weeks count back from the run date: week 0 is the seven days before it.
    """

    def days_ago(events: DataFrame, app: str) -> DataFrame:
        first, last = as_of - dt.timedelta(days=7 * weeks), as_of - dt.timedelta(days=1)
        return events.where(time_between(F.col("time"), first, last) & F.col("user_id").isNotNull()).select(
            "user_id", F.lit(app).alias("app"), F.datediff(F.lit(as_of), F.to_date("time")).alias("ago")
        )

    # Most of a user's events of a day become one row before anything is shuffled.
    days = (
        days_ago(feed, FEED)
        .unionByName(days_ago(messages, MESSAGE))
        .groupBy("user_id", "ago")
        .agg(F.count(F.lit(1)).alias("events"), F.min("app").alias("one_app"), F.max("app").alias("other_app"))
    )
    active = days.groupBy("user_id", F.floor((F.col("ago") - 1) / 7).cast("int").alias("week")).agg(
        F.min("ago").alias("last_ago"),
        F.count(F.lit(1)).alias("days"),
        F.sum("events").alias("events"),
        (F.min("one_app") != F.max("other_app")).cast("int").alias("both_apps"),
    )
    by_week = Window.partitionBy("user_id").orderBy("week")
    earlier = F.sum("days").over(by_week.rangeBetween(1, EARLIER_WEEKS))
    is_last_seen = F.coalesce(F.lag("week").over(by_week) != F.col("week") - 1, F.lit(True))
    quiet = F.col("last_ago") - 7 * F.col("week") - 1
    return active.select(
        "user_id",
        "week",
        quiet.alias("quiet_days"),
        (quiet * quiet).alias("quiet_days_squared"),
        "days",
        (F.col("days") == 1).cast("int").alias("one_day"),
        F.coalesce(earlier, F.lit(0)).alias("earlier_days"),
        earlier.isNull().cast("int").alias("is_new"),
        F.floor(F.log2("events")).cast("int").alias("events_log2"),
        "both_apps",
        is_last_seen.cast("double").alias("left"),
    )


def _learn(outcomes: DataFrame) -> Column:
    """Chance to leave as an expression of the traits, by logistic regression.

    One made-up user who left and one who stayed are added, so that there is an answer, of
    one half, even before the first week whose outcome is known.
    """
    spark = outcomes.sparkSession
    both = spark.range(2).select(
        *(F.lit(0).alias(name) for name in TRAITS), F.col("id").cast("double").alias("left"), F.lit(1).alias("users")
    )
    rows = outcomes.groupBy(*TRAITS, "left").agg(F.sum("users").alias("users")).unionByName(both)
    vectors = VectorAssembler(inputCols=list(TRAITS), outputCol="traits").transform(rows)
    model = LogisticRegression(featuresCol="traits", labelCol="left", weightCol="users", regParam=1e-4).fit(vectors)
    score = F.lit(float(model.intercept))
    for name, weight in zip(TRAITS, model.coefficients.toArray(), strict=True):
        score = score + F.col(name) * F.lit(float(weight))
    return 1 / (1 + F.exp(-score))
