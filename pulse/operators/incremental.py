"""Report facts kept current by merging event batches instead of recounting.

Each function merges one batch of app-tagged events (the shape of
:func:`pulse.operators.events.activity_events_union`) into a keyed store and
has a reader that returns the metric over everything merged so far.  Every
merge first reduces the batch to the store's key, so what is merged is a
compact aggregate, stored for the batch alone.  A batch is known by its id and
its source, and replaying it changes nothing; late rows count for their own,
older keys, as readers combine all batches by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulse.functions.dates import week_start
from pulse.operators.events import FEED, MESSAGE
from pulse.sources.batch_store import BatchStore


def _sorted_union(values):
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(values))))


def daily_actions_store(spark: SparkSession, root: str) -> BatchStore:
    schema = "date date, action string, total_actions long"
    return BatchStore(spark, root, schema, ["date", "action"], {"total_actions": F.sum})


def merge_daily_actions(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    """Add a batch's event counts per day and action to the stored totals."""
    counts = (
        events.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("date", "action")
        .agg(F.count(F.lit(1)).alias("total_actions"))
    )
    daily_actions_store(spark, root).merge(counts, batch_id, source)


def daily_actions_table(spark: SparkSession, root: str) -> DataFrame:
    return daily_actions_store(spark, root).read()


def user_days_store(spark: SparkSession, root: str) -> BatchStore:
    schema = "app string, date date, user_id long"
    return BatchStore(spark, root, schema, ["app", "date", "user_id"], {})


def merge_daily_active_users(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    """Add a batch's distinct user-days per app to the stored user-days."""
    days = (
        events.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
        .select("app", "date", "user_id")
        .distinct()
    )
    user_days_store(spark, root).merge(days, batch_id, source)


def daily_active_users_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per day and app over every merged date."""
    return (
        user_days_store(spark, root)
        .read()
        .groupBy("date", "app")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def reg_dates_store(spark: SparkSession, root: str) -> BatchStore:
    schema = "user_id long, reg_date date"
    return BatchStore(spark, root, schema, ["user_id"], {"reg_date": F.min})


def merge_user_reg_dates(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    """Lower each user's stored first day to the earliest day of the batch."""
    firsts = (
        events.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("date").alias("reg_date"))
    )
    reg_dates_store(spark, root).merge(firsts, batch_id, source)


def user_reg_dates_table(spark: SparkSession, root: str) -> DataFrame:
    return reg_dates_store(spark, root).read()


def post_first_dates_store(spark: SparkSession, root: str) -> BatchStore:
    schema = "post_id long, first_date date"
    return BatchStore(spark, root, schema, ["post_id"], {"first_date": F.min})


def merge_post_first_dates(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    """Lower each post's stored first day to the earliest feed day of the batch."""
    firsts = (
        events.where(
            (F.col("app") == F.lit(FEED))
            & F.col("time").isNotNull()
            & F.col("post_id").isNotNull()
        )
        .groupBy("post_id")
        .agg(F.min("date").alias("first_date"))
    )
    post_first_dates_store(spark, root).merge(firsts, batch_id, source)


def post_first_dates_table(spark: SparkSession, root: str) -> DataFrame:
    return post_first_dates_store(spark, root).read()


def active_weeks_store(spark: SparkSession, root: str) -> BatchStore:
    schema = "app string, user_id long, weeks array<date>"
    return BatchStore(spark, root, schema, ["app", "user_id"], {"weeks": _sorted_union})


def merge_user_active_weeks(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    """Add a batch's active Mondays per app and user to the stored week sets."""
    weeks = (
        events.where(
            F.col("time").isNotNull()
            & F.col("user_id").isNotNull()
            & F.col("app").isin(FEED, MESSAGE)
        )
        .groupBy("app", "user_id")
        .agg(F.array_sort(F.collect_set(week_start(F.col("date")))).alias("weeks"))
    )
    active_weeks_store(spark, root).merge(weeks, batch_id, source)


def user_active_weeks_table(spark: SparkSession, root: str) -> DataFrame:
    return active_weeks_store(spark, root).read()


def activity_facts_store(spark: SparkSession, root: str) -> BatchStore:
    """Daily activity facts per app, user, source and action, partitioned by day."""
    schema = "app string, date date, user_id long, source string, action string, events long"
    return BatchStore(
        spark, root, schema, ["app", "date", "user_id", "source", "action"], {"events": F.sum}
    )


def merge_activity_facts(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    """Add a batch's events to the stored daily facts; late rows update their own day."""
    facts = (
        events.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("app", "date", "user_id", "source", "action")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    activity_facts_store(spark, root).merge(facts, batch_id, source)


def post_days_store(spark: SparkSession, root: str) -> BatchStore:
    """Distinct ``(post_id, date)`` feed rows, partitioned by day."""
    schema = "post_id long, date date"
    return BatchStore(spark, root, schema, ["post_id", "date"], {})


def merge_post_days(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    """Add a batch's distinct post days of the feed to the store."""
    rows = (
        events.where(
            (F.col("app") == F.lit(FEED)) & F.col("time").isNotNull() & F.col("post_id").isNotNull()
        )
        .select("post_id", "date")
        .distinct()
    )
    post_days_store(spark, root).merge(rows, batch_id, source)


def user_profile_store(spark: SparkSession, root: str) -> BatchStore:
    """Per-user first day, sources and active weeks, merged with min and set union."""
    schema = (
        "user_id long, reg_date date, sources array<struct<source:string>>, "
        "feed_weeks array<date>, message_weeks array<date>, last_date date"
    )
    return BatchStore(
        spark,
        root,
        schema,
        ["user_id"],
        {
            "reg_date": F.min,
            "sources": lambda c: F.array_distinct(F.flatten(F.collect_list(c))),
            "feed_weeks": _sorted_union,
            "message_weeks": _sorted_union,
            "last_date": F.max,
        },
    )


def merge_user_profiles(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    """Fold a batch's events into each user's stored profile.

    Every combined value is a minimum, maximum or set union, so the order
    of batches does not matter and late rows land where they belong.
    """
    week = week_start(F.col("date"))
    profiles = (
        events.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("date").alias("reg_date"),
            F.collect_set(F.struct(F.col("source").alias("source"))).alias("sources"),
            F.array_sort(F.collect_set(F.when(F.col("app") == F.lit(FEED), week))).alias(
                "feed_weeks"
            ),
            F.array_sort(F.collect_set(F.when(F.col("app") == F.lit(MESSAGE), week))).alias(
                "message_weeks"
            ),
            F.max("date").alias("last_date"),
        )
    )
    user_profile_store(spark, root).merge(profiles, batch_id, source)
