"""Streaming report metrics.

Every exact metric runs as one streaming query over the app-tagged event
stream.  Each micro-batch is merged into compact keyed stores (daily
counts, user-days, first days, active weeks) with the micro-batch id as the
batch id, so the checkpoint's replay of an interrupted batch is a no-op and
a restarted query neither loses nor doubles rows.  Late rows update their
own, older keys.  The current metric is read from the stores at any time.

The watermarked variant instead closes each day once the event-time
watermark has passed it, drops rows that arrive later, and appends one
final row per app and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulse.functions.numbers import basis_points, ratio
from pulse.operators import incremental
from pulse.operators.activity import post_freshness_from_days
from pulse.operators.events import FEED, MESSAGE
from pulse.operators.lifecycle import weekly_lifecycle_from_weeks
from pulse.plans.history import kpi_history_from_activity
from pulse.plans.publish import publish_table, read_report
from pulse.sources.batch_store import BatchStore

Merge = Callable[[SparkSession, str, DataFrame, int, str], None]


def activity_days_store(spark: SparkSession, root: str) -> BatchStore:
    """Distinct ``(app, date, user_id, source)`` activity rows, by day."""
    schema = "app string, date date, user_id long, source string"
    return BatchStore(spark, root, schema, ["app", "date", "user_id", "source"], {})


def merge_activity_days(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    rows = (
        events.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
        .select("app", "date", "user_id", "source")
        .distinct()
    )
    activity_days_store(spark, root).merge(rows, batch_id, source)


def user_sources_store(spark: SparkSession, root: str) -> BatchStore:
    """Distinct ``(user_id, source)`` pairs, by user bucket."""
    schema = "user_id long, source string"
    return BatchStore(spark, root, schema, ["user_id", "source"], {})


def merge_user_sources(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    rows = (
        events.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", "source")
        .distinct()
    )
    user_sources_store(spark, root).merge(rows, batch_id, source)


def start_merging(
    events: DataFrame,
    stores: dict[str, Merge],
    root: str,
    checkpoint: str,
    available_now: bool = False,
    query_name: str | None = None,
    after_batch: Callable[[SparkSession], None] | None = None,
) -> StreamingQuery:
    """Start a query that merges every micro-batch into the named stores under ``root``.

    Batches are known by the query's id, which its checkpoint keeps: a restarted query goes
    on where it stopped, and one with a new checkpoint counts its batches anew.
    ``after_batch`` is called when a batch is in all stores.
    """
    query_id: Future[str] = Future()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        source = query_id.result()
        batch.persist()
        try:
            for name, merge in stores.items():
                merge(batch.sparkSession, f"{root.rstrip('/')}/{name}", batch, batch_id, source)
        finally:
            batch.unpersist()
        if after_batch:
            after_batch(batch.sparkSession)

    writer = events.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query_id.set_result(query.id)
    return query


def _store(spark: SparkSession, root: str, name: str, factory) -> DataFrame:
    return factory(spark, f"{root.rstrip('/')}/{name}").read()


# Metric definitions: the stores each metric keeps, and how it reads them.

DAILY_ACTIVE_USERS_STORES = {"user_days": incremental.merge_daily_active_users}


def daily_active_users_result(spark: SparkSession, root: str) -> DataFrame:
    return incremental.daily_active_users_table(spark, f"{root.rstrip('/')}/user_days")


DAILY_ACTIONS_STORES = {"daily_actions": incremental.merge_daily_actions}


def daily_actions_result(spark: SparkSession, root: str) -> DataFrame:
    return incremental.daily_actions_table(spark, f"{root.rstrip('/')}/daily_actions")


def app_actions_store(spark: SparkSession, root: str) -> BatchStore:
    """Event counts per app, day and action."""
    schema = "app string, date date, action string, events long"
    return BatchStore(spark, root, schema, ["app", "date", "action"], {"events": F.sum})


def merge_app_actions(
    spark: SparkSession, root: str, events: DataFrame, batch_id: int, source: str = ""
) -> None:
    counts = (
        events.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("app", "date", "action")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    app_actions_store(spark, root).merge(counts, batch_id, source)


ACTIONS_PER_USER_STORES = {
    "app_actions": merge_app_actions,
    "user_days": incremental.merge_daily_active_users,
}


def actions_per_user_result(spark: SparkSession, root: str) -> DataFrame:
    """Rates per day with feed rows, from stored daily counts and user-days."""
    actions = _store(spark, root, "app_actions", app_actions_store)
    feed, sent = F.col("app") == F.lit(FEED), F.col("app") == F.lit(MESSAGE)
    users = daily_active_users_result(spark, root)
    per_day = actions.groupBy("date").agg(
        F.sum(F.when(feed & (F.col("action") == F.lit("like")), F.col("events"))).alias("likes"),
        F.sum(F.when(feed & (F.col("action") == F.lit("view")), F.col("events"))).alias("views"),
        F.sum(F.when(sent, F.col("events"))).alias("messages"),
    )
    audience = users.groupBy("date").agg(
        F.sum(F.when(F.col("app") == F.lit(FEED), F.col("users"))).alias("feed_users"),
        F.sum(F.when(F.col("app") == F.lit(MESSAGE), F.col("users"))).alias("senders"),
    )
    return (
        audience.where(F.col("feed_users").isNotNull())
        .join(per_day, "date", "left")
        .select(
            "date",
            ratio(F.coalesce(F.col("likes"), F.lit(0)), F.col("feed_users")).alias("likes_per_user"),
            ratio(F.coalesce(F.col("views"), F.lit(0)), F.col("feed_users")).alias("views_per_user"),
            F.coalesce(ratio(F.col("messages"), F.col("senders")), F.lit(0.0)).alias(
                "messages_per_user"
            ),
        )
    )


NEW_USERS_STORES = {
    "reg_dates": incremental.merge_user_reg_dates,
    "user_sources": merge_user_sources,
}


def new_users_result(spark: SparkSession, root: str) -> DataFrame:
    """Users per first day and source, over every day merged so far."""
    reg = _store(spark, root, "reg_dates", incremental.reg_dates_store)
    sources = _store(spark, root, "user_sources", user_sources_store)
    return (
        sources.join(reg, "user_id")
        .groupBy("reg_date", "source")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


POST_FRESHNESS_STORES = {"post_days": incremental.merge_post_days}


def post_freshness_result(spark: SparkSession, root: str) -> DataFrame:
    """New and old posts per day over every day merged so far."""
    days_seen = _store(spark, root, "post_days", incremental.post_days_store)
    return post_freshness_from_days(days_seen, None, None)


WEEKLY_LIFECYCLE_STORES = {"active_weeks": incremental.merge_user_active_weeks}


def weekly_lifecycle_result(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle per app over all merged weeks, up to each app's latest active week."""
    weeks = _store(spark, root, "active_weeks", incremental.active_weeks_store)
    # One row per app: the latest active week bounds its lifecycle.
    latest = {
        r.app: r.last_week
        for r in weeks.groupBy("app").agg(F.max(F.array_max("weeks")).alias("last_week")).collect()
    }
    parts = []
    for app in (FEED, MESSAGE):
        if latest.get(app) is None:
            continue
        counts = weekly_lifecycle_from_weeks(
            weeks.where(F.col("app") == F.lit(app)), latest[app], "weeks"
        )
        parts.append(counts.select(F.lit(app).alias("app"), "current_week", "status", "users"))
    if not parts:
        schema = "app string, current_week date, status string, users bigint"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


COHORT_RETENTION_STORES = {
    "activity_days": merge_activity_days,
    "reg_dates": incremental.merge_user_reg_dates,
}


def cohort_retention_result(spark: SparkSession, root: str) -> DataFrame:
    """Retention of every cohort over every day merged so far."""
    days = _store(spark, root, "activity_days", activity_days_store)
    reg = _store(spark, root, "reg_dates", incremental.reg_dates_store)
    counts = (
        days.join(reg, "user_id")
        .groupBy("reg_date", "source", "date")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohort = Window.partitionBy("reg_date", "source")
    return counts.withColumn("max_users", F.max("active_users").over(cohort)).select(
        "reg_date",
        "source",
        "date",
        F.datediff("date", "reg_date").alias("day"),
        "active_users",
        "max_users",
        (basis_points(F.col("active_users"), F.col("max_users")) / F.lit(10000.0)).alias(
            "cohort_retention"
        ),
    )


def start_report_kpis(
    events: DataFrame,
    as_of: dt.date,
    root: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the KPI table of a run date current while events arrive.

    Every micro-batch is added to the daily activity facts in ``<root>/facts``, and the
    table ``<root>/report_kpis`` is published anew from them.  The facts hold a row for each
    user, day and action, so late rows count for their own day and can move a user's first
    day; the headline figures follow.  A batch repeated after a stop replaces itself.
    """
    facts = f"{root.rstrip('/')}/facts"

    def publish(spark: SparkSession) -> None:
        rows = incremental.activity_facts_store(spark, facts).read()
        publish_table(kpi_history_from_activity(rows, as_of, as_of), root, "report_kpis", as_of)

    stores = {"facts": incremental.merge_activity_facts}
    return start_merging(events, stores, root, checkpoint, available_now, after_batch=publish)


def report_kpis_result(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """The KPI table as of the last micro-batch."""
    return read_report(spark, root, "report_kpis", as_of).select(
        "as_of", "metric", "dimension", "current", "previous", "change_pct"
    )


def start_event_sink(
    events: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append every event to a Parquet table exactly once.

    The file sink commits each micro-batch's files in its metadata log, so
    a restarted query rewrites nothing already committed, and readers of
    ``path`` see only committed files.
    """
    writer = (
        events.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def watermarked_daily_active_users(events: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Distinct users per app and day, closed once the watermark passes the day.

    Rows later than ``lateness`` behind the latest event time seen are
    dropped.  Watermarks need a zoned timestamp, so the zone-less event time
    is read as UTC wall-clock time; the day windows then start at midnight
    of the event days.  State holds only the open days: a closed day's
    de-duplication keys and count are evicted.
    """
    zone = events.sparkSession.conf.get("spark.sql.session.timeZone")
    days = (
        events.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
        .withColumn("event_time", F.from_utc_timestamp(F.col("time").cast("timestamp"), zone))
        .withWatermark("event_time", lateness)
        .withColumn("day", F.window("event_time", "1 day"))
        .dropDuplicates(["app", "user_id", "day", "date"])
    )
    return (
        days.groupBy("day", "date", "app")
        .agg(F.count(F.lit(1)).alias("users"))
        .select("date", "app", "users")
    )


def start_watermarked_daily_active_users(
    events: DataFrame,
    path: str,
    checkpoint: str,
    lateness: str = "1 day",
    available_now: bool = False,
) -> StreamingQuery:
    """Append each closed day's users per app to a Parquet table."""
    writer = (
        watermarked_daily_active_users(events, lateness)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


