"""Job entry points: each reads the tables of a folder and returns one result.

``location`` is a folder holding one Parquet table per name
(``feed_actions.parquet``, ``message_actions.parquet``, ``report_labels
.parquet``, ``report_runs.parquet``).  ``as_of`` is the run date; when it is
not given, the report covers all data, as if run the day after the latest
event.  Jobs that publish write below ``output``, by default a new folder in
the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulse.functions.dates import as_date, report_window
from pulse.functions.storage import fresh_path
from pulse.operators import (
    activity,
    anomalies,
    approximate,
    audience,
    churn,
    comparisons,
    conversion,
    events,
    forecast,
    labels,
    lifecycle,
    network,
    overlap,
    profiles,
    retention,
    rolling,
    segments,
    sessions,
    spread,
)
from pulse.operators.events import user_profiles
from pulse.plans import digests, history, report
from pulse.plans.publish import write_report
from pulse.sources import tables


def event_tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    return (
        tables.feed_actions(spark, tables.table_location(location, "feed_actions")),
        tables.message_actions(spark, tables.table_location(location, "message_actions")),
    )


def label_table(spark: SparkSession, location: str) -> DataFrame:
    return tables.report_labels(spark, tables.table_location(location, "report_labels"))


def latest_run_date(feed: DataFrame, messages: DataFrame) -> dt.date:
    """The day after the latest event day of either table."""
    latest = (
        feed.select("time")
        .unionByName(messages.select("time"))
        .agg(F.max("time").alias("t"))
        .select(F.to_date("t").alias("d"))
        .first()
    )
    if latest is None or latest.d is None:
        raise ValueError("the event tables hold no timed events")
    return latest.d + dt.timedelta(days=1)


def _setup(spark: SparkSession, location: str, as_of) -> tuple[DataFrame, DataFrame, dt.date]:
    feed, messages = event_tables(spark, location)
    day = as_date(as_of) if as_of is not None else latest_run_date(feed, messages)
    return feed, messages, day


# Scans -------------------------------------------------------------------


def feed_actions_scan(spark: SparkSession, location: str) -> DataFrame:
    return event_tables(spark, location)[0]


def message_actions_scan(spark: SparkSession, location: str) -> DataFrame:
    return event_tables(spark, location)[1]


def activity_events_union(spark: SparkSession, location: str) -> DataFrame:
    return events.activity_events_union(*event_tables(spark, location))


def user_daily_activity(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return events.user_daily_activity(feed, messages, day)


def current_report_labels(spark: SparkSession, location: str) -> DataFrame:
    return labels.current_report_labels(label_table(spark, location))


# Audience ----------------------------------------------------------------


def daily_active_users(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return audience.daily_active_users(feed, messages, day)


def daily_active_users_approx(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return approximate.daily_active_users_approx(feed, messages, day)


def rolling_active_users(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return rolling.rolling_active_users(feed, messages, day)


def dau_change_by_segment(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return segments.dau_change_by_segment(feed, messages, day)


def experiment_report(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return segments.experiment_report(feed, messages, day)


def user_sessions(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return sessions.user_sessions(feed, messages, day)


def post_view_to_like(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, _, day = _setup(spark, location, as_of)
    return conversion.post_view_to_like(feed, day)


def messenger_network(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    _, messages, day = _setup(spark, location, as_of)
    return network.messenger_network(messages, day)


def churn_curve(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return churn.churn_curve(feed, messages, day)


def churn_forecast(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return forecast.churn_forecast(feed, messages, day)


def user_profile_history(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return profiles.user_profile_history(feed, messages, day)


def unusual_days(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return anomalies.unusual_days(feed, messages, day)


def actions_per_user_percentiles(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return spread.actions_per_user_percentiles(feed, messages, day)


def audience_overlap(
    spark: SparkSession, location: str, from_date=None, to_date=None, output: str | None = None
) -> DataFrame:
    """Overlap of the audiences of a range of dates, by default the 31 days up to the latest event.

    The sketches of all days are stored first; later ranges can be read from them alone, with
    :func:`pulse.operators.overlap.audience_overlap`.
    """
    feed, messages = event_tables(spark, location)
    last = as_date(to_date) if to_date is not None else latest_run_date(feed, messages) - dt.timedelta(days=1)
    first = as_date(from_date) if from_date is not None else last - dt.timedelta(days=30)
    root = output or fresh_path(spark, "pulse-audiences")
    overlap.store_audiences(feed, messages, root)
    return overlap.audience_overlap(spark, root, first, last)


def user_first_seen(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return audience.user_first_seen(feed, messages, day)


def new_users(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return audience.new_users(feed, messages, day)


def cohort_retention(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return retention.cohort_retention(feed, messages, day)


def cohort_retention_distinct_users(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return retention.cohort_retention_distinct_users(feed, messages, day)


def retention_curve(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return retention.retention_curve(cohort_retention(spark, location, as_of))


def retention_curve_distinct_users(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return retention.retention_curve(cohort_retention_distinct_users(spark, location, as_of))


def retention_checkpoints(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return retention.retention_checkpoints(retention_curve(spark, location, as_of))


def weekly_lifecycle_feed(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return lifecycle.weekly_lifecycle_feed(feed, day)


def weekly_lifecycle_messages(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return lifecycle.weekly_lifecycle_messages(messages, day)


def weekly_lifecycle_pivot(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Both apps' lifecycles from one per-user aggregation over both tables."""
    feed, messages, day = _setup(spark, location, as_of)
    profiles = user_profiles(events.user_events(feed, messages, last=day), day, 0)
    return lifecycle.pivot_lifecycles(
        lifecycle.weekly_lifecycle_by_app(
            profiles, day, {"feed": "feed_weeks", "message": "message_weeks"}
        )
    )


# Activity ----------------------------------------------------------------


def daily_actions(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return activity.daily_actions(feed, messages, day)


def actions_per_user(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return activity.actions_per_user(feed, messages, day)


def actions_per_user_approx(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return approximate.actions_per_user_approx(feed, messages, day)


def post_freshness(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return activity.post_freshness(feed, day)


def post_freshness_pivot(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return activity.post_freshness_pivot(post_freshness(spark, location, as_of))


# Comparisons -------------------------------------------------------------


def dau_week_over_week(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return comparisons.dau_week_over_week(daily_active_users(spark, location, as_of))


def new_users_week_over_week(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return comparisons.new_users_week_over_week(
        audience.new_users(feed, messages, day), audience.daily_active_users(feed, messages, day)
    )


def actions_week_over_week(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    feed, messages, day = _setup(spark, location, as_of)
    return comparisons.actions_week_over_week(
        activity.daily_actions(feed, messages, day), activity.actions_per_user(feed, messages, day)
    )


def _report_tables(
    spark: SparkSession, location: str, as_of, halves=("audience", "activity"), charts: bool = False
):
    """Report tables of the run date from one shared roll-up, without publishing.

    The labels are only opened for ``charts``.
    """
    inputs, day = _inputs(spark, location, as_of, charts, window_only="audience" not in halves)
    keep = report.Publisher(None, day, ())
    tables: dict[str, DataFrame] = {}
    if "audience" in halves:
        tables.update(report.audience_tables(inputs, day, keep))
    if "activity" in halves:
        tables.update(report.activity_tables(inputs, day, keep))
    return tables, day


def report_kpis(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """The KPI table; the events are rolled up once and every figure reads the roll-up."""
    t, day = _report_tables(spark, location, as_of)
    return comparisons.report_kpis(
        t["dau_week_over_week"],
        t["new_users_week_over_week"],
        t["retention_checkpoints"],
        t["actions_week_over_week"],
        day,
    )


def audience_digest(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    t, _ = _report_tables(spark, location, as_of, ("audience",))
    return digests.audience_digest(
        t["dau_week_over_week"], t["new_users_week_over_week"], t["retention_checkpoints"]
    )


def activity_digest(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """The activity digest; it reads the events of the report window only."""
    return digests.activity_digest(actions_week_over_week(spark, location, as_of))


def audience_chart_series(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    t, _ = _report_tables(spark, location, as_of, ("audience",), charts=True)
    return t["audience_chart_series"]


def activity_chart_series(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    t, _ = _report_tables(spark, location, as_of, ("activity",), charts=True)
    return t["activity_chart_series"]


# Publishing jobs ---------------------------------------------------------


def write_report_tables(
    spark: SparkSession, location: str, as_of=None, output: str | None = None
) -> DataFrame:
    """Publish DAU, daily actions and per-user rates of the run date."""
    feed, messages, day = _setup(spark, location, as_of)
    root = output or fresh_path(spark, "pulse-report")
    return write_report(
        {
            "daily_active_users": audience.daily_active_users(feed, messages, day),
            "daily_actions": activity.daily_actions(feed, messages, day),
            "actions_per_user": activity.actions_per_user(feed, messages, day),
        },
        root,
        day,
    )


def _inputs(spark: SparkSession, location: str, as_of, charts: bool = True, window_only: bool = False):
    feed, messages, day = _setup(spark, location, as_of)
    labels = label_table(spark, location) if charts else None
    since = report_window(day)[0] if window_only else None
    return report.prepare(feed, messages, labels, day, since), day


def daily_report(
    spark: SparkSession, location: str, as_of=None, output: str | None = None
) -> DataFrame:
    inputs, day = _inputs(spark, location, as_of)
    return report.daily_report(inputs, day, output or fresh_path(spark, "pulse-report"))


def audience_report(
    spark: SparkSession, location: str, as_of=None, output: str | None = None
) -> DataFrame:
    inputs, day = _inputs(spark, location, as_of)
    return report.audience_report(inputs, day, output or fresh_path(spark, "pulse-report"))


def activity_report(
    spark: SparkSession, location: str, as_of=None, output: str | None = None
) -> DataFrame:
    inputs, day = _inputs(spark, location, as_of, window_only=True)
    return report.activity_report(inputs, day, output or fresh_path(spark, "pulse-report"))


def report_backfill(
    spark: SparkSession,
    location: str,
    from_date=None,
    to_date=None,
    output: str | None = None,
) -> DataFrame:
    """Backfill a range of run dates, by default the week ending the day after the data."""
    feed, messages, last = _setup(spark, location, to_date)
    first = as_date(from_date) if from_date is not None else last - dt.timedelta(days=6)
    return report.report_backfill(
        feed,
        messages,
        label_table(spark, location),
        first,
        last,
        output or fresh_path(spark, "pulse-report"),
    )


def report_kpis_history(spark: SparkSession, location: str, from_date=None, to_date=None) -> DataFrame:
    """KPI rows of a range of run dates from one plan, by default the week ending the day after the data."""
    feed, messages, last = _setup(spark, location, to_date)
    first = as_date(from_date) if from_date is not None else last - dt.timedelta(days=6)
    return history.kpi_history(feed, messages, first, last)


def report_catch_up(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    feed, messages = event_tables(spark, location)
    runs = tables.report_runs(spark, tables.table_location(location, "report_runs"))
    return report.report_catch_up(
        runs, feed, messages, label_table(spark, location), output or fresh_path(spark, "pulse-report")
    )


def report_backfill_together(
    spark: SparkSession, location: str, from_date=None, to_date=None, output: str | None = None
) -> DataFrame:
    """Publish all report tables of a range of run dates, worked out together, and return their rows.

    By default the range is the week ending the day after the data.
    """
    feed, messages, last = _setup(spark, location, to_date)
    first = as_date(from_date) if from_date is not None else last - dt.timedelta(days=6)
    root = output or fresh_path(spark, "pulse-report")
    return history.publish_history(feed, messages, label_table(spark, location), first, last, root)


def report_resume(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Publish the report tables that scheduled runs left unfinished, and return which they were."""
    feed, messages = event_tables(spark, location)
    return history.resume_reports(
        tables.report_runs(spark, tables.table_location(location, "report_runs")),
        tables.report_writes(spark, tables.table_location(location, "report_writes")),
        feed,
        messages,
        label_table(spark, location),
        output or fresh_path(spark, "pulse-report"),
    )
