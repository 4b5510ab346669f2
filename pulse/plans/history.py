"""Report tables of every run date in a range, worked out together.

A backfill that runs the daily report once per date aggregates the events
again for every date.  Here every per-day and per-user aggregate is computed
once for the whole range, and each aggregate row is then copied to the run
dates whose windows contain it: a day's DAU belongs to the 31 run dates
after it, a cohort's count on a day to the run dates from that day to the
cohort's last reporting date.  Those copies are bounded by the window
lengths, not by the data, and every comparison then groups by run date.
The results equal the tables of each date run on its own.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.dates import COHORT_DAYS, WINDOW_DAYS, as_date, week_start
from pulse.functions.numbers import basis_points
from pulse.functions.storage import materialize, store
from pulse.operators import activity, comparisons, lifecycle
from pulse.operators.events import active_days, bounded, user_daily_activity, user_events
from pulse.operators.labels import current_report_labels
from pulse.operators.retention import CHECKPOINT_DAYS, retention_curve
from pulse.plans import charts, digests
from pulse.plans.publish import publish_dates, read_report


#: Tables of a full report.
REPORT_TABLES = (
    "daily_active_users",
    "new_users",
    "cohort_retention",
    "retention_curve",
    "weekly_lifecycle_pivot",
    "daily_actions",
    "actions_per_user",
    "post_freshness_pivot",
    "report_kpis",
    "audience_chart_series",
    "activity_chart_series",
    "audience_digest",
    "activity_digest",
)
#: Columns of all report tables together.
REPORT_ROW = (
    "as_of date, table string, date date, app string, reg_date date, source string, day int, "
    "current_week string, action string, metric string, dimension string, panel string, x date, "
    "series string, line_no int, users long, new_users long, active_users long, max_users long, "
    "cohort_retention double, retention double, gone long, new long, retained long, old long, "
    "total_actions long, likes_per_user double, views_per_user double, messages_per_user double, "
    "current double, previous double, change_pct double, kind string, label string, y double, text string"
)


def run_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    first, last = as_date(first), as_date(last)
    if first > last:
        raise ValueError("the first run date is after the last")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _for_run_dates(df: DataFrame, lo: Column, hi: Column, first: dt.date, last: dt.date) -> DataFrame:
    """Each row once per run date in ``[lo, hi]`` clipped to ``[first, last]``."""
    start = F.greatest(lo, F.lit(first))
    stop = F.least(hi, F.lit(last))
    return df.where(start <= stop).withColumn("as_of", F.explode(F.sequence(start, stop)))


class ReportHistory:
    """The report tables of all run dates from ``first`` to ``last``, each with its ``as_of``.

    ``rows`` are activity rows and ``post_days`` the feed's distinct post days.  Only tables
    that are asked for are worked out, and ``keep`` is applied to each aggregate that several
    of them read.
    """

    def __init__(
        self,
        rows: DataFrame,
        first: dt.date,
        last: dt.date,
        post_days: DataFrame | None = None,
        labels: DataFrame | None = None,
        days: int = WINDOW_DAYS,
        cohort_days: int = COHORT_DAYS,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.first, self.last = as_date(first), as_date(last)
        self.days, self.cohort_days, self.keep = days, cohort_days, keep
        self.rows = bounded(rows, None, self.last)
        self.post_days, self.labels = post_days, labels
        start = self.first - dt.timedelta(days=days), self.last - dt.timedelta(days=1)
        self.window_rows = bounded(self.rows, *start)

    def _copied(self, df: DataFrame, lo: Column, hi: Column) -> DataFrame:
        return _for_run_dates(df, lo, hi, self.first, self.last)

    def _in_windows(self, per_day: DataFrame) -> DataFrame:
        """Per-day rows, copied to the run dates whose window holds the day."""
        return self.keep(self._copied(per_day, F.col("date") + F.lit(1), F.col("date") + F.lit(self.days)))

    @cached_property
    def run_dates(self) -> DataFrame:
        dates = F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))
        return self.rows.sparkSession.range(1).select(dates.alias("as_of"))

    @cached_property
    def daily_active_users(self) -> DataFrame:
        users = F.count_distinct("user_id").alias("users")
        return self._in_windows(self.window_rows.groupBy("date", "app").agg(users))

    @cached_property
    def daily_actions(self) -> DataFrame:
        return self._in_windows(activity.daily_actions_from_activity(self.window_rows, None))

    @cached_property
    def actions_per_user(self) -> DataFrame:
        return self._in_windows(activity.actions_per_user_from_activity(self.window_rows, None))

    @cached_property
    def users(self) -> DataFrame:
        """One row per user: first day, days with each source, and the days that cohorts need."""
        recent_from = self.first - dt.timedelta(days=self.cohort_days)
        recent = F.when(F.col("date") >= F.lit(recent_from), F.struct("app", "date", "source"))
        seen = F.struct(F.col("source").alias("source"), F.col("date").alias("date"))
        return materialize(
            active_days(self.rows)
            .groupBy("user_id")
            .agg(
                F.min("date").alias("reg_date"),
                F.collect_set(seen).alias("seen"),
                F.collect_set(recent).alias("recent"),
            )
        )

    @cached_property
    def new_users(self) -> DataFrame:
        """A user counts under a source from the first day that carried it."""

        def first_seen(source):
            same = F.filter("seen", lambda x: x["source"].eqNullSafe(source))
            return F.struct(source.alias("source"), F.array_min(F.transform(same, lambda x: x["date"])).alias("since"))

        sources = F.array_distinct(F.transform("seen", lambda x: x["source"]))
        counts = (
            self.users.select("reg_date", F.inline(F.transform(sources, first_seen)))
            .groupBy("reg_date", "source", "since")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        start = F.greatest(F.col("reg_date") + F.lit(1), F.col("since"))
        copied = self._copied(counts, start, F.col("reg_date") + F.lit(self.days))
        return self.keep(copied.groupBy("as_of", "reg_date", "source").agg(F.sum("n").alias("new_users")))

    @cached_property
    def cohort_retention(self) -> DataFrame:
        counts = (
            self.users.where(F.col("reg_date") >= F.lit(self.first - dt.timedelta(days=self.cohort_days)))
            .select("reg_date", F.explode("recent").alias("d"))
            .groupBy("reg_date", F.col("d.source").alias("source"), F.col("d.date").alias("date"))
            .agg(F.count(F.lit(1)).alias("active_users"))
        )
        cohorts = self._copied(counts, F.col("date"), F.col("reg_date") + F.lit(self.cohort_days))
        peak = F.max("active_users").over(Window.partitionBy("as_of", "reg_date", "source"))
        return self.keep(
            cohorts.withColumn("max_users", peak).select(
                "as_of",
                "reg_date",
                "source",
                "date",
                F.datediff("date", "reg_date").alias("day"),
                "active_users",
                "max_users",
                (basis_points(F.col("active_users"), F.col("max_users")) / F.lit(10000.0)).alias("cohort_retention"),
            )
        )

    @cached_property
    def retention_curve(self) -> DataFrame:
        return retention_curve(self.cohort_retention, ["as_of"])

    @cached_property
    def retention_checkpoints(self) -> DataFrame:
        wanted = self.run_dates.select("as_of", F.explode(F.lit(list(CHECKPOINT_DAYS))).alias("day"))
        bp = F.rint(F.col("retention") * F.lit(10000.0)).cast("long")
        means = self.retention_curve.where(F.col("day").isin(*CHECKPOINT_DAYS)).groupBy("as_of", "day")
        means = means.agg((F.sum(bp) / F.count(bp)).alias("mean_bp"))
        percent = F.rint(F.col("mean_bp") / F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)
        return wanted.join(means, ["as_of", "day"], "left").select(
            "as_of", F.col("day").cast("int").alias("day"), percent.alias("retention_pct")
        )

    @cached_property
    def weekly_lifecycle_pivot(self) -> DataFrame:
        """A week's status holds from the day it shows: the first active day, or the week's
        start for users who are gone, until they come back."""
        week = week_start(F.col("date")).alias("week")
        weeks = active_days(self.rows).groupBy("app", "user_id", week).agg(F.min("date").alias("since"))
        order = Window.partitionBy("app", "user_id").orderBy("week")
        following = F.date_add("week", 7)
        back = F.when(F.lead("week").over(order) == following, F.date_sub(F.lead("since").over(order), 1))
        known = F.when(F.lag("week").over(order) == F.date_sub("week", 7), "retained").otherwise("new")
        never = F.lit(None).cast("date")
        entries = F.array(
            F.struct(F.col("week").alias("current_week"), known.alias("status"), F.col("since").alias("lo"), never.alias("hi")),
            F.struct(following.alias("current_week"), F.lit("gone").alias("status"), following.alias("lo"), back.alias("hi")),
        )
        counts = weeks.select("app", entries.alias("e")).select("app", F.inline("e"))
        counts = counts.groupBy("app", "current_week", "status", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
        copied = self._copied(counts, F.col("lo"), F.coalesce("hi", F.lit(self.last)))
        users = F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n"))
        return self.keep(lifecycle.pivot_lifecycles(copied.withColumn("users", users), ["as_of"]))

    @cached_property
    def post_freshness_pivot(self) -> DataFrame:
        start, stop = self.first - dt.timedelta(days=self.days), self.last - dt.timedelta(days=1)
        posts = activity.post_freshness_from_days(bounded(self.post_days, None, stop), start, stop)
        return activity.post_freshness_pivot(self._in_windows(posts), ["as_of"])

    @cached_property
    def _comparisons(self) -> dict[str, DataFrame]:
        by = ["as_of"]
        return {
            "dau": comparisons.dau_week_over_week(self.daily_active_users, by),
            "new_users": comparisons.new_users_week_over_week(self.new_users, self.daily_active_users, by),
            "actions": comparisons.actions_week_over_week(self.daily_actions, self.actions_per_user, by),
        }

    @cached_property
    def report_kpis(self) -> DataFrame:
        found = self._comparisons
        return comparisons.report_kpis(
            found["dau"], found["new_users"], self.retention_checkpoints, found["actions"], None
        )

    @cached_property
    def audience_digest(self) -> DataFrame:
        found = self._comparisons
        return digests.audience_digest(
            found["dau"], found["new_users"], self.retention_checkpoints, self.run_dates
        )

    @cached_property
    def activity_digest(self) -> DataFrame:
        return digests.activity_digest(self._comparisons["actions"], self.run_dates)

    @cached_property
    def audience_chart_series(self) -> DataFrame:
        return charts.audience_chart_series(
            self.daily_active_users, self.new_users, self.weekly_lifecycle_pivot, self.labels, ["as_of"]
        )

    @cached_property
    def activity_chart_series(self) -> DataFrame:
        return charts.activity_chart_series(
            self.daily_actions, self.actions_per_user, self.post_freshness_pivot, self.labels, ["as_of"]
        )

    def table(self, name: str) -> DataFrame:
        """One of :data:`REPORT_TABLES`."""
        if name not in REPORT_TABLES:
            raise ValueError(f"{name} is not a report table")
        return getattr(self, name)

    def publish(self, dates_of: Mapping[str, Sequence[dt.date]], root: str) -> None:
        """Publish the named tables for the given run dates each, and nothing else."""
        for name, dates in dates_of.items():
            publish_dates(self.table(name).where(F.col("as_of").isin(*dates)), root, name, dates)


def report_history(
    feed: DataFrame, messages: DataFrame, labels: DataFrame, first: dt.date, last: dt.date
) -> ReportHistory:
    """The report tables of a range of run dates, from one roll-up of the events."""
    last = as_date(last)
    return ReportHistory(
        store(user_daily_activity(feed, messages, last), "date"),
        first,
        last,
        activity.post_days(feed, last - dt.timedelta(days=1)).distinct(),
        materialize(current_report_labels(labels)),
        keep=materialize,
    )


def publish_history(
    feed: DataFrame, messages: DataFrame, labels: DataFrame, first: dt.date, last: dt.date, root: str
) -> DataFrame:
    """Publish every report table for all run dates in a range, and return all their rows.

    A rerun replaces the dates of its range.  The rows come as one table: ``table`` names the
    report table, and columns that it lacks are null.
    """
    history = report_history(feed, messages, labels, first, last)
    dates = run_dates(first, last)
    history.publish(dict.fromkeys(REPORT_TABLES, dates), root)
    tables = []
    for name in REPORT_TABLES:
        stored = read_report(feed.sparkSession, root, name, schema=history.table(name).schema)
        tables.append(as_report_rows(stored.where(F.col("as_of").between(dates[0], dates[-1])), name))
    return reduce(DataFrame.unionByName, tables)


def as_report_rows(table: DataFrame, name: str) -> DataFrame:
    """A report table's rows in the columns of all report tables."""
    columns = []
    for column, kind in (field.split() for field in REPORT_ROW.split(", ")):
        value = F.lit(name) if column == "table" else F.col(column) if column in table.columns else F.lit(None)
        columns.append(value.cast(kind).alias(column))
    return table.select(*columns)


def unpublished_tables(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """Report tables that no run has finished writing: ``(as_of, table, outcome)``.

    All dates from the first to the last run date count, also those without a run.
    ``outcome`` is ``partial`` if the date has some of its tables, else ``none``.
    """
    dates = runs.agg(F.explode(F.sequence(F.min("as_of"), F.max("as_of"))).alias("as_of"))
    wanted = dates.select("as_of", F.explode(F.lit(list(REPORT_TABLES))).alias("table"))
    done = (
        writes.where(F.col("finished_at").isNotNull() & F.col("report_table").isin(*REPORT_TABLES))
        .join(runs.select("run_id", "as_of"), "run_id")
        .select("as_of", F.col("report_table").alias("table"), F.lit(True).alias("done"))
        .distinct()
    )
    some = F.max("done").over(Window.partitionBy("as_of"))
    marked = wanted.join(done, ["as_of", "table"], "left").withColumn("some", some)
    outcome = F.when(F.col("some"), "partial").otherwise("none")
    return marked.where(F.col("done").isNull()).select("as_of", "table", outcome.alias("outcome"))


def resume_reports(
    runs: DataFrame, writes: DataFrame, feed: DataFrame, messages: DataFrame, labels: DataFrame, root: str
) -> DataFrame:
    """Publish the report tables that each run date still lacks; return :func:`unpublished_tables`.

    Tables already published are neither worked out for those dates nor touched.
    """
    pending = materialize(unpublished_tables(runs, writes))
    # At most the tables of a report for each day of the schedule.
    dates_of = defaultdict(list)
    for row in pending.collect():
        dates_of[row.table].append(row.as_of)
    if dates_of:
        needed = [day for dates in dates_of.values() for day in dates]
        history = report_history(feed, messages, labels, min(needed), max(needed))
        history.publish(dates_of, root)
    return pending


def kpi_history_from_activity(activity_rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The KPI table of every run date from ``first`` to ``last``, from activity rows."""
    return ReportHistory(activity_rows, first, last).report_kpis


def kpi_history(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The KPI table of every run date from ``first`` to ``last``, in one plan."""
    return kpi_history_from_activity(user_events(feed, messages, last=as_date(last)), first, last)


#: Run dates between the first and the last run, with the report tables that nobody finished.
UNPUBLISHED_TABLES_SQL = f"""
WITH wanted AS (
    SELECT CAST(d AS DATE) AS as_of, t AS "table"
    FROM (SELECT unnest(generate_series(CAST(min(as_of) AS TIMESTAMP), CAST(max(as_of) AS TIMESTAMP),
                                        INTERVAL 1 DAY)) AS d FROM report_runs) AS days,
         (SELECT unnest([{", ".join(f"'{name}'" for name in REPORT_TABLES)}]) AS t) AS names
),
done AS (
    SELECT DISTINCT r.as_of, w.report_table AS "table"
    FROM report_writes AS w JOIN report_runs AS r ON r.run_id = w.run_id
    WHERE w.finished_at IS NOT NULL
)
SELECT w.as_of, w."table",
       CASE WHEN EXISTS (SELECT 1 FROM done AS d JOIN wanted AS x ON x.as_of = d.as_of AND x."table" = d."table"
                         WHERE d.as_of = w.as_of) THEN 'partial' ELSE 'none' END AS outcome
FROM wanted AS w
WHERE NOT EXISTS (SELECT 1 FROM done AS d WHERE d.as_of = w.as_of AND d."table" = w."table")
"""
