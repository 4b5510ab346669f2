"""The daily report: every metric of a run date, published under that date.

The plan reads each event table once.  It rolls the events up into daily
activity facts per app, user, source and action, and the feed into distinct
post days; both are checkpointed to the shared folder.  A per-user profile
(first day, sources, recent days, active weeks) is built from the facts in
one aggregation keyed by user and checkpointed too.  Every report table is
then a small aggregation of those three.  Each published table is read back
from where it was written, so the tables built on it (comparisons, KPIs,
digests, charts) read a few stored rows: nothing is recomputed from the raw
events, and an executor loss costs at most one stage.

Events dated after the run date never enter the facts, so a run date gives
the same tables whenever it runs.  Ranges of run dates are worked out together
(:mod:`pulse.plans.history`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulse.functions.dates import COHORT_DAYS, WINDOW_DAYS, as_date, report_window
from pulse.functions.sqltext import render_latest, with_ctes
from pulse.functions.storage import materialize, store
from pulse.operators import activity, audience, comparisons, incremental, lifecycle, retention
from pulse.operators.comparisons import REPORT_CTES
from pulse.operators.events import (
    bounded,
    profiles_from_store,
    user_daily_activity,
    user_profiles,
)
from pulse.operators.labels import current_report_labels
from pulse.plans import charts, digests
from pulse.plans.history import REPORT_TABLES, report_history, run_dates
from pulse.plans.publish import publish_table, read_report

#: Tables the audience half publishes.
AUDIENCE_TABLES = (
    "daily_active_users",
    "new_users",
    "cohort_retention",
    "retention_curve",
    "weekly_lifecycle_pivot",
    "dau_week_over_week",
    "new_users_week_over_week",
    "retention_checkpoints",
    "audience_chart_series",
)
#: Tables the activity half publishes.
ACTIVITY_TABLES = (
    "daily_actions",
    "actions_per_user",
    "post_freshness",
    "post_freshness_pivot",
    "actions_week_over_week",
    "activity_chart_series",
)
#: Tables the full daily report publishes.
DAILY_TABLES = (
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
)


class ReportInputs:
    """The rolled-up inputs of one or more run dates, valid up to ``last_as_of``.

    ``facts`` are daily activity facts, ``post_days`` distinct feed post
    days and ``labels`` the current chart labels.  Each is computed the
    first time a report table needs it and written to a table in date order,
    of which every report table reads its own columns and days.
    """

    def __init__(
        self,
        facts,
        post_days,
        labels,
        last_as_of: dt.date,
        profile_store: DataFrame | None = None,
    ):
        self._sources = {"facts": facts, "post_days": post_days, "labels": labels}
        self._ready: dict[str, DataFrame] = {}
        self.last_as_of = as_date(last_as_of)
        self.profile_store = profile_store

    def profiles(self, as_of: dt.date, cohort_days: int) -> DataFrame:
        """Per-user profiles of ``as_of``, checkpointed.

        From the profile store when there is one and ``as_of`` is the last run
        date, up to which its events reach; else aggregated from the facts.
        """
        if self.profile_store is not None and as_date(as_of) == self.last_as_of:
            rows = profiles_from_store(self.profile_store, self.facts, as_of, cohort_days)
        else:
            rows = user_profiles(bounded(self.facts, None, as_of), as_of, cohort_days)
        return materialize(rows)

    def _get(self, name: str) -> DataFrame:
        if name not in self._ready:
            source = self._sources[name]
            df = source() if callable(source) else source
            self._ready[name] = store(df, *[c for c in ("date",) if c in df.columns])
        return self._ready[name]

    @property
    def facts(self) -> DataFrame:
        return self._get("facts")

    @property
    def post_days(self) -> DataFrame:
        return self._get("post_days")

    @property
    def has_labels(self) -> bool:
        return self._sources["labels"] is not None

    @property
    def labels(self) -> DataFrame:
        return self._get("labels")


def prepare(
    feed: DataFrame,
    messages: DataFrame,
    labels: DataFrame | None,
    last_as_of: dt.date,
    since: dt.date | None = None,
) -> ReportInputs:
    """Roll the events up once for every run date up to ``last_as_of``.

    Without ``labels`` the chart series can't be made; every other table can.  With
    ``since``, users' events before that day are left out, which the activity tables allow.
    """
    last_as_of = as_date(last_as_of)
    return ReportInputs(
        lambda: user_daily_activity(feed, messages, last_as_of, since),
        lambda: activity.post_days(feed, last_as_of - dt.timedelta(days=1)).distinct(),
        None if labels is None else lambda: current_report_labels(labels),
        last_as_of,
    )


def prepare_from_stores(
    spark: SparkSession,
    facts_root: str,
    post_days_root: str,
    labels: DataFrame,
    last_as_of: dt.date,
    profiles_root: str | None = None,
) -> ReportInputs:
    """Report inputs read from stores that merge each day's new events.

    At volume this replaces the daily re-scan of all history in
    :func:`prepare`: the stores of :mod:`pulse.operators.incremental` are
    kept current by merging only new batches, and the report reads the
    day partitions up to the run date, pruned at the scan.  With
    ``profiles_root`` the per-user profiles come from the merged profile
    store too, so a run reads only the users and the last weeks of facts.
    Profiles can't be turned back: if the store already holds events after
    the run date, they are built from the daily facts up to that date.
    """
    last_as_of = as_date(last_as_of)
    profile_store = None
    if profiles_root is not None:
        profiles = incremental.user_profile_store(spark, profiles_root).read()
        reach = profiles.agg(F.max("last_date")).first()[0]
        if reach is None or reach <= last_as_of:
            profile_store = profiles.drop("last_date")
    return ReportInputs(
        lambda: bounded(incremental.activity_facts_store(spark, facts_root).read(), None, last_as_of),
        lambda: bounded(
            incremental.post_days_store(spark, post_days_root).read(), None, last_as_of - dt.timedelta(days=1)
        ),
        lambda: current_report_labels(labels),
        last_as_of,
        profile_store=profile_store,
    )


class Publisher:
    """Publishes report tables of one run date and hands back the stored copies.

    Reading a table back from where it was published cuts its lineage, so
    the tables derived from it (comparisons, digests, charts) read a few
    stored rows instead of recomputing it.  With ``root=None`` nothing is
    published and every table stays a lazy plan over the checkpointed
    inputs.
    """

    def __init__(self, root: str | None, as_of: dt.date, names: tuple[str, ...]):
        self.root = root
        self.as_of = as_date(as_of)
        self.names = set(names)

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        if self.root is None or name not in self.names:
            return df
        publish_table(df, self.root, name, self.as_of)
        stored = read_report(df.sparkSession, self.root, name, self.as_of, df.schema)
        return stored.select(*df.columns)


def audience_tables(
    inputs: ReportInputs,
    as_of: dt.date,
    keep: Publisher,
    days: int = WINDOW_DAYS,
    cohort_days: int = COHORT_DAYS,
) -> dict[str, DataFrame]:
    """The audience metrics of ``as_of``; ``keep`` publishes or checkpoints each."""
    as_of = as_date(as_of)
    facts = bounded(inputs.facts, None, as_of)
    profiles = inputs.profiles(as_of, cohort_days)
    dau = keep("daily_active_users", audience.daily_active_users_from_activity(facts, as_of, days))
    new = keep("new_users", audience.new_users_from_profiles(profiles, as_of, days))
    cohorts = keep(
        "cohort_retention", retention.cohort_retention_from_profiles(profiles, as_of, cohort_days)
    )
    curve = keep("retention_curve", retention.retention_curve(cohorts))
    lifecycles = lifecycle.weekly_lifecycle_by_app(
        profiles, as_of, {"feed": "feed_weeks", "message": "message_weeks"}
    )
    pivot = keep("weekly_lifecycle_pivot", lifecycle.pivot_lifecycles(lifecycles))
    tables = {
        "daily_active_users": dau,
        "new_users": new,
        "cohort_retention": cohorts,
        "retention_curve": curve,
        "weekly_lifecycle_pivot": pivot,
        "dau_week_over_week": comparisons.dau_week_over_week(dau),
        "new_users_week_over_week": comparisons.new_users_week_over_week(new, dau),
        "retention_checkpoints": retention.retention_checkpoints(curve),
    }
    for name in ("dau_week_over_week", "new_users_week_over_week", "retention_checkpoints"):
        tables[name] = keep(name, tables[name])
    if inputs.has_labels:
        series = charts.audience_chart_series(dau, new, pivot, inputs.labels)
        tables["audience_chart_series"] = keep("audience_chart_series", series)
    return tables


def activity_tables(
    inputs: ReportInputs, as_of: dt.date, keep: Publisher, days: int = WINDOW_DAYS
) -> dict[str, DataFrame]:
    """The activity metrics of ``as_of``; ``keep`` publishes or checkpoints each."""
    as_of = as_date(as_of)
    first, last = report_window(as_of, days)
    facts = bounded(inputs.facts, first, last)
    actions = keep("daily_actions", activity.daily_actions_from_activity(facts, as_of, days))
    per_user = keep("actions_per_user", activity.actions_per_user_from_activity(facts, as_of, days))
    posts = bounded(inputs.post_days, None, last)
    freshness = keep("post_freshness", activity.post_freshness_from_days(posts, first, last))
    pivot = keep("post_freshness_pivot", activity.post_freshness_pivot(freshness))
    tables = {
        "daily_actions": actions,
        "actions_per_user": per_user,
        "post_freshness": freshness,
        "post_freshness_pivot": pivot,
        "actions_week_over_week": keep(
            "actions_week_over_week", comparisons.actions_week_over_week(actions, per_user)
        ),
    }
    if inputs.has_labels:
        series = charts.activity_chart_series(actions, per_user, pivot, inputs.labels)
        tables["activity_chart_series"] = keep("activity_chart_series", series)
    return tables


def _tagged(digest: str, lines: DataFrame) -> DataFrame:
    return lines.select(F.lit(digest).alias("digest"), "line_no", "text")


def audience_report(inputs: ReportInputs, as_of: dt.date, root: str) -> DataFrame:
    """Publish the audience tables of ``as_of`` under ``root``; return its digest."""
    keep = Publisher(root, as_of, AUDIENCE_TABLES + ("audience_digest",))
    tables = audience_tables(inputs, as_of, keep)
    return keep(
        "audience_digest",
        digests.audience_digest(
            tables["dau_week_over_week"],
            tables["new_users_week_over_week"],
            tables["retention_checkpoints"],
        ),
    )


def activity_report(inputs: ReportInputs, as_of: dt.date, root: str) -> DataFrame:
    """Publish the activity tables of ``as_of`` under ``root``; return its digest."""
    keep = Publisher(root, as_of, ACTIVITY_TABLES + ("activity_digest",))
    tables = activity_tables(inputs, as_of, keep)
    return keep("activity_digest", digests.activity_digest(tables["actions_week_over_week"]))


def daily_report(inputs: ReportInputs, as_of: dt.date, root: str) -> DataFrame:
    """Publish every report table of ``as_of`` under ``root``; return both digests.

    Returns ``(digest, line_no, text)`` with the ``audience`` and
    ``activity`` digests, which are published too, as ``digests``.
    """
    as_of = as_date(as_of)
    if as_of > inputs.last_as_of:
        raise ValueError(f"inputs are rolled up to {inputs.last_as_of}, not {as_of}")
    keep = Publisher(root, as_of, DAILY_TABLES + ("digests",))
    aud = audience_tables(inputs, as_of, keep)
    act = activity_tables(inputs, as_of, keep)
    keep(
        "report_kpis",
        comparisons.report_kpis(
            aud["dau_week_over_week"],
            aud["new_users_week_over_week"],
            aud["retention_checkpoints"],
            act["actions_week_over_week"],
            as_of,
        ),
    )
    lines = _tagged(
        "audience",
        digests.audience_digest(
            aud["dau_week_over_week"], aud["new_users_week_over_week"], aud["retention_checkpoints"]
        ),
    ).unionByName(_tagged("activity", digests.activity_digest(act["actions_week_over_week"])))
    return keep("digests", lines)


def report_backfill(
    feed: DataFrame,
    messages: DataFrame,
    labels: DataFrame,
    from_date: dt.date,
    to_date: dt.date,
    root: str,
) -> DataFrame:
    """Publish every report table of all run dates in a range; return their KPI rows.

    The tables of all dates are worked out together, each from the events on or before it.
    """
    dates = run_dates(from_date, to_date)
    history = report_history(feed, messages, labels, dates[0], dates[-1])
    history.publish(dict.fromkeys(REPORT_TABLES, dates), root)
    kpis = read_report(feed.sparkSession, root, "report_kpis")
    return kpis.where(F.col("as_of").between(F.lit(dates[0]), F.lit(dates[-1]))).select(
        "as_of", "metric", "dimension", "current", "previous", "change_pct"
    )


def unfinished_runs(runs: DataFrame) -> DataFrame:
    """Run dates, from the first to the last in ``runs``, whose last attempt did not succeed.

    A date's outcome is the state of its highest attempt, ties broken by the
    highest ``run_id``; a date without attempts is ``missing``.  Returns
    ``(as_of, reason)`` for every date whose outcome is not ``success``.
    """
    outcomes = runs.where(F.col("as_of").isNotNull()).groupBy("as_of").agg(
        F.max_by("state", F.struct("attempt", "run_id")).alias("outcome")
    )
    calendar = runs.agg(
        F.explode(F.sequence(F.min("as_of"), F.max("as_of"))).alias("as_of")
    )
    # The calendar holds one row per day of the schedule's span.
    return (
        calendar.join(F.broadcast(outcomes), "as_of", "left")
        .select("as_of", F.coalesce(F.col("outcome"), F.lit("missing")).alias("reason"))
        .where(~F.col("reason").eqNullSafe(F.lit("success")))
    )


def report_catch_up(
    runs: DataFrame,
    feed: DataFrame,
    messages: DataFrame,
    labels: DataFrame,
    root: str,
) -> DataFrame:
    """Publish every report table of the run dates that never succeeded.

    The dates come from :func:`unfinished_runs`; their list, which the schedule's calendar
    bounds, is brought to the driver.
    """
    pending = materialize(unfinished_runs(runs))
    dates = sorted(row.as_of for row in pending.select("as_of").collect())
    if dates:
        history = report_history(feed, messages, labels, dates[0], dates[-1])
        history.publish(dict.fromkeys(REPORT_TABLES, dates), root)
    return pending


# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.

#: Both digests of the run date, tagged.
DAILY_REPORT_SQL = with_ctes(
    *REPORT_CTES,
    digests.AUDIENCE_FIGURES_CTE,
    digests.AUDIENCE_DIGEST_CTE,
    digests.ACTIVITY_FIGURES_CTE,
    digests.ACTIVITY_DIGEST_CTE,
    select="""
SELECT 'audience' AS digest, line_no, text FROM audience_digest
UNION ALL
SELECT 'activity' AS digest, line_no, text FROM activity_digest
""",
)
#: What the audience half returns: its digest.
AUDIENCE_REPORT_SQL = digests.AUDIENCE_DIGEST_SQL
#: What the activity half returns: its digest.
ACTIVITY_REPORT_SQL = digests.ACTIVITY_DIGEST_SQL


def backfill_sql(days_back: range) -> str:
    """KPI rows of the default run date and the given earlier ones, as one statement."""
    parts = [
        f"SELECT * FROM ({render_latest(comparisons.REPORT_KPIS_SQL, back)}) AS k{back}"
        for back in days_back
    ]
    return "\nUNION ALL\n".join(parts)


def backfill_sql_latest_week() -> str:
    """KPI rows of the week of run dates ending on the default run date."""
    return backfill_sql(range(0, 7))


#: Run dates between the first and the last scheduled one whose last attempt did not succeed.
REPORT_CATCH_UP_SQL = """
WITH bounds AS (
    SELECT min(as_of) AS lo, max(as_of) AS hi FROM report_runs
),
calendar AS (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS as_of
    FROM bounds
),
outcomes AS (
    SELECT as_of, state FROM (
        SELECT as_of, state,
               row_number() OVER (PARTITION BY as_of ORDER BY attempt DESC, run_id DESC) AS rn
        FROM report_runs WHERE as_of IS NOT NULL
    ) AS t WHERE rn = 1
)
SELECT c.as_of, coalesce(o.state, 'missing') AS reason
FROM calendar AS c LEFT JOIN outcomes AS o ON o.as_of = c.as_of
WHERE coalesce(o.state, 'missing') IS DISTINCT FROM 'success'
"""
