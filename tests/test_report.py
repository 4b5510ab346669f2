"""The daily report: publishing, reruns, stores and catch-up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pulse.operators import incremental
from pulse.operators.events import activity_events_union
from pulse.plans import jobs, report
from pulse.plans.publish import read_report
from pulse.sources import tables
from tests.compare import rows_of
from tests.conftest import scale_dir

AS_OF = dt.date(2024, 5, 8)


def inputs(spark, location):
    feed, messages = jobs.event_tables(spark, location)
    return feed, messages, jobs.label_table(spark, location)


def test_rerun_replaces_only_its_date(spark, scratch):
    location = scale_dir("sf0.001")
    prepared = report.prepare(*inputs(spark, location), AS_OF)
    first = rows_of(report.daily_report(prepared, AS_OF, scratch))
    report.daily_report(prepared, AS_OF - dt.timedelta(days=1), scratch)
    again = rows_of(report.daily_report(prepared, AS_OF, scratch))
    assert first == again and len(first) == 34
    kpis = read_report(spark, scratch, "report_kpis")
    assert sorted({r.as_of for r in kpis.collect()}) == [AS_OF - dt.timedelta(days=1), AS_OF]
    assert kpis.where(F.col("as_of") == F.lit(AS_OF)).count() == 12
    for name in report.DAILY_TABLES:
        assert os.path.isdir(os.path.join(scratch, name, f"as_of={AS_OF.isoformat()}"))


def test_events_after_the_run_date_change_nothing(spark, scratch):
    feed, messages, labels = inputs(spark, scale_dir("sf0.001"))
    cut = F.to_date("time") <= F.lit(AS_OF)
    full = report.prepare(feed, messages, labels, AS_OF)
    trimmed = report.prepare(feed.where(cut), messages.where(cut), labels, AS_OF)
    a = rows_of(report.daily_report(full, AS_OF, os.path.join(scratch, "a")))
    b = rows_of(report.daily_report(trimmed, AS_OF, os.path.join(scratch, "b")))
    assert a == b
    assert rows_of(read_report(spark, os.path.join(scratch, "a"), "cohort_retention", AS_OF)) == rows_of(
        read_report(spark, os.path.join(scratch, "b"), "cohort_retention", AS_OF)
    )


def test_report_from_merged_stores_equals_a_full_scan(spark, scratch):
    feed, messages, labels = inputs(spark, scale_dir("sf0.001"))
    events = activity_events_union(feed, messages)
    facts_root, posts_root = os.path.join(scratch, "facts"), os.path.join(scratch, "posts")
    # Batches by arrival day of the row's own time, one late batch of early rows last.
    edges = [dt.date(2024, 3, 1), dt.date(2024, 4, 15), dt.date(2024, 6, 1)]
    previous = dt.date(2024, 1, 1)
    for i, edge in enumerate(edges):
        batch = events.where((F.col("date") >= F.lit(previous)) & (F.col("date") < F.lit(edge)))
        incremental.merge_activity_facts(spark, facts_root, batch, i)
        incremental.merge_post_days(spark, posts_root, batch, i)
        previous = edge
    incremental.merge_activity_facts(spark, facts_root, events.where(F.col("date") < F.lit(edges[0])), 0)
    from_stores = report.prepare_from_stores(spark, facts_root, posts_root, labels, AS_OF)
    from_scan = report.prepare(feed, messages, labels, AS_OF)
    a = rows_of(report.daily_report(from_stores, AS_OF, os.path.join(scratch, "a")))
    b = rows_of(report.daily_report(from_scan, AS_OF, os.path.join(scratch, "b")))
    assert a == b
    for name in ("report_kpis", "activity_chart_series", "weekly_lifecycle_pivot"):
        assert rows_of(read_report(spark, os.path.join(scratch, "a"), name, AS_OF)) == rows_of(
            read_report(spark, os.path.join(scratch, "b"), name, AS_OF)
        )


def test_profile_store_gives_the_same_report(spark, scratch):
    feed, messages, labels = inputs(spark, scale_dir("sf0.001"))
    events = activity_events_union(feed, messages).where(F.col("date") <= F.lit(AS_OF))
    roots = {name: os.path.join(scratch, name) for name in ("facts", "posts", "profiles")}
    halves = [F.col("date") < F.lit(dt.date(2024, 4, 1)), F.col("date") >= F.lit(dt.date(2024, 4, 1))]
    for i, half in enumerate(reversed(halves)):
        batch = events.where(half)
        incremental.merge_activity_facts(spark, roots["facts"], batch, i)
        incremental.merge_post_days(spark, roots["posts"], batch, i)
        incremental.merge_user_profiles(spark, roots["profiles"], batch, i)
    stored = report.prepare_from_stores(
        spark, roots["facts"], roots["posts"], labels, AS_OF, profiles_root=roots["profiles"]
    )
    scanned = report.prepare(feed, messages, labels, AS_OF)
    def sets(df):
        arrays = ("sources", "recent", "feed_weeks", "message_weeks")
        return rows_of(df.select("user_id", "reg_date", *[F.array_sort(c).alias(c) for c in arrays]))

    assert sets(stored.profiles(AS_OF, 20)) == sets(scanned.profiles(AS_OF, 20))
    a = rows_of(report.daily_report(stored, AS_OF, os.path.join(scratch, "a")))
    b = rows_of(report.daily_report(scanned, AS_OF, os.path.join(scratch, "b")))
    assert a == b
    for name in ("new_users", "cohort_retention", "weekly_lifecycle_pivot", "report_kpis"):
        assert rows_of(read_report(spark, os.path.join(scratch, "a"), name, AS_OF)) == rows_of(
            read_report(spark, os.path.join(scratch, "b"), name, AS_OF)
        )
    earlier = AS_OF - dt.timedelta(days=7)
    rerun = report.prepare_from_stores(
        spark, roots["facts"], roots["posts"], labels, earlier, profiles_root=roots["profiles"]
    )
    want = rows_of(report.daily_report(scanned, earlier, os.path.join(scratch, "b")))
    assert rows_of(report.daily_report(rerun, earlier, os.path.join(scratch, "a"))) == want


def test_catch_up_publishes_unfinished_dates(spark, scratch):
    location = scale_dir("sf0.001")
    runs = tables.report_runs(spark, tables.table_location(location, "report_runs"))
    pending = report.unfinished_runs(runs).collect()
    reasons = {r.as_of: r.reason for r in pending}
    assert reasons and "success" not in reasons.values()
    states = {
        (r.as_of, r.attempt, r.run_id): r.state for r in runs.collect()
    }
    for day, reason in reasons.items():
        attempts = sorted((a, i, s) for (d, a, i), s in states.items() if d == day)
        assert reason == (attempts[-1][2] if attempts else "missing")
    feed, messages, labels = inputs(spark, location)
    report.report_catch_up(runs, feed, messages, labels, scratch)
    published = {r.as_of for r in read_report(spark, scratch, "report_kpis").select("as_of").distinct().collect()}
    assert published == set(reasons)


def test_kpi_history_equals_each_date_on_its_own(spark):
    from pulse.functions.sqltext import render
    from pulse.operators.comparisons import REPORT_KPIS_SQL
    from pulse.plans import history
    from tests.compare import assert_same, duck

    location = scale_dir("sf0.001")
    feed, messages, _ = inputs(spark, location)
    first, last = dt.date(2024, 4, 27), dt.date(2024, 5, 9)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    sql = "\nUNION ALL\n".join(f"SELECT * FROM ({render(REPORT_KPIS_SQL, d)}) AS k{i}" for i, d in enumerate(days))
    assert_same(history.kpi_history(feed, messages, first, last), duck(location), sql)
