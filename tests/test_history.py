"""Report tables of many run dates at once equal those of each date run on its own."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulse.plans import history, jobs
from pulse.plans.publish import publish_table, read_report
from tests.compare import assert_same, duck, rows_of
from tests.conftest import scale_dir

FIRST, LAST = dt.date(2024, 5, 5), dt.date(2024, 5, 7)


def single_tables(spark, folder, as_of):
    """The report tables of one run date, from its own run."""
    tables, _ = jobs._report_tables(spark, folder, as_of, charts=True)
    tables["report_kpis"] = jobs.report_kpis(spark, folder, as_of)
    tables["audience_digest"] = jobs.audience_digest(spark, folder, as_of)
    tables["activity_digest"] = jobs.activity_digest(spark, folder, as_of)
    return {name: tables[name] for name in history.REPORT_TABLES}


def test_published_history_equals_each_date_on_its_own(spark, scratch):
    folder = scale_dir("sf0.001")
    old = spark.createDataFrame([(1, "kept")], "line_no int, text string")
    stale = spark.createDataFrame([(1, "replaced")], "line_no int, text string")
    publish_table(old, scratch, "audience_digest", FIRST - dt.timedelta(days=1))
    publish_table(stale, scratch, "audience_digest", FIRST)
    rows = jobs.report_backfill_together(spark, folder, FIRST, LAST, scratch)
    assert [f"{f.name} {f.dataType.simpleString()}".replace("bigint", "long") for f in rows.schema] == (
        history.REPORT_ROW.split(", ")
    )
    rows = rows.cache()
    for as_of in (FIRST, LAST):
        for name, table in single_tables(spark, folder, as_of).items():
            columns = [c for c in table.columns if c != "as_of"]
            want = rows_of(table.select(*columns))
            assert want, name
            stored = read_report(spark, scratch, name, as_of).select(*columns)
            assert rows_of(stored) == want, name
            if name == "post_freshness_pivot":
                table = table.withColumn("date", F.to_date("date"))
            found = rows.where((F.col("as_of") == F.lit(as_of)) & (F.col("table") == name))
            assert rows_of(found.select(*columns)) == rows_of(table.select(*columns)), name
    assert read_report(spark, scratch, "audience_digest", FIRST - dt.timedelta(days=1)).first().text == "kept"


def test_days_before_any_event_have_empty_reports(spark, scratch):
    day = dt.date(2024, 1, 1)
    rows = jobs.report_backfill_together(spark, scale_dir("sf0.001"), day, day, scratch)
    counts = {r.table: r["count"] for r in rows.groupBy("table").count().collect()}
    assert counts == {"report_kpis": 3, "audience_digest": 21, "activity_digest": 13}
    assert read_report(spark, scratch, "new_users", day).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unpublished_tables_equal_their_sql(spark, folder):
    location = scale_dir(folder)
    from pulse.sources import tables

    runs = tables.report_runs(spark, f"{location}/report_runs.parquet")
    writes = tables.report_writes(spark, f"{location}/report_writes.parquet")
    assert_same(history.unpublished_tables(runs, writes), duck(location), history.UNPUBLISHED_TABLES_SQL)


def test_resuming_publishes_what_is_missing_and_nothing_else(spark, scratch):
    # Made-up runs: one day lacks two tables, and the next has no run at all.
    folder, day, after = scale_dir("sf0.001"), dt.date(2024, 5, 6), dt.date(2024, 5, 8)
    runs = spark.createDataFrame([(1, day), (2, day), (3, after)], "run_id long, as_of date")
    missing = {"daily_actions", "audience_digest"}
    done, end = [n for n in history.REPORT_TABLES if n not in missing], dt.datetime(2024, 5, 6, 11)
    writes = [(1 + i % 2, name, end) for i, name in enumerate(done)]
    writes += [(1, "daily_actions", None), (2, "Daily_Actions", end), (9, "daily_actions", end)]
    writes += [(3, name, end) for name in history.REPORT_TABLES]
    writes = spark.createDataFrame(writes, "run_id long, report_table string, finished_at timestamp_ntz")
    marker = spark.createDataFrame([("untouched",)], "text string")
    publish_table(marker, scratch, "new_users", day)
    events = jobs.event_tables(spark, folder)
    pending = history.resume_reports(runs, writes, *events, jobs.label_table(spark, folder), scratch)
    found = {(r.as_of, r.table, r.outcome) for r in pending.collect()}
    between = day + dt.timedelta(days=1)
    assert found == {(day, name, "partial") for name in missing} | {
        (between, name, "none") for name in history.REPORT_TABLES
    }
    assert read_report(spark, scratch, "new_users", day).first().text == "untouched"
    stored = read_report(spark, scratch, "daily_actions").where(F.col("as_of") == F.lit(day)).drop("as_of")
    assert rows_of(stored) == rows_of(jobs.daily_actions(spark, folder, day))
    assert {r.as_of for r in read_report(spark, scratch, "daily_actions").collect()} == {day, between}


def test_a_rerun_that_stops_midway_keeps_the_published_date(spark, scratch):
    good = spark.createDataFrame([(1,)], "value long")
    publish_table(good, scratch, "t", FIRST)
    with pytest.raises(Exception, match="stopped"):
        publish_table(good.select(F.raise_error(F.lit("stopped")).cast("long").alias("value")), scratch, "t", FIRST)
    assert rows_of(read_report(spark, scratch, "t", FIRST).select("value")) == [(1,)]
