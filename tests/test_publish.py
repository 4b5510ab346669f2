"""Publishing report tables: a rerun replaces its own run date only."""

from __future__ import annotations

import datetime as dt

from pulse.plans.publish import read_report, write_report

DAY1, DAY2 = dt.date(2024, 5, 7), dt.date(2024, 5, 8)


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value long")


def test_rerun_replaces_only_its_date(spark, scratch):
    write_report({"t": frame(spark, [1, 2])}, scratch, DAY1)
    write_report({"t": frame(spark, [3])}, scratch, DAY2)
    counts = write_report({"t": frame(spark, [4, 5, 6])}, scratch, DAY1).collect()
    assert [(r.table, r.as_of, r.rows) for r in counts] == [("t", DAY1, 3)]
    stored = sorted((r.as_of, r.value) for r in read_report(spark, scratch, "t").collect())
    assert stored == [(DAY1, 4), (DAY1, 5), (DAY1, 6), (DAY2, 3)]


def test_empty_rerun_removes_the_date(spark, scratch):
    write_report({"t": frame(spark, [1])}, scratch, DAY1)
    write_report({"t": frame(spark, [2])}, scratch, DAY2)
    counts = write_report({"t": frame(spark, [])}, scratch, DAY1).collect()
    assert counts[0].rows == 0
    assert sorted((r.as_of, r.value) for r in read_report(spark, scratch, "t").collect()) == [(DAY2, 2)]


def test_publishing_twice_equals_once(spark, scratch):
    write_report({"t": frame(spark, [1, 1])}, scratch, DAY1)
    write_report({"t": frame(spark, [1, 1])}, scratch, DAY1)
    assert read_report(spark, scratch, "t", DAY1).count() == 2
