"""Typed scans: columns by name, declared types, failure on bad required columns."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pulse.sources import tables
from pulse.sources.jdbc import day_predicates
from pulse.sources.schemas import FEED_SCHEMA


def write(spark, folder, rows, schema):
    path = os.path.join(folder, "t.parquet")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return path


def test_columns_are_matched_by_name_and_extras_dropped(spark, scratch):
    path = write(
        spark,
        scratch,
        [("x", dt.datetime(2024, 5, 1, 10), 7, 3, "ads", "view", 5)],
        "extra string, time timestamp_ntz, post_id long, user_id int, source string, action string, age int",
    )
    row = tables.feed_actions(spark, path).collect()[0]
    assert tables.feed_actions(spark, path).schema == FEED_SCHEMA
    assert (row.user_id, row.post_id, row.action, row.source, row.age) == (3, 7, "view", "ads", 5)
    assert row.city is None


def test_missing_required_column_fails(spark, scratch):
    path = write(spark, scratch, [(1, dt.datetime(2024, 5, 1), "view", "ads")],
                 "user_id long, time timestamp_ntz, action string, source string")
    with pytest.raises(tables.SchemaMismatch, match="post_id"):
        tables.feed_actions(spark, path)


def test_mistyped_required_column_fails(spark, scratch):
    path = write(spark, scratch, [("u1", 2, dt.datetime(2024, 5, 1), "ads")],
                 "user_id string, receiver_id long, time timestamp_ntz, source string")
    with pytest.raises(tables.SchemaMismatch, match="user_id"):
        tables.message_actions(spark, path)


def test_values_keep_their_stored_form(spark, scratch):
    # Made-up values with case, blanks and a decomposed accent, kept as stored.
    city = "Ağdaş  "
    path = write(spark, scratch, [(1, 2, dt.datetime(2024, 5, 1, 0, 0, 0, 1), "ads", city, " iOS")],
                 "user_id long, receiver_id long, time timestamp_ntz, source string, city string, os string")
    row = tables.message_actions(spark, path).collect()[0]
    assert (row.city, row.os, row.time.microsecond) == (city, " iOS", 1)


def test_jdbc_reads_split_by_day():
    clauses = day_predicates(dt.date(2024, 5, 1), dt.date(2024, 5, 3))
    assert len(clauses) == 3
    assert clauses[0] == (
        "time >= TIMESTAMP '2024-05-01 00:00:00' AND time < TIMESTAMP '2024-05-02 00:00:00'"
    )


def test_default_run_date_is_the_day_after_the_latest_event(spark):
    from pulse.plans import jobs
    from tests.compare import duck
    from tests.conftest import scale_dir

    location = scale_dir("sf0.001")
    latest = duck(location).sql(
        "SELECT CAST(max(time) AS DATE) FROM (SELECT time FROM feed_actions "
        "UNION ALL SELECT time FROM message_actions)"
    ).fetchall()[0][0]
    assert jobs.latest_run_date(*jobs.event_tables(spark, location)) == latest + dt.timedelta(days=1)
