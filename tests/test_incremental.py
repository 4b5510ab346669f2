"""Merged stores: replays are no-ops, late rows update old keys, crashes do not double."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulse.operators import incremental
from pulse.operators.events import activity_events_union
from tests.compare import rows_of
from tests.fixtures import feed_frame, message_frame


def events(spark, feed, messages=()):
    return activity_events_union(feed_frame(spark, list(feed)), message_frame(spark, list(messages)))


# Made-up events for the tests.
BATCH_1 = [(1, 10, "view", "2024-05-01 10:00:00", "ads"), (2, 10, "like", "2024-05-02 10:00:00", "ads")]
BATCH_2 = [(1, 11, "view", "2024-05-02 11:00:00", "ads"), (3, 10, "view", "2024-04-30 09:00:00", None)]


def test_counts_merge_and_replay_is_a_no_op(spark, scratch):
    incremental.merge_daily_actions(spark, scratch, events(spark, BATCH_1), 0)
    incremental.merge_daily_actions(spark, scratch, events(spark, BATCH_2, [(4, 1, "2024-05-01 08:00:00", "ads")]), 1)
    incremental.merge_daily_actions(spark, scratch, events(spark, BATCH_1), 0)
    got = {(r.date, r.action): r.total_actions for r in incremental.daily_actions_table(spark, scratch).collect()}
    assert got == {
        (dt.date(2024, 5, 1), "view"): 1,
        (dt.date(2024, 5, 2), "like"): 1,
        (dt.date(2024, 5, 2), "view"): 1,
        (dt.date(2024, 4, 30), "view"): 1,
        (dt.date(2024, 5, 1), "message"): 1,
    }


def test_late_rows_move_first_days_earlier(spark, scratch):
    incremental.merge_user_reg_dates(spark, scratch, events(spark, BATCH_1), 0)
    late = [(2, 12, "view", "2024-04-20 10:00:00", "ads")]
    incremental.merge_user_reg_dates(spark, scratch, events(spark, late), 1)
    got = {r.user_id: r.reg_date for r in incremental.user_reg_dates_table(spark, scratch).collect()}
    assert got == {1: dt.date(2024, 5, 1), 2: dt.date(2024, 4, 20)}


def test_week_sets_are_sorted_unions(spark, scratch):
    incremental.merge_user_active_weeks(spark, scratch, events(spark, BATCH_1), 0)
    incremental.merge_user_active_weeks(
        spark, scratch, events(spark, [(1, 1, "view", "2024-04-22 10:00:00", "ads")]), 1
    )
    got = {r.user_id: r.weeks for r in incremental.user_active_weeks_table(spark, scratch).collect()}
    assert got[1] == [dt.date(2024, 4, 22), dt.date(2024, 4, 29)]


def action_counts(events):
    return events.groupBy("date", "action").agg(F.count(F.lit(1)).alias("total_actions"))


def total(store):
    return store.read().agg(F.sum("total_actions")).first()[0]


def test_a_merge_that_stops_midway_changes_nothing(spark, scratch):
    store = incremental.daily_actions_store(spark, scratch)
    first, second = action_counts(events(spark, BATCH_1)), action_counts(events(spark, BATCH_2))
    store.merge(first, 0)
    stopped = F.when(F.raise_error(F.lit("stopped")).isNull(), 1).cast("long")
    for batch_id in (0, 1):
        with pytest.raises(Exception, match="stopped"):
            store.merge(second.withColumn("total_actions", stopped), batch_id)
        assert total(store) == 2
    store.merge(first, 2)
    store.merge(second, 1)
    store.merge(second, 1)
    assert total(store) == 6


def test_sources_number_their_batches_apart(spark, scratch):
    for source in ("a", "b", "a"):
        incremental.merge_daily_actions(spark, scratch, events(spark, BATCH_1), 0, source)
    assert total(incremental.daily_actions_store(spark, scratch)) == 4


def test_merging_everything_equals_a_recount(spark, scratch):
    incremental.merge_daily_active_users(spark, scratch, events(spark, BATCH_1), 0)
    incremental.merge_daily_active_users(spark, scratch, events(spark, BATCH_2 + BATCH_1), 1)
    got = rows_of(incremental.daily_active_users_table(spark, scratch))
    assert got == sorted(
        [
            (dt.date(2024, 4, 30), "feed", 1),
            (dt.date(2024, 5, 1), "feed", 1),
            (dt.date(2024, 5, 2), "feed", 2),
        ]
    )
