"""Streaming metrics survive a restart without loss or double counting."""

from __future__ import annotations

import datetime as dt
import os

from pulse.operators import activity
from pulse.operators.events import activity_events_union
from pulse.plans.history import kpi_history
from pulse.streaming import metrics
from pulse.streaming.sources import event_stream
from tests.compare import rows_of
from tests.fixtures import feed_frame, message_frame

# Made-up events for the tests, delivered in three files.
FEED = [
    [(1, 10, "view", "2024-05-01 10:00:00", "ads"), (2, 10, "like", "2024-05-01 11:00:00", "organic")],
    [(1, 10, "view", "2024-05-02 10:00:00", "ads"), (1, 10, "view", "2024-05-02 10:00:00", "ads")],
    [(3, 11, "view", "2024-04-30 10:00:00", "ads")],
]
MESSAGES = [[(2, 1, "2024-05-01 12:00:00", "organic")], [], [(1, 2, "2024-05-02 09:00:00", "ads")]]


def deliver(spark, folder, i):
    feed_frame(spark, FEED[i]).coalesce(1).write.parquet(os.path.join(folder, "feed", f"b{i}"))
    message_frame(spark, MESSAGES[i]).coalesce(1).write.parquet(os.path.join(folder, "messages", f"b{i}"))


def run(spark, folder, start):
    stream = event_stream(spark, f"{folder}/feed/b*", f"{folder}/messages/b*", files_per_trigger=1)
    query = start(stream)
    query.awaitTermination()
    query.stop()


def test_stores_resume_after_a_stop(spark, scratch):
    stores = {**metrics.ACTIONS_PER_USER_STORES, **metrics.POST_FRESHNESS_STORES}

    def start(stream):
        return metrics.start_merging(stream, stores, f"{scratch}/stores", f"{scratch}/ck", available_now=True)

    deliver(spark, scratch, 0)
    run(spark, scratch, start)
    deliver(spark, scratch, 1)
    deliver(spark, scratch, 2)
    run(spark, scratch, start)
    run(spark, scratch, start)
    all_feed = feed_frame(spark, [r for batch in FEED for r in batch])
    all_messages = message_frame(spark, [r for batch in MESSAGES for r in batch])
    got = rows_of(metrics.actions_per_user_result(spark, f"{scratch}/stores"))
    want = rows_of(activity.actions_per_user(all_feed, all_messages, dt.date(2024, 5, 3), days=10))
    assert got == want
    freshness = rows_of(metrics.post_freshness_result(spark, f"{scratch}/stores"))
    assert freshness == rows_of(activity.post_freshness(all_feed, dt.date(2024, 5, 3), days=10))


def test_kpis_follow_late_rows_and_stops(spark, scratch):
    as_of = dt.date(2024, 5, 3)

    def start(stream):
        return metrics.start_report_kpis(stream, as_of, f"{scratch}/report", f"{scratch}/ck", available_now=True)

    for i in range(3):
        deliver(spark, scratch, i)
        run(spark, scratch, start)
        seen_feed = feed_frame(spark, [r for batch in FEED[: i + 1] for r in batch])
        seen_messages = message_frame(spark, [r for batch in MESSAGES[: i + 1] for r in batch])
        want = rows_of(kpi_history(seen_feed, seen_messages, as_of, as_of))
        assert rows_of(metrics.report_kpis_result(spark, f"{scratch}/report", as_of)) == want


def test_a_new_checkpoint_does_not_hide_new_batches(spark, scratch):
    for i in (0, 1):
        folder = f"{scratch}/{i}"
        deliver(spark, folder, i)
        run(
            spark,
            folder,
            lambda stream: metrics.start_merging(
                stream, metrics.DAILY_ACTIONS_STORES, f"{scratch}/stores", f"{folder}/ck", available_now=True
            ),
        )
    counts = metrics.daily_actions_result(spark, f"{scratch}/stores")
    assert sum(r.total_actions for r in counts.collect()) == 5


def test_feed_rows_called_message_are_not_messages_sent(spark, scratch):
    feed = feed_frame(spark, [(1, 10, "message", "2024-05-01 10:00:00", "ads")])
    sent = message_frame(spark, [(2, 1, "2024-05-01 12:00:00", "ads")])
    for name, merge in metrics.ACTIONS_PER_USER_STORES.items():
        merge(spark, f"{scratch}/{name}", activity_events_union(feed, sent), 0, "made up")
    assert rows_of(metrics.actions_per_user_result(spark, scratch)) == [(dt.date(2024, 5, 1), 0.0, 0.0, 1.0)]


def test_event_sink_writes_each_row_once(spark, scratch):
    def start(stream):
        return metrics.start_event_sink(stream, f"{scratch}/events", f"{scratch}/ck", available_now=True)

    deliver(spark, scratch, 0)
    run(spark, scratch, start)
    deliver(spark, scratch, 1)
    run(spark, scratch, start)
    run(spark, scratch, start)
    stored = spark.read.parquet(f"{scratch}/events")
    assert stored.count() == len(FEED[0]) + len(FEED[1]) + len(MESSAGES[0])


def test_watermark_drops_rows_later_than_the_allowance(spark, scratch):
    def start(stream):
        return metrics.start_watermarked_daily_active_users(
            stream, f"{scratch}/dau", f"{scratch}/ck", lateness="1 hour", available_now=True
        )

    feed_frame(spark, [(1, 1, "view", "2024-05-01 10:00:00", "ads"), (2, 1, "view", "2024-05-03 10:00:00", "ads")]
               ).coalesce(1).write.parquet(f"{scratch}/feed/b0")
    message_frame(spark, []).coalesce(1).write.parquet(f"{scratch}/messages/b0")
    run(spark, scratch, start)
    # A row for a day that closed long ago, then one that closes 05-03.
    feed_frame(spark, [(3, 1, "view", "2024-05-01 11:00:00", "ads"), (4, 1, "view", "2024-05-05 10:00:00", "ads")]
               ).coalesce(1).write.parquet(f"{scratch}/feed/b1")
    message_frame(spark, []).coalesce(1).write.parquet(f"{scratch}/messages/b1")
    run(spark, scratch, start)
    got = rows_of(spark.read.parquet(f"{scratch}/dau"))
    assert got == [(dt.date(2024, 5, 1), "feed", 1), (dt.date(2024, 5, 3), "feed", 1)]
