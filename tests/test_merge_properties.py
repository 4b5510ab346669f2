"""Merging batches cut anywhere, in any order and with replays, equals a recount."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulse.operators import activity, incremental
from pulse.operators.events import activity_events_union, user_events
from pulse.plans import jobs
from tests.compare import rows_of
from tests.conftest import scale_dir

# Each example runs many Spark jobs, so examples are few and failures are not shrunk.
SETTINGS = settings(
    max_examples=3,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def stored_rows(spark, name):
    path = os.path.join(scale_dir("sf0.001"), f"{name}.parquet")
    return spark.read.parquet(path).withColumn("_row", F.col("_metadata.row_index"))


@SETTINGS
@given(
    st.lists(st.floats(0.01, 0.99), min_size=1, max_size=3),
    st.randoms(use_true_random=False),
)
def test_any_cut_and_order_equals_a_recount(spark, cuts, rnd):
    feed, messages = jobs.event_tables(spark, scale_dir("sf0.001"))
    feed_rows, message_rows = stored_rows(spark, "feed_actions"), stored_rows(spark, "message_actions")
    n_feed, n_messages = feed_rows.count(), message_rows.count()
    edges = [0.0, *sorted(cuts), 1.0]
    batches = []
    for lo, hi in zip(edges, edges[1:]):
        def part(df, n):
            return df.where((F.col("_row") >= F.lit(int(lo * n))) & (F.col("_row") < F.lit(int(hi * n)))).drop("_row")

        batches.append(
            activity_events_union(
                part(feed_rows, n_feed).select(*feed.columns),
                part(message_rows, n_messages).select(*messages.columns),
            )
        )
    order = list(range(len(batches)))
    rnd.shuffle(order)
    order.append(order[0])
    root = tempfile.mkdtemp(prefix="pulse-merge-prop-")
    for i in order:
        incremental.merge_daily_actions(spark, f"{root}/actions", batches[i], i)
        incremental.merge_daily_active_users(spark, f"{root}/users", batches[i], i)
        incremental.merge_user_reg_dates(spark, f"{root}/reg", batches[i], i)
    every_day = user_events(feed, messages)
    assert rows_of(incremental.daily_actions_table(spark, f"{root}/actions")) == rows_of(
        activity.daily_actions_from_activity(every_day, None)
    )
    recount = every_day.groupBy("date", "app").agg(F.count_distinct("user_id").alias("users"))
    assert rows_of(incremental.daily_active_users_table(spark, f"{root}/users")) == rows_of(recount)
    firsts = every_day.groupBy("user_id").agg(F.min("date").alias("reg_date"))
    assert rows_of(incremental.user_reg_dates_table(spark, f"{root}/reg")) == rows_of(firsts)
