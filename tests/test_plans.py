"""Physical plans: filters reach the scan, columns are pruned, nothing runs in Python."""

from __future__ import annotations

import datetime as dt

from pulse.operators import activity, audience, lifecycle, retention
from pulse.plans import jobs
from tests.conftest import scale_dir

AS_OF = dt.date(2024, 5, 13)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables(spark):
    return jobs.event_tables(spark, scale_dir("sf0.001"))


def test_window_filter_is_pushed_into_the_scan(spark):
    text = plan(audience.daily_active_users(*tables(spark), AS_OF))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2024-04-12T00:00)" in text
    assert "LessThan(time,2024-05-13T00:00)" in text


def test_scans_read_only_needed_columns(spark):
    text = plan(audience.daily_active_users(*tables(spark), AS_OF))
    assert "ReadSchema: struct<user_id:bigint,time:timestamp_ntz>" in text
    freshness = plan(activity.post_freshness(tables(spark)[0], AS_OF))
    assert "ReadSchema: struct<post_id:bigint,time:timestamp_ntz>" in freshness


def test_per_user_metrics_shuffle_once_by_user(spark):
    text = plan(retention.cohort_retention(*tables(spark), AS_OF))
    assert "partial_collect_set" in text
    user_exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert len(user_exchanges) == 1


def test_no_python_evaluation(spark):
    feed, messages = tables(spark)
    frames = [
        audience.daily_active_users(feed, messages, AS_OF),
        audience.new_users(feed, messages, AS_OF),
        retention.cohort_retention(feed, messages, AS_OF),
        lifecycle.weekly_lifecycle_feed(feed, AS_OF),
        activity.actions_per_user(feed, messages, AS_OF),
        activity.post_freshness(feed, AS_OF),
        jobs.report_kpis(spark, scale_dir("sf0.001"), AS_OF),
        jobs.audience_digest(spark, scale_dir("sf0.001"), AS_OF),
    ]
    for df in frames:
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text


def test_kpi_history_aggregates_users_once(spark):
    from pulse.plans import history

    feed, messages = tables(spark)
    text = plan(history.kpi_history(feed, messages, dt.date(2024, 5, 1), dt.date(2024, 5, 13)))
    user_exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning(user_id" in line]
    # The per-user aggregate is checkpointed once, so the plan reads it without a user shuffle.
    assert len(user_exchanges) <= 1
    assert "EvalPython" not in text and "CartesianProduct" not in text
