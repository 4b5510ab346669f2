"""Every exact job against its reference SQL, on generated and on dirty tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pulse.functions.sqltext import render, render_latest
from pulse.operators import (
    activity,
    anomalies,
    audience,
    churn,
    comparisons,
    conversion,
    events,
    labels,
    lifecycle,
    network,
    profiles,
    retention,
    rolling,
    segments,
    sessions,
    spread,
)
from pulse.plans import charts, digests, jobs
from pulse.sources import tables
from tests.compare import assert_same, duck
from tests.conftest import scale_dir

CASES = {
    "feed_actions_scan": (jobs.feed_actions_scan, tables.FEED_ACTIONS_SCAN_SQL),
    "message_actions_scan": (jobs.message_actions_scan, tables.MESSAGE_ACTIONS_SCAN_SQL),
    "activity_events_union": (jobs.activity_events_union, events.ACTIVITY_EVENTS_UNION_SQL),
    "user_daily_activity": (jobs.user_daily_activity, events.USER_DAILY_ACTIVITY_SQL),
    "current_report_labels": (jobs.current_report_labels, labels.CURRENT_REPORT_LABELS_SQL),
    "daily_active_users": (jobs.daily_active_users, audience.DAILY_ACTIVE_USERS_SQL),
    "user_first_seen": (jobs.user_first_seen, audience.USER_FIRST_SEEN_SQL),
    "new_users": (jobs.new_users, audience.NEW_USERS_SQL),
    "cohort_retention": (jobs.cohort_retention, retention.COHORT_RETENTION_SQL),
    "cohort_retention_distinct_users": (
        jobs.cohort_retention_distinct_users,
        retention.COHORT_RETENTION_DISTINCT_USERS_SQL,
    ),
    "retention_curve": (jobs.retention_curve, retention.RETENTION_CURVE_SQL),
    "retention_curve_distinct_users": (
        jobs.retention_curve_distinct_users,
        retention.RETENTION_CURVE_DISTINCT_USERS_SQL,
    ),
    "retention_checkpoints": (jobs.retention_checkpoints, retention.RETENTION_CHECKPOINTS_SQL),
    "weekly_lifecycle_feed": (jobs.weekly_lifecycle_feed, lifecycle.WEEKLY_LIFECYCLE_FEED_SQL),
    "weekly_lifecycle_messages": (
        jobs.weekly_lifecycle_messages,
        lifecycle.WEEKLY_LIFECYCLE_MESSAGES_SQL,
    ),
    "weekly_lifecycle_pivot": (jobs.weekly_lifecycle_pivot, lifecycle.WEEKLY_LIFECYCLE_PIVOT_SQL),
    "daily_actions": (jobs.daily_actions, activity.DAILY_ACTIONS_SQL),
    "actions_per_user": (jobs.actions_per_user, activity.ACTIONS_PER_USER_SQL),
    "post_freshness": (jobs.post_freshness, activity.POST_FRESHNESS_SQL),
    "post_freshness_pivot": (jobs.post_freshness_pivot, activity.POST_FRESHNESS_PIVOT_SQL),
    "dau_week_over_week": (jobs.dau_week_over_week, comparisons.DAU_WEEK_OVER_WEEK_SQL),
    "new_users_week_over_week": (
        jobs.new_users_week_over_week,
        comparisons.NEW_USERS_WEEK_OVER_WEEK_SQL,
    ),
    "actions_week_over_week": (jobs.actions_week_over_week, comparisons.ACTIONS_WEEK_OVER_WEEK_SQL),
    "report_kpis": (jobs.report_kpis, comparisons.REPORT_KPIS_SQL),
    "audience_digest": (jobs.audience_digest, digests.AUDIENCE_DIGEST_SQL),
    "activity_digest": (jobs.activity_digest, digests.ACTIVITY_DIGEST_SQL),
    "audience_chart_series": (jobs.audience_chart_series, charts.AUDIENCE_CHART_SERIES_SQL),
    "rolling_active_users": (jobs.rolling_active_users, rolling.ROLLING_ACTIVE_USERS_SQL),
    "dau_change_by_segment": (jobs.dau_change_by_segment, segments.DAU_CHANGE_BY_SEGMENT_SQL),
    "experiment_report": (jobs.experiment_report, segments.EXPERIMENT_REPORT_SQL),
    "user_sessions": (jobs.user_sessions, sessions.USER_SESSIONS_SQL),
    "post_view_to_like": (jobs.post_view_to_like, conversion.POST_VIEW_TO_LIKE_SQL),
    "messenger_network": (jobs.messenger_network, network.MESSENGER_NETWORK_SQL),
    "churn_curve": (jobs.churn_curve, churn.CHURN_CURVE_SQL),
    "user_profile_history": (jobs.user_profile_history, profiles.USER_PROFILE_HISTORY_SQL),
    "unusual_days": (jobs.unusual_days, anomalies.UNUSUAL_DAYS_SQL),
    "actions_per_user_percentiles": (
        jobs.actions_per_user_percentiles,
        spread.ACTIONS_PER_USER_PERCENTILES_SQL,
    ),
    "activity_chart_series": (jobs.activity_chart_series, charts.ACTIVITY_CHART_SERIES_SQL),
}

#: Jobs that take no run date.
UNDATED = {"feed_actions_scan", "message_actions_scan", "activity_events_union", "current_report_labels"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_default_run_date(spark, name, folder):
    job, sql = CASES[name]
    location = scale_dir(folder)
    if not os.path.isdir(location):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, location), duck(location), render_latest(sql))


@pytest.mark.parametrize("name", sorted(set(CASES) - UNDATED))
def test_mid_span_run_date(spark, name):
    """A Wednesday inside the data: later events exist and must be ignored."""
    job, sql = CASES[name]
    as_of = dt.date(2024, 5, 8)
    location = scale_dir("sf0.001")
    assert_same(job(spark, location, as_of), duck(location), render(sql, as_of))
