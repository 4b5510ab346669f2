"""The metrics on a hand-built table where every row pins one rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulse.operators import (
    activity,
    audience,
    comparisons,
    lifecycle,
    retention,
    rolling,
    segments,
)
from tests.fixtures import EDGE_AS_OF, EDGE_FEED, EDGE_MESSAGES, feed_frame, message_frame


def d(text: str) -> dt.date:
    return dt.date.fromisoformat("2024-" + text)


@pytest.fixture(scope="module")
def edge(spark):
    return feed_frame(spark, EDGE_FEED), message_frame(spark, EDGE_MESSAGES)


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r[value] for r in df.collect()}


def test_daily_active_users(edge):
    got = as_dict(audience.daily_active_users(*edge, EDGE_AS_OF), ["date", "app"], "users")
    assert got == {
        (d("04-07"), "feed"): 1,
        (d("04-30"), "feed"): 3,
        (d("04-30"), "message"): 1,
        (d("05-01"), "feed"): 2,
        (d("05-01"), "message"): 1,
        (d("05-02"), "message"): 1,
        (d("05-05"), "feed"): 1,
        (d("05-06"), "feed"): 1,
        (d("05-07"), "feed"): 1,
        (d("05-07"), "message"): 1,
    }


def test_daily_actions(edge):
    got = as_dict(activity.daily_actions(*edge, EDGE_AS_OF), ["date", "action"], "total_actions")
    assert got == {
        (d("04-07"), "view"): 1,
        (d("04-30"), "like"): 1,
        (d("04-30"), "view"): 3,
        (d("04-30"), "message"): 2,
        (d("05-01"), "like"): 1,
        (d("05-01"), "view"): 1,
        (d("05-01"), "message"): 1,
        (d("05-02"), "message"): 1,
        (d("05-05"), "view"): 1,
        (d("05-06"), "view"): 1,
        (d("05-07"), "like"): 1,
        (d("05-07"), "view"): 1,
        (d("05-07"), "message"): 1,
    }


def test_actions_per_user(edge):
    rows = {r.date: r for r in activity.actions_per_user(*edge, EDGE_AS_OF).collect()}
    expected = {
        "04-07": (0, 1, 0),
        "04-30": (1 / 3, 1, 2),
        "05-01": (0.5, 0.5, 1),
        "05-05": (0, 1, 0),
        "05-06": (0, 1, 0),
        "05-07": (1, 1, 1),
    }
    assert set(rows) == {d(k) for k in expected}
    for day, (likes, views, messages) in expected.items():
        r = rows[d(day)]
        assert r.likes_per_user == pytest.approx(likes)
        assert r.views_per_user == pytest.approx(views)
        assert r.messages_per_user == pytest.approx(messages)


def test_post_freshness_pivot(edge):
    got = {
        r.date: (r.new, r.old)
        for r in activity.post_freshness_pivot(activity.post_freshness(edge[0], EDGE_AS_OF)).collect()
    }
    assert got == {
        "2024-04-07": (0, 1),
        "2024-04-30": (2, 0),
        "2024-05-01": (0, 2),
        "2024-05-05": (0, 1),
        "2024-05-06": (1, 0),
        "2024-05-07": (0, 2),
    }


def test_cohort_retention(edge):
    got = {
        (r.reg_date, r.source, r.day): (r.active_users, r.max_users, r.cohort_retention)
        for r in retention.cohort_retention(*edge, EDGE_AS_OF).collect()
    }
    assert got == {
        (d("04-30"), "ads", 0): (2, 3, 0.6667),
        (d("04-30"), "ads", 1): (3, 3, 1.0),
        (d("04-30"), "ads", 7): (1, 3, 0.3333),
        (d("04-30"), "organic", 0): (1, 1, 1.0),
        (d("04-30"), "organic", 2): (1, 1, 1.0),
        (d("04-30"), "organic", 7): (1, 1, 1.0),
        (d("05-05"), "ads", 1): (1, 1, 1.0),
        (d("05-05"), "organic", 0): (1, 1, 1.0),
        (d("05-08"), "organic", 0): (1, 1, 1.0),
    }


def test_distinct_user_cohorts_count_a_user_once(edge):
    got = {
        (r.reg_date, r.source, r.day): r.active_users
        for r in retention.cohort_retention_distinct_users(*edge, EDGE_AS_OF).collect()
    }
    assert got[(d("04-30"), "ads", 1)] == 2


def test_new_users(edge):
    got = as_dict(audience.new_users(*edge, EDGE_AS_OF), ["reg_date", "source"], "new_users")
    assert got == {
        (d("04-30"), "ads"): 2,
        (d("04-30"), "organic"): 1,
        (d("05-05"), "ads"): 1,
        (d("05-05"), "organic"): 1,
    }


def test_lifecycle_pivot(edge):
    feed_lc = lifecycle.weekly_lifecycle_feed(edge[0], EDGE_AS_OF)
    message_lc = lifecycle.weekly_lifecycle_messages(edge[1], EDGE_AS_OF)
    got = {
        (r.app, r.current_week): (r.gone, r.new, r.retained)
        for r in lifecycle.weekly_lifecycle_pivot(feed_lc, message_lc).collect()
    }
    assert got == {
        ("feed", "2024-04-01"): (0, 1, 0),
        ("feed", "2024-04-08"): (-1, 0, 0),
        ("feed", "2024-04-29"): (0, 4, 0),
        ("feed", "2024-05-06"): (-2, 1, 2),
        ("message", "2024-04-29"): (0, 2, 0),
        ("message", "2024-05-06"): (-1, 0, 1),
    }


def test_retention_curve_and_checkpoints(edge):
    curve = retention.retention_curve(retention.cohort_retention(*edge, EDGE_AS_OF))
    got = as_dict(curve, ["day", "source"], "retention")
    assert got == {
        (0, "ads"): 0.6667,
        (1, "ads"): 1.0,
        (7, "ads"): 0.3333,
        (0, "organic"): 1.0,
        (2, "organic"): 1.0,
        (7, "organic"): 1.0,
    }
    checkpoints = as_dict(retention.retention_checkpoints(curve), ["day"], "retention_pct")
    assert checkpoints == {1: 100.0, 7: 66.7, 14: None}


def test_week_over_week(edge):
    feed, messages = edge
    dau = audience.daily_active_users(feed, messages, EDGE_AS_OF)
    dau_wow = {r.app: r for r in comparisons.dau_week_over_week(dau).collect()}
    assert (dau_wow["feed"].users, dau_wow["feed"].users_week_ago) == (1, 3)
    assert dau_wow["feed"].change_pct == -66.7
    assert dau_wow["message"].change_pct == 0.0
    assert dau_wow["feed"].last_day == d("05-07")
    new_wow = comparisons.new_users_week_over_week(
        audience.new_users(feed, messages, EDGE_AS_OF), dau
    ).collect()[0]
    assert (new_wow.new_users, new_wow.new_users_previous, new_wow.change_pct) == (2, 3, -33.33)
    actions_wow = {
        r.action: r.change_pct
        for r in comparisons.actions_week_over_week(
            activity.daily_actions(feed, messages, EDGE_AS_OF),
            activity.actions_per_user(feed, messages, EDGE_AS_OF),
        ).collect()
    }
    assert actions_wow == {"like": 0.0, "view": -66.7, "message": -50.0}


def test_rounding_tie_goes_to_even(spark):
    # 1 of 32 is 312.5 basis points exactly: the tie rounds to 312.
    feed = feed_frame(
        spark,
        [(u, 1, "view", "2024-05-01 10:00:00", "ads") for u in range(1, 33)]
        + [(1, 1, "view", "2024-05-02 10:00:00", "ads")],
    )
    messages = message_frame(spark, [])
    got = as_dict(retention.cohort_retention(feed, messages, EDGE_AS_OF), ["day"], "cohort_retention")
    assert got == {0: 1.0, 1: 0.0312}


def test_empty_input_gives_no_comparison_rows(spark):
    feed, messages = feed_frame(spark, []), message_frame(spark, [])
    dau = audience.daily_active_users(feed, messages, EDGE_AS_OF)
    assert comparisons.dau_week_over_week(dau).count() == 0
    assert comparisons.new_users_week_over_week(audience.new_users(feed, messages, EDGE_AS_OF), dau).count() == 0
    checkpoints = retention.retention_checkpoints(
        retention.retention_curve(retention.cohort_retention(feed, messages, EDGE_AS_OF))
    )
    assert sorted(checkpoints.collect()) == [(1, None), (7, None), (14, None)]


def test_null_keys_are_ignored_or_grouped(spark):
    feed = feed_frame(
        spark,
        [
            (None, 1, "view", "2024-05-01 10:00:00", "ads"),
            (1, None, "view", "2024-05-01 10:00:00", None),
            (2, 2, "view", None, "ads"),
            (3, 3, None, "2024-05-01 11:00:00", "ads"),
        ],
    )
    messages = message_frame(spark, [])
    dau = as_dict(audience.daily_active_users(feed, messages, EDGE_AS_OF), ["date", "app"], "users")
    assert dau == {(d("05-01"), "feed"): 2}
    actions = as_dict(activity.daily_actions(feed, messages, EDGE_AS_OF), ["date", "action"], "total_actions")
    assert actions == {(d("05-01"), "view"): 1, (d("05-01"), None): 1}
    new = as_dict(audience.new_users(feed, messages, EDGE_AS_OF), ["reg_date", "source"], "new_users")
    assert new == {(d("05-01"), None): 1, (d("05-01"), "ads"): 1}
    posts = as_dict(activity.post_freshness(feed, EDGE_AS_OF), ["date", "type"], "posts")
    assert posts == {(d("05-01"), "new"): 2}


def test_data_ending_before_the_window_end(spark):
    feed = feed_frame(
        spark,
        [(1, 1, "view", "2024-04-20 10:00:00", "ads"), (1, 1, "view", "2024-04-27 10:00:00", "ads")],
    )
    dau = audience.daily_active_users(feed, message_frame(spark, []), EDGE_AS_OF)
    row = {r.app: r for r in comparisons.dau_week_over_week(dau).collect()}
    assert row["feed"].last_day == d("04-27")
    assert row["feed"].change_pct == 0.0
    assert row["message"].users is None and row["message"].change_pct is None


def test_rolling_active_users(edge):
    got = {(r.date, r.app): tuple(r)[2:] for r in rolling.rolling_active_users(*edge, EDGE_AS_OF).collect()}
    # User 1 came on 04-06 and 04-07 and counts once; a month later both days are out.
    assert got[d("04-07"), "feed"] == (1, 1, 1, 1.0)
    assert got[d("04-29"), "feed"] == (0, 0, 1, 0.0)
    assert got[d("05-07"), "feed"] == (1, 3, 4, 0.25)
    assert got[d("05-07"), "message"] == (1, 2, 2, 0.5)
    assert (d("04-29"), "message") not in got
    assert len(got) == 31 + 8


def test_change_by_segment_ignores_spelling(edge):
    feed, messages = edge
    spelt = F.when(F.col("user_id") == 2, " CAFE\u0301 ").otherwise("caf\u00e9")
    rows = segments.dau_change_by_segment(feed.withColumn("city", spelt), messages, EDGE_AS_OF).collect()
    got = {(r.app, r.segment, r.value): tuple(r)[3:] for r in rows}
    # 05-07 has user 2, and 04-30 has users 1, 2 and 3.
    assert got["feed", "city", "caf\u00e9"] == (1, 3, -2)
    assert got["feed", "source", "ads"] == (1, 2, -1)
    assert got["feed", "source", "organic"] == (0, 1, -1)
    assert got["message", "exp_group", "0"] == (1, 1, 0)
    assert segments.dau_change_by_segment(feed, messages, dt.date(2020, 1, 1)).count() == 0


def test_experiment_report(edge):
    got = {(r.exp_group, r.action): tuple(r)[2:] for r in segments.experiment_report(*edge, EDGE_AS_OF).collect()}
    # Users 1 to 4 like 1, 2, 0 and 0 posts; users 2 and 6 send 1 and 4 messages.
    assert got == {
        (0, "like"): (4, 3, 0.75, pytest.approx(11 / 12)),
        (0, "view"): (4, 8, 2.0, pytest.approx(2 / 3)),
        (0, "message"): (2, 5, 2.5, 4.5),
    }
