"""Attribute periods of users on a small hand-worked table; all events are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pulse.operators import profiles
from pulse.sources.schemas import FEED_SCHEMA
from tests.fixtures import message_frame, ts

AS_OF = dt.date(2024, 5, 8)


def test_periods_follow_changes_across_days_and_apps(spark):
    def event(user, time, age, country, source="ads"):
        return (user, 1, "view", ts(time), 1, age, country, "City", "os", source, 0)

    feed = [
        event(1, "2024-05-01 10:00:00", 30, None),
        # Only another spelling, then a null that leaves the value alone.
        event(1, "2024-05-01 11:00:00", 30, " Chile "),
        event(1, "2024-05-02 10:00:00", None, "CHILE"),
        event(1, "2024-05-02 10:00:00", None, None),
        # Two values at once: the greater one counts.
        event(1, "2024-05-04 10:00:00", 31, "chile"),
        event(1, "2024-05-04 10:00:00", 29, "peru"),
        event(1, "2024-05-09 00:00:00", 50, "later"),
        event(2, "2024-05-08 23:59:59", None, None, None),
    ]
    messages = message_frame(spark, [(1, 2, "2024-05-03 10:00:00", "organic")])
    got = profiles.user_profile_history(spark.createDataFrame(feed + feed[:3], FEED_SCHEMA), messages, AS_OF)
    periods = [
        (r.user_id, r.valid_from, r.valid_to, r.age, r.country, r.source)
        for r in got.orderBy("user_id", "valid_from").collect()
    ]
    starts = [ts(f"2024-05-0{day}") for day in ("1 10:00:00", "1 11:00:00", "3 10:00:00", "4 10:00:00")]
    assert periods == [
        (1, starts[0], starts[1], 30, None, "ads"),
        (1, starts[1], starts[2], 30, "chile", "ads"),
        (1, starts[2], starts[3], 30, "country", "organic"),
        (1, starts[3], None, 31, "peru", "ads"),
        (2, ts("2024-05-08 23:59:59"), None, None, None, None),
    ]


def test_more_events_make_more_tasks_not_larger_ones(spark, monkeypatch):
    sent = [(user, 9, f"2024-05-0{day} 10:00:00", f"s{day // 3}") for user in range(4) for day in range(1, 6)]
    feed = spark.createDataFrame([], FEED_SCHEMA)

    def periods():
        return profiles.user_profile_history(feed, message_frame(spark, sent), AS_OF)

    whole = sorted(map(str, periods().collect()))
    monkeypatch.setattr(profiles, "TASK_EVENTS", 1, raising=False)
    monkeypatch.setattr(profiles, "MOST_BROADCAST", 0, raising=False)
    split = periods()
    assert split.rdd.getNumPartitions() > len(sent)
    assert sorted(map(str, split.collect())) == whole and len(whole) == 8
