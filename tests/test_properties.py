"""Laws the metrics must obey on random small event tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from pulse.functions.dates import monday
from pulse.operators import activity, audience, lifecycle, retention
from tests.compare import rows_of as rows
from tests.fixtures import feed_frame, message_frame

AS_OF = dt.date(2024, 5, 8)
START = dt.datetime(2024, 4, 1)

feed_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.integers(1, 5),
        st.sampled_from(["view", "like"]),
        st.integers(0, 45 * 24 - 1).map(lambda h: START + dt.timedelta(hours=h)),
        st.sampled_from(["ads", "organic", None]),
    ),
    min_size=1,
    max_size=40,
)
message_rows = st.lists(
    st.tuples(
        st.integers(1, 8),
        st.integers(1, 8),
        st.integers(0, 45 * 24 - 1).map(lambda h: START + dt.timedelta(hours=h)),
        st.sampled_from(["ads", "organic", None]),
    ),
    max_size=15,
)
# Each example runs Spark jobs, so examples are few and failures are not shrunk.
SETTINGS = settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@SETTINGS
@given(feed_rows)
def test_lifecycle_balances_active_users(spark, feed):
    df = feed_frame(spark, feed)
    counts = defaultdict(int)
    for r in lifecycle.weekly_lifecycle_feed(df, AS_OF).collect():
        counts[(r.current_week, r.status)] = r.users
    active = defaultdict(set)
    for user, _, _, time, _ in feed:
        if time.date() <= AS_OF:
            active[monday(time.date())].add(user)
    for week, users in active.items():
        assert counts[(week, "new")] + counts[(week, "retained")] == len(users)
        before = active.get(week - dt.timedelta(days=7), set())
        assert counts[(week, "retained")] - counts[(week, "gone")] == len(before)


@SETTINGS
@given(feed_rows, message_rows)
def test_cohort_ratios_lie_in_the_unit_interval(spark, feed, messages):
    cohorts = retention.cohort_retention(feed_frame(spark, feed), message_frame(spark, messages), AS_OF)
    peaks = defaultdict(float)
    for r in cohorts.collect():
        assert 0 < r.cohort_retention <= 1
        assert r.day >= 0
        peaks[(r.reg_date, r.source)] = max(peaks[(r.reg_date, r.source)], r.cohort_retention)
    assert all(p == 1.0 for p in peaks.values())


@SETTINGS
@given(feed_rows)
def test_new_and_old_posts_partition_the_day(spark, feed):
    per_day = defaultdict(int)
    for r in activity.post_freshness(feed_frame(spark, feed), AS_OF).collect():
        per_day[r.date] += r.posts
    seen = defaultdict(set)
    for _, post, _, time, _ in feed:
        if AS_OF - dt.timedelta(days=31) <= time.date() <= AS_OF - dt.timedelta(days=1):
            seen[time.date()].add(post)
    assert dict(per_day) == {day: len(posts) for day, posts in seen.items()}


@SETTINGS
@given(feed_rows, message_rows)
def test_duplicate_rows_change_only_counts(spark, feed, messages):
    once = feed_frame(spark, feed), message_frame(spark, messages)
    twice = feed_frame(spark, feed + feed), message_frame(spark, messages + messages)
    for metric in (
        lambda f, m: audience.daily_active_users(f, m, AS_OF),
        lambda f, m: audience.new_users(f, m, AS_OF),
        lambda f, m: retention.cohort_retention(f, m, AS_OF),
        lambda f, m: activity.post_freshness(f, AS_OF),
    ):
        assert rows(metric(*once)) == rows(metric(*twice))
    single = {(r.date, r.action): r.total_actions for r in activity.daily_actions(*once, AS_OF).collect()}
    double = {(r.date, r.action): r.total_actions for r in activity.daily_actions(*twice, AS_OF).collect()}
    assert double == {k: 2 * v for k, v in single.items()}


@SETTINGS
@given(feed_rows, message_rows)
def test_later_events_and_partitioning_change_nothing(spark, feed, messages):
    base = feed_frame(spark, feed), message_frame(spark, messages)
    late = dt.datetime(2024, 5, 9, 12)
    more = (
        feed_frame(spark, feed + [(9, 9, "view", late, "ads"), (1, 1, "like", late, "organic")]).repartition(3),
        message_frame(spark, messages + [(9, 1, late, "ads")]).repartition(2),
    )
    for metric in (
        lambda f, m: audience.daily_active_users(f, m, AS_OF),
        lambda f, m: audience.user_first_seen(f, m, AS_OF),
        lambda f, m: retention.cohort_retention(f, m, AS_OF),
        lambda f, m: lifecycle.weekly_lifecycle_feed(f, AS_OF),
        lambda f, m: activity.actions_per_user(f, m, AS_OF),
    ):
        assert rows(metric(*base)) == rows(metric(*more))
