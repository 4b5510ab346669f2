"""Sessions, conversion, churn, unusual days and audience overlap on small hand-worked tables.

All events here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from pulse.operators import anomalies, churn, conversion, network, overlap, sessions
from tests.compare import rows_of
from tests.fixtures import feed_frame, message_frame

AS_OF = dt.date(2024, 5, 8)
DAY, NEXT = dt.date(2024, 5, 6), dt.date(2024, 5, 7)


def test_sessions_span_apps_and_midnight_and_end_after_more_than_the_gap(spark):
    feed = [
        (1, 1, "view", "2024-05-06 23:50:00", "ads"),
        (1, 1, "view", "2024-05-06 23:50:00", "ads"),
        # Exactly the gap later, past midnight: still the same session.
        (1, 1, "view", "2024-05-07 00:20:00", "ads"),
        # A microsecond more than the gap: a new one.
        (1, 1, "view", "2024-05-07 00:50:00.000001", "ads"),
        # Begun before the window, so its later events start no session.
        (2, 1, "view", "2024-04-06 23:59:00", "ads"),
        (2, 1, "view", "2024-04-07 00:10:00", "ads"),
        (3, 1, "view", "2024-05-08 00:10:00", "ads"),
    ]
    messages = [(1, 2, "2024-05-06 23:55:00", "ads"), (3, 2, "2024-05-07 23:50:00", "ads")]
    got = rows_of(sessions.user_sessions(feed_frame(spark, feed), message_frame(spark, messages), AS_OF))
    assert got == [(DAY, 1, 1, 1, 4, 1800.0), (NEXT, 2, 2, 1, 3, 600.0)]


def test_the_first_view_and_the_first_like_after_it_count(spark):
    feed = [
        (1, 7, "like", "2024-05-06 09:00:00", "ads"),
        (1, 7, "view", "2024-05-06 10:00:00", "ads"),
        (1, 7, "view", "2024-05-07 12:00:00", "ads"),
        (1, 7, "like", "2024-05-07 10:00:00", "ads"),
        (1, 7, "like", "2024-05-07 10:00:00", "ads"),
        # At the same instant.
        (2, 7, "view", "2024-05-06 10:00:00", "ads"),
        (2, 7, "like", "2024-05-06 10:00:00", "ads"),
        # Too late by a microsecond, and never.
        (3, 7, "view", "2024-05-06 10:00:00", "ads"),
        (3, 7, "like", "2024-05-07 10:00:00.000001", "ads"),
        (4, 7, "view", "2024-05-07 10:00:00", "ads"),
        # First viewed before the window.
        (5, 7, "view", "2024-01-01 10:00:00", "ads"),
        (5, 7, "view", "2024-05-07 10:00:00", "ads"),
    ]
    got = rows_of(conversion.post_view_to_like(feed_frame(spark, feed), AS_OF))
    assert got == [(DAY, 7, 3, 2, round(2 / 3, 9), 43200.0), (NEXT, 7, 1, 0, 0.0, None)]


def test_triangles_of_a_complete_graph_with_a_popular_account(spark):
    pairs = list(itertools.combinations(range(6), 2)) + [(100, i) for i in range(40)]
    got = dict(rows_of(network.triangles(spark.createDataFrame(pairs, "a long, b long"))))
    # Ten triangles among the six, and one with the popular account for each link of a user.
    assert got == {100: 15, **{i: 10 + 5 for i in range(6)}}


def test_users_still_active_are_not_lost(spark):
    feed = [
        (1, 1, "view", "2024-04-20 10:00:00", "ads"),
        (2, 1, "view", "2024-04-20 10:00:00", "ads"),
        (2, 1, "view", "2024-04-22 10:00:00", "organic"),
        # Still active: observed up to 30 April, ten days after the first.
        (3, 1, "view", "2024-04-20 10:00:00", "ads"),
        (3, 1, "view", "2024-05-07 10:00:00", "ads"),
        (4, 1, "view", "2024-05-05 10:00:00", "ads"),
        (5, 1, "view", "2024-04-30 10:00:00", None),
    ]
    got = rows_of(churn.churn_curve(feed_frame(spark, feed), message_frame(spark, []), AS_OF))
    ads = [("ads", day, 3 if day == 0 else 2 if day < 3 else 1, int(day in (0, 2))) for day in range(11)]
    shares = [2 / 3] * 2 + [1 / 3] * 9
    want = [(*row, round(share, 9)) for row, share in zip(ads, shares, strict=True)] + [(None, 0, 1, 1, 0.0)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_planted_jump_is_unusual_and_a_weekly_pattern_is_not(spark):
    first, jump = AS_OF - dt.timedelta(days=98), AS_OF - dt.timedelta(days=10)
    counts = []
    for i in range(98):
        day = first + dt.timedelta(days=i)
        # Weekends are twice as busy, and every day differs a little.
        counts.append((day, (40 if day.weekday() >= 5 else 20) + i % 3 + 60 * (day == jump)))
    days = spark.createDataFrame(counts, "day date, n long")
    rows = days.select(F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("user_id"), "day")
    feed = rows.select(
        "user_id",
        F.lit(1).cast("long").alias("post_id"),
        F.lit("view").alias("action"),
        F.col("day").cast("timestamp_ntz").alias("time"),
        F.lit("ads").alias("source"),
    )
    found = anomalies.unusual_days(feed, message_frame(spark, []), AS_OF)
    assert found.count() == 5 * 31
    unusual = {(r.date, r.metric, r.dimension) for r in found.where("unusual").collect()}
    assert unusual == {(jump, "dau", "feed"), (jump, "actions", "view")}
    assert {r.unusual for r in found.where("dimension = 'message'").collect()} == {None}


def test_overlap_of_a_range_reads_its_days_only(spark, scratch):
    def events(users, day, source):
        return [(user, 1, "view", f"{day} 10:00:00", source) for user in users]

    feed = events(range(0, 60), DAY, "ads") + events(range(40, 100), NEXT, "ads") + events(range(50, 70), NEXT, None)
    feed += events(range(500, 600), dt.date(2024, 5, 1), "ads")
    messages = [(user, 1, f"{DAY} 11:00:00", "ads") for user in range(90, 120)]
    tables = feed_frame(spark, feed), message_frame(spark, messages)
    overlap.store_audiences(*tables, scratch)
    overlap.store_audiences(*tables, scratch, NEXT, NEXT)
    got = {tuple(r)[2:] for r in overlap.audience_overlap(spark, scratch, DAY, NEXT).collect()}
    one_way = {
        ("feed", "ads", "feed", None, 100, 20, 20),
        ("feed", "ads", "message", "ads", 100, 30, 10),
        ("feed", None, "message", "ads", 20, 30, 0),
    }
    assert got == one_way | {(c, d, a, b, y, x, both) for a, b, c, d, x, y, both in one_way}
    assert {r.users for r in overlap.audience_overlap(spark, scratch, NEXT, NEXT).collect()} == {60, 20}
