"""Week-over-week arithmetic and digest text on the counts of one sample week (05-05 against 04-28)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from pulse.operators import comparisons
from pulse.plans import digests

LAST, BEFORE = dt.date(2024, 5, 5), dt.date(2024, 4, 28)


def test_sample_report(spark):
    dau = spark.createDataFrame(
        [(LAST, "feed", 19175), (BEFORE, "feed", 19017), (LAST, "message", 3343), (BEFORE, "message", 2210)],
        "date date, app string, users bigint",
    )
    new_users = spark.createDataFrame(
        [(LAST, "ads", 6864), (BEFORE, "organic", 7248)],
        "reg_date date, source string, new_users bigint",
    )
    actions = spark.createDataFrame(
        [
            (LAST, "like", 111920),
            (BEFORE, "like", 131578),
            (LAST, "view", 543727),
            (BEFORE, "view", 633584),
            (LAST, "message", 12890),
            (BEFORE, "message", 12901),
        ],
        "date date, action string, total_actions bigint",
    )
    per_user = spark.createDataFrame(
        [
            (LAST, 111920 / 19175, 543727 / 19175, 12890 / 3343),
            (BEFORE, 131578 / 19017, 633584 / 19017, 12901 / 2210),
        ],
        T.StructType(
            [
                T.StructField("date", T.DateType()),
                T.StructField("likes_per_user", T.DoubleType()),
                T.StructField("views_per_user", T.DoubleType()),
                T.StructField("messages_per_user", T.DoubleType()),
            ]
        ),
    )
    dau_wow = comparisons.dau_week_over_week(dau)
    assert {r.app: r.change_pct for r in dau_wow.collect()} == {"feed": 0.8, "message": 51.3}
    new_wow = comparisons.new_users_week_over_week(new_users, dau)
    assert new_wow.collect()[0].change_pct == -5.3
    actions_wow = comparisons.actions_week_over_week(actions, per_user)
    got = {r.action: (r.change_pct, r.per_user, r.per_user_week_ago) for r in actions_wow.collect()}
    assert got == {
        "like": (-14.9, 5.8, 6.9),
        "view": (-14.2, 28.4, 33.3),
        "message": (-0.1, 3.9, 5.8),
    }
    checkpoints = spark.createDataFrame(
        [(1, 24.3), (7, 17.0), (14, 11.3)], "day int, retention_pct double"
    )
    text = [r.text for r in digests.audience_digest(dau_wow, new_wow, checkpoints).orderBy("line_no").collect()]
    assert text[3:6] == ["DAU 05-05-2024: 19175", "DAU 28-04-2024: 19017", "Change: 0.8%"]
    assert text[13:16] == [
        "From 29-04-2024 to 05-05-2024: 6864",
        "From 22-04-2024 to 28-04-2024: 7248",
        "Change: -5.3%",
    ]
    assert text[18:] == ["Day 1: 24.3%", "Day 7: 17.0%", "Day 14: 11.3%"]
    lines = [r.text for r in digests.activity_digest(actions_wow).orderBy("line_no").collect()]
    assert len(lines) == 13
    assert lines[2] == "Likes on 05-05-2024: 111920 (5.8 per user)"
    assert lines[12] == "Change: -0.1%"


def test_missing_figures_print_na(spark):
    empty_dau = spark.createDataFrame([], "date date, app string, users bigint")
    empty_new = spark.createDataFrame([], "reg_date date, source string, new_users bigint")
    checkpoints = spark.createDataFrame([(1, None), (7, -0.0), (14, 5.0)], "day int, retention_pct double")
    dau_wow = comparisons.dau_week_over_week(empty_dau)
    new_wow = comparisons.new_users_week_over_week(empty_new, empty_dau)
    lines = [r.text for r in digests.audience_digest(dau_wow, new_wow, checkpoints).orderBy("line_no").collect()]
    assert len(lines) == 21
    assert lines[3] == "DAU n/a: n/a"
    assert lines[5] == "Change: n/a%"
    assert lines[18:] == ["Day 1: n/a%", "Day 7: 0.0%", "Day 14: 5.0%"]
