"""Churn forecasts against what users did, and on tables too small to learn from."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulse.operators import forecast
from pulse.plans import jobs
from tests.conftest import scale_dir
from tests.fixtures import feed_frame, message_frame

AS_OF = dt.date(2024, 5, 8)


def ranked_right(scores, left) -> float:
    """Share of pairs of a leaver and a stayer that the score puts in order, ties counting half."""
    ranks = scores.rank()
    leavers, stayers = left.sum(), (~left).sum()
    return (ranks[left].sum() - leavers * (leavers + 1) / 2) / (leavers * stayers)


def test_forecast_beats_recency_and_the_overall_share(spark):
    location = scale_dir("sf0.1")
    feed, messages = jobs.event_tables(spark, location)
    as_of = jobs.latest_run_date(feed, messages)
    then = as_of - dt.timedelta(days=7)
    day = F.to_date("time")
    history = (
        feed.select("user_id", "time")
        .unionByName(messages.select("user_id", "time"))
        .groupBy("user_id")
        .agg(
            F.max(F.when(day < F.lit(then), day)).alias("last"),
            (F.count_if((day >= F.lit(then)) & (day < F.lit(as_of))) == 0).alias("left"),
        )
    )
    forecasts = forecast.churn_forecast(feed, messages, as_of)
    got = forecasts.where(F.col("date") == F.lit(then)).join(history, "user_id").toPandas()
    active = history.where(F.col("last") >= F.lit(then - dt.timedelta(days=7))).count()
    assert len(got) == active == got["user_id"].nunique()
    quiet = got["last"].map(lambda last: (then - last).days)
    assert ranked_right(got["probability"], got["left"]) > ranked_right(quiet, got["left"])
    error = ((got["probability"] - got["left"]) ** 2).mean()
    assert error < got["left"].mean() * (1 - got["left"].mean())


def test_later_events_change_no_forecast(spark):
    location = scale_dir("sf0.01")
    feed, messages = jobs.event_tables(spark, location)
    cut = F.col("time") < F.lit("2024-05-01 00:00:00").cast("timestamp_ntz")

    def first_forecast(feed, messages):
        rows = forecast.churn_forecast(feed, messages, AS_OF).where(F.col("date") == F.lit(AS_OF - dt.timedelta(days=7)))
        return {r.user_id: r.probability for r in rows.collect()}

    known, all_events = first_forecast(feed.where(cut), messages.where(cut)), first_forecast(feed, messages)
    assert known == pytest.approx(all_events)


def test_users_without_known_outcomes_get_even_chances(spark):
    # Made up for the test: the day before each forecast date, its last day, and rows to ignore.
    feed = feed_frame(
        spark,
        [
            (1, 1, "view", "2024-05-07 23:59:59", "ads"),
            (1, 1, "view", "2024-05-08 00:00:00", "ads"),
            (None, 1, "view", "2024-05-07 10:00:00", "ads"),
            (3, 1, "view", None, "ads"),
        ],
    )
    messages = message_frame(spark, [(2, 1, "2024-05-01 00:00:00", "ads")])
    rows = forecast.churn_forecast(feed, messages, AS_OF).collect()
    assert {(r.date, r.user_id) for r in rows} == {(AS_OF, 1), (AS_OF, 2)}
    assert [r.probability for r in rows] == pytest.approx([0.5, 0.5])
    assert forecast.churn_forecast(feed.limit(0), messages.limit(0), AS_OF).count() == 0
