"""Small hand-built event tables for edge-case tests; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def feed_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Feed rows given as ``(user_id, post_id, action, time, source)``."""
    full = [(u, p, a, ts(t) if isinstance(t, str) else t, 1, 30, "Country", "City", "os", s, 0)
            for u, p, a, t, s in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def message_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Message rows given as ``(user_id, receiver_id, time, source)``."""
    full = [(u, r, ts(t) if isinstance(t, str) else t, s, 0, 1, 30, "Country", "City", "os")
            for u, r, t, s in rows]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


#: Run date of the edge tables: a Wednesday; the window is 04-07 to 05-07.
EDGE_AS_OF = dt.date(2024, 5, 8)

#: Each row pins one rule: window edges, duplicates, a returning user, a
#: source change, a user of both apps, a messenger-only user and run-day events.
EDGE_FEED = [
    (1, 10, "view", "2024-04-06 23:59:59", "organic"),
    (1, 10, "view", "2024-04-07 00:00:00", "organic"),
    (1, 11, "like", "2024-04-30 09:00:00", "organic"),
    (2, 11, "view", "2024-04-30 10:00:00", "ads"),
    (2, 11, "view", "2024-04-30 10:00:00", "ads"),
    (3, 12, "view", "2024-04-30 11:00:00", "ads"),
    (2, 11, "like", "2024-05-01 08:00:00", "ads"),
    (3, 12, "view", "2024-05-01 09:00:00", "ads"),
    (4, 12, "view", "2024-05-05 23:59:59", "organic"),
    (4, 13, "view", "2024-05-06 00:00:00", "ads"),
    (2, 12, "like", "2024-05-07 12:00:00", "ads"),
    (2, 13, "view", "2024-05-07 23:59:59", "ads"),
    (5, 14, "view", "2024-05-08 10:00:00", "organic"),
]

EDGE_MESSAGES = [
    (6, 1, "2024-04-30 13:00:00", "organic"),
    (6, 1, "2024-04-30 13:05:00", "organic"),
    (2, 3, "2024-05-01 12:00:00", "ads"),
    (6, 2, "2024-05-02 07:00:00", "organic"),
    (6, 2, "2024-05-07 07:00:00", "organic"),
]
