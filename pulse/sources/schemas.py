"""Declared schemas of the input tables.

There is no user table: demographic columns are copied onto every event.
Only ``user_id``, ``post_id``, ``action``, ``time`` and ``source`` feed a
metric; the others are carried so that scans return the full typed row.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)
FEED_REQUIRED = ("user_id", "post_id", "action", "time", "source")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
    ]
)
MESSAGE_REQUIRED = ("user_id", "receiver_id", "time", "source")

REPORT_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("scheduled_at", T.TimestampNTZType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
    ]
)
REPORT_RUNS_REQUIRED = ("run_id", "as_of", "attempt", "state")

REPORT_WRITES_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("report_table", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)
REPORT_WRITES_REQUIRED = ("run_id", "report_table", "finished_at")

REPORT_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("panel", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
REPORT_LABELS_REQUIRED = ("panel", "series", "label", "updated_at")

#: The app-tagged event table that unions both sources.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("app", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
    ]
)
