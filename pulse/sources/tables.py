"""Typed scans of the input tables.

Each reader loads a table from any Spark file format or catalog table,
matches columns by name, drops extra columns and enforces the declared type
of every column.  A missing or mistyped required column fails the job before
any rows are produced; values are returned exactly as stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulse.sources.schemas import (
    FEED_REQUIRED,
    FEED_SCHEMA,
    MESSAGE_REQUIRED,
    MESSAGE_SCHEMA,
    REPORT_LABELS_REQUIRED,
    REPORT_LABELS_SCHEMA,
    REPORT_RUNS_REQUIRED,
    REPORT_RUNS_SCHEMA,
    REPORT_WRITES_REQUIRED,
    REPORT_WRITES_SCHEMA,
)

_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


class SchemaMismatch(ValueError):
    """A required column is missing or has a type that cannot be read as declared."""


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    stored_width = _INTEGRAL_WIDTH.get(type(stored))
    declared_width = _INTEGRAL_WIDTH.get(type(declared))
    if stored_width and declared_width:
        return stored_width <= declared_width
    if isinstance(declared, T.TimestampNTZType) and isinstance(stored, T.TimestampType):
        return True
    if isinstance(declared, T.DateType) and isinstance(stored, T.DateType):
        return True
    return False


def conform(
    df: DataFrame, schema: T.StructType, required: Iterable[str], table: str = "table"
) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, with their declared types.

    Required columns must exist with a readable type.  Optional columns that
    are absent become nulls; optional columns of another type are converted
    with ``try_cast`` so that an unreadable value becomes null.
    """
    required = set(required)
    by_name = {f.name: f for f in df.schema.fields}
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    columns: list[Column] = []
    for field in schema.fields:
        stored = by_name.get(field.name) or by_lower.get(field.name.lower())
        if stored is None:
            if field.name in required:
                raise SchemaMismatch(f"{table}: required column {field.name!r} is missing")
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source = F.col(f"`{stored.name}`")
        if _readable_as(stored.dataType, field.dataType):
            if stored.dataType == field.dataType:
                columns.append(source.alias(field.name))
            else:
                columns.append(source.cast(field.dataType).alias(field.name))
        elif field.name in required:
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {stored.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        else:
            columns.append(source.try_cast(field.dataType).alias(field.name))
    return df.select(*columns)


def _load(
    spark: SparkSession, location: str, fmt: str, options: Mapping[str, str] | None
) -> DataFrame:
    if fmt == "table":
        return spark.table(location)
    return spark.read.format(fmt).options(**dict(options or {})).load(location)


def feed_actions(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The feed event table: one row per view or like of a post."""
    return conform(_load(spark, location, fmt, options), FEED_SCHEMA, FEED_REQUIRED, "feed_actions")


def message_actions(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The messenger event table: one row per message sent."""
    return conform(
        _load(spark, location, fmt, options), MESSAGE_SCHEMA, MESSAGE_REQUIRED, "message_actions"
    )


def report_runs(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Attempts of the scheduled daily report run."""
    return conform(
        _load(spark, location, fmt, options), REPORT_RUNS_SCHEMA, REPORT_RUNS_REQUIRED, "report_runs"
    )


def report_writes(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Writes of report tables by the attempts of the daily run."""
    return conform(
        _load(spark, location, fmt, options),
        REPORT_WRITES_SCHEMA,
        REPORT_WRITES_REQUIRED,
        "report_writes",
    )


def report_labels(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Display labels of chart series, with their edit history."""
    return conform(
        _load(spark, location, fmt, options),
        REPORT_LABELS_SCHEMA,
        REPORT_LABELS_REQUIRED,
        "report_labels",
    )


def table_location(root: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet table per name."""
    return f"{root.rstrip('/')}/{name}.parquet"


#: Reference SQL (DuckDB dialect) of the typed scans.
FEED_ACTIONS_SCAN_SQL = """
SELECT user_id, post_id, action, time, gender, age, country, city, os, source, exp_group
FROM feed_actions
"""
MESSAGE_ACTIONS_SCAN_SQL = """
SELECT user_id, receiver_id, time, source, exp_group, gender, age, country, city, os
FROM message_actions
"""
