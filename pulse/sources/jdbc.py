"""Reading the event tables straight from the reporting database over JDBC.

The reader splits the scan into one range predicate per event day, so that
a large table is read by many tasks in parallel instead of one connection,
and each task's query can use the database's index or partitioning on time.
The result passes through the same schema enforcement as file scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pulse.functions.dates import as_date
from pulse.sources.schemas import FEED_REQUIRED, FEED_SCHEMA, MESSAGE_REQUIRED, MESSAGE_SCHEMA
from pulse.sources.tables import conform


def day_predicates(first: dt.date, last: dt.date, time_column: str = "time") -> list[str]:
    """One ``WHERE`` clause per day from ``first`` to ``last`` inclusive."""
    first, last = as_date(first), as_date(last)
    clauses = []
    day = first
    while day <= last:
        nxt = day + dt.timedelta(days=1)
        clauses.append(
            f"{time_column} >= TIMESTAMP '{day.isoformat()} 00:00:00' "
            f"AND {time_column} < TIMESTAMP '{nxt.isoformat()} 00:00:00'"
        )
        day = nxt
    return clauses


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read ``table`` (a name or a parenthesised query with an alias) over JDBC.

    With ``first`` and ``last`` the read is split into one task per day.
    """
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    if first is not None and last is not None:
        return spark.read.jdbc(url, table, predicates=day_predicates(first, last), properties=props)
    return spark.read.jdbc(url, table, properties=props)


def events_jdbc_source(
    spark: SparkSession,
    url: str,
    feed_table: str = "feed_actions",
    message_table: str = "message_actions",
    properties: Mapping[str, str] | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The feed and message tables from a database, typed like the file scans."""
    feed = read_jdbc_table(spark, url, feed_table, properties, first, last)
    messages = read_jdbc_table(spark, url, message_table, properties, first, last)
    return (
        conform(feed, FEED_SCHEMA, FEED_REQUIRED, feed_table),
        conform(messages, MESSAGE_SCHEMA, MESSAGE_REQUIRED, message_table),
    )
