"""Event streams read from folders that receive new Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulse.operators.events import activity_events_union
from pulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA


def event_stream(
    spark: SparkSession,
    feed_location: str,
    message_location: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Both event tables as one app-tagged stream.

    Files are read in arrival order with the tables' declared schemas;
    ``files_per_trigger`` bounds how many new files of each table a
    micro-batch takes.
    """

    def read(location: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
        return reader.parquet(location)

    return activity_events_union(read(feed_location, FEED_SCHEMA), read(message_location, MESSAGE_SCHEMA))
