"""Aggregates kept current by storing one small table for each batch of events.

A store is a Parquet table partitioned by the stream that a batch came from and by the
batch's number.  Merging a batch writes its partition by dynamic partition overwrite, so a
replayed batch replaces itself and leaves all others alone, and a write that stops midway
changes nothing.  Readers combine what the batches hold for each key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partition columns; no store has data columns of these names.
STREAM, BATCH = "from_stream", "from_batch"


class BatchStore:
    """A table with the columns ``schema`` and one row for each ``key``.

    ``combine`` maps each value column to the aggregate that puts the batches' values
    together, for example ``{"total": F.sum}``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        combine: Mapping[str, Callable[[Column], Column]],
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = list(key)
        self.combine = dict(combine)

    def merge(self, rows: DataFrame, batch_id: int, stream: str = "") -> None:
        """Store a batch's rows, in place of those that were stored for it before.

        Batches are numbered by each ``stream`` on its own.
        """
        tagged = rows.withColumn(STREAM, F.lit(stream or "all")).withColumn(BATCH, F.lit(int(batch_id)))
        writer = tagged.write.partitionBy(STREAM, BATCH).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.root)

    def read(self) -> DataFrame:
        """The current rows.  Filters on the key reach the stored files."""
        stored = self.spark.read.schema(f"{self.schema}, {STREAM} string, {BATCH} long").parquet(self.root)
        stored = stored.drop(STREAM, BATCH)
        if not self.combine:
            return stored.distinct()
        aggregates = [fn(F.col(c)).alias(c) for c, fn in self.combine.items()]
        return stored.groupBy(*self.key).agg(*aggregates)
