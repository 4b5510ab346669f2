"""How many users the audiences of apps and traffic sources share.

Each day's audiences are stored as Theta sketches, which can be united and intersected.  Any
range of dates is then answered from its days' sketches, without reading the events again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulse.functions.dates import as_date
from pulse.operators.events import user_events

#: Logarithm of a sketch's number of entries: half a megabyte at most, and a standard error
#: of 0.4% of the users in either audience.
SKETCH_SIZE = 16


def store_audiences(
    feed: DataFrame, messages: DataFrame, root: str, first: dt.date | None = None, last: dt.date | None = None
) -> None:
    """Store a sketch of each app's and source's users for each day, in place of the day's old ones."""
    sketch = F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("sketch")
    days = user_events(feed, messages, first, last).groupBy("date", "app", "source").agg(sketch)
    writer = days.write.partitionBy("date").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(root)


def audience_overlap(spark: SparkSession, root: str, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Sizes and common users of all pairs of audiences of a range of dates, both ends included.

    An audience is the users of one app and source, a null source being one of its own.  The
    numbers are estimates.  Only the stored sketches of these dates are read.
    """
    first, last = as_date(from_date), as_date(to_date)
    stored = spark.read.schema("app string, source string, sketch binary, date date").parquet(root)
    audiences = (
        stored.where(F.col("date").between(F.lit(first), F.lit(last)))
        .groupBy("app", "source")
        .agg(F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch"))
    )
    # One row for each app and source; numbered so that an audience isn't paired with itself.
    listed = audiences.agg(F.collect_list(F.struct("app", "source", "sketch")).alias("all"))
    pairs = (
        listed.select("all", F.posexplode("all").alias("i", "a"))
        .select("i", "a", F.posexplode("all").alias("j", "b"))
        .where(F.col("i") != F.col("j"))
    )
    return pairs.select(
        F.lit(first).alias("from_date"),
        F.lit(last).alias("to_date"),
        F.col("a.app").alias("app"),
        F.col("a.source").alias("source"),
        F.col("b.app").alias("other_app"),
        F.col("b.source").alias("other_source"),
        F.theta_sketch_estimate("a.sketch").alias("users"),
        F.theta_sketch_estimate("b.sketch").alias("other_users"),
        F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch")).alias("shared_users"),
    )
