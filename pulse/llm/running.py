"""Running totals over large groups, without a group ever meeting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of each group that are summed side by side.
SLICES = 4096


def running_total(
    rows: DataFrame,
    groups: list[str],
    order: Column,
    value: Column,
    ties: list[str],
    slices: int = SLICES,
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows that come earlier in the group.

    ``order`` is a 64-bit hash, so the order is random but fixed; ``ties`` break it where
    hashes are equal.  Each group is cut into slices by the hash's highest bits.  The
    slices' sums, at most ``slices`` rows for each group, are added up first, and then
    each slice adds its own rows to what comes before it.
    """
    width = (1 << 64) // slices
    sliced = rows.withColumn("_order", order).withColumn("_value", value)
    sliced = sliced.withColumn("_slice", F.floor(F.col("_order") / width))
    of_group = Window.partitionBy(*groups).orderBy("_slice")
    sums = sliced.groupBy(*groups, "_slice").agg(F.sum("_value").alias("_sum"))
    sums = sums.withColumn("_earlier", F.sum("_sum").over(of_group) - F.col("_sum")).drop("_sum")
    sums = sums.select(*(F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)), F.col("_slice").alias("_s"), "_earlier")
    in_slice = Window.partitionBy(*groups, "_slice").orderBy("_order", *ties)
    own = F.sum("_value").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_value")
    same = F.col("_slice") == F.col("_s")
    for i, group in enumerate(groups):
        same = same & F.col(group).eqNullSafe(F.col(f"_g{i}"))
    return (
        sliced.withColumn("_own", own)
        .join(sums, same)
        .withColumn("before", F.col("_earlier") + F.col("_own"))
        .select(*rows.columns, "before")
    )
