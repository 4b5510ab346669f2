"""Deal records out to weighted shards by rendezvous hashing.

Every shard bids for every record with a number made from the record's key, the shard's
number and its weight, and the highest bid wins.  A record's shard follows from its key
and the shards alone.  A new shard only takes the records that it now bids highest for,
and a record moves nowhere else; a shard gets its share of records by weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.llm.running import running_total

SHARDS = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number, from 0, of a record with this key; null keys share one shard.

    ``weights`` has one positive number for each shard.
    """

    def bid(shard: int, weight: float) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (chance + 0.5) / float(1 << 53)
        # At equal bids the lower number wins.
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("bid"), F.lit(-shard).alias("s"))

    bids = [bid(shard, weight) for shard, weight in enumerate(weights)]
    return -(F.greatest(*bids) if len(bids) > 1 else bids[0])["s"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every record.

    Slots number a shard's records from 0 without gaps, in an order that looks random but
    is the same each time.  Repeated keys go to the same shard, each in a slot of its own.
    Columns of ``docs`` that are named ``shard`` or ``slot`` are replaced.
    """
    # Numbered names, so that no column clashes with those added on the way.
    own = {name: f"column{i}" for i, name in enumerate(docs.columns) if name.lower() not in ("shard", "slot")}
    placed = docs.select(
        F.col(id_column).alias("key"),
        rendezvous_shard(F.col(id_column), weights).alias("shard"),
        *(F.col(f"`{name}`").alias(number) for name, number in own.items()),
    )
    numbered = running_total(placed, ["shard"], F.xxhash64("key"), F.lit(1).cast("long"), ties=["key"])
    columns = (F.col(number).alias(name) for name, number in own.items())
    return numbered.select(*columns, "shard", F.col("before").alias("slot"))
