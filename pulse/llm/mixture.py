"""Mix document sources to target weights.

How many words each source gives follows from its weight: the whole mixture is shared
out by weight, a source stops at ``max_repeats`` times its own size, and the others
share what is left over.

Every source's documents are put in a random order and cut into blocks of about equal
numbers of words.  A source's target is a whole number of such blocks, its quota.  A
splitting tree deals the quotas out to the output shards: the root holds all quotas, and
every node draws from a multivariate hypergeometric distribution how many blocks of each
source go left, exactly as if all blocks were shuffled and cut in the middle.  So shards
have equal numbers of blocks and a random mixture each, no quota is missed, and only
counts are moved, never documents.  The blocks of a source are permuted, and each shard
takes its own run of them.

All of it runs as DataFrame operations.  The tables of quotas and blocks have a size that
is set by the numbers of sources, shards and blocks, not by the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.storage import materialize
from pulse.llm.row_keys import row_key
from pulse.llm.running import running_total
from pulse.llm.words import word_count

WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mixture, as a multiple of all words.
TOTAL = 1.5
MAX_REPEATS = 2
SHARDS = 16
#: Blocks that the whole mixture is cut into at least, for each output shard.
BLOCKS_PER_SHARD = 512
#: Blocks that are taken at least from each source that isn't used up.
BLOCKS_PER_SOURCE = 64
#: Blocks, or sources, whose table is still sent to every executor.
MOST_BROADCAST = 1_000_000
#: Sources, or ranges of sources, that blocks are drawn from one after the other.
FAN_OUT = 1024


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total: float = TOTAL,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Add to ``(source, source_size)`` the words that the mixture takes from each source.

    ``weights`` are given to the sources by code point order, null last, over and over.
    The target is the source's share of ``total`` times all words, or ``max_repeats``
    times its size if that is less; what it can't give is shared by the others in turn.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    weighted = sizes.withColumn(
        "weight", F.element_at(F.lit(list(map(float, weights))), (place % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources that reach their limit first come first; all before the first one that
    # doesn't reach it are at their limit, and it and the others share the rest.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    left = (
        F.lit(float(total)) * F.sum("source_size").over(everyone)
        - F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    )
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = F.coalesce(left, F.lit(float(total)) * F.sum("source_size").over(everyone)) / weight_left
    ranked = weighted.withColumn("level", level).withColumn(
        "limited", F.col("level") * F.col("weight") >= F.col("most")
    )
    # Levels fall from the first source below its limit on, so the highest is that one's.
    shared = F.max(F.when(~F.col("limited"), F.col("level"))).over(everyone)
    return ranked.withColumn(
        "target", F.when(F.col("limited"), F.col("most")).otherwise(shared * F.col("weight"))
    ).select("source", "source_size", "target")


def hypergeometric(good: Column, total: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` items, taken at random from ``total``, are among the ``good`` ones.

    The value at which the distribution function passes ``uniform``, from 0 to 1.  Terms
    beyond nine standard deviations are too small to count.
    """
    least = F.greatest(F.lit(0), draws - (total - good))
    most = F.least(good, draws)
    size = F.greatest(total, F.lit(1))
    mean = draws * good / size
    reach = 9 * F.sqrt(mean * (1 - good / size)) + 9
    low = F.greatest(least, F.floor(mean - reach)).cast("long")
    high = F.least(most, F.ceil(mean + reach)).cast("long")
    bad = total - good

    def scan(count):
        """Go through the values from ``low`` to ``high``, each weight made from the one before."""
        return F.aggregate(
            F.sequence(low, F.greatest(low, high)),
            F.struct(F.lit(1.0).alias("next"), F.lit(0.0).alias("sum"), F.lit(0).alias("below")),
            lambda s, k: F.struct(
                (
                    s["next"] * (good - k) * (draws - k) / ((k + 1.0) * (bad - draws + k + 1.0))
                ).alias("next"),
                (s["sum"] + s["next"]).alias("sum"),
                (s["below"] + count(s["sum"] + s["next"])).alias("below"),
            ),
        )

    everything = F.array(scan(lambda _: F.lit(0))["sum"])
    below = F.element_at(
        F.transform(
            everything,
            lambda total: scan(lambda x: F.when(x < uniform * total, 1).otherwise(0))["below"],
        ),
        1,
    )
    return F.least(high, low + below)


def shard_quotas(quotas: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal block quotas out to shards through the splitting tree.

    ``quotas`` has ``(source_number, quota)``.  Returns ``(source_number, shard, blocks)``
    for shards 0 to ``shards`` - 1: quotas are met exactly, and the shards' sums are at
    most one apart.
    """
    nodes = quotas.select(
        "source_number",
        F.col("quota").cast("long").alias("blocks"),
        F.lit(0).alias("first"),
        F.lit(shards).alias("shards"),
    )
    last, levels = quotas.agg(F.max("source_number")).first()[0] or 0, 1
    while FAN_OUT**levels <= last:
        levels += 1
    while shards > 1:
        nodes = _split(nodes, seed, levels)
        # With several levels the nodes are read more than once.
        nodes = materialize(nodes) if levels > 1 else nodes
        shards = (shards + 1) // 2
    return materialize(nodes.select("source_number", F.col("first").alias("shard"), "blocks"))


def _split(nodes: DataFrame, seed: int, levels: int) -> DataFrame:
    """Split every node of the tree that has several shards into two.

    How many of a node's blocks go left is drawn for wide ranges of sources first, then for
    the narrower ranges within each, and at the last level for single sources, so that no
    row ever holds more than ``FAN_OUT`` of them.
    """
    node = ["first", "shards"]
    left_shards = F.floor((F.col("shards") + 1) / 2).cast("int")
    base, extra = F.floor(F.col("total") / F.col("shards")), F.col("total") % F.col("shards")
    room = (base * left_shards + F.least(extra, left_shards)).cast("long")
    drawn = None
    for level in reversed(range(levels)):
        part = F.floor(F.col("source_number") / FAN_OUT**level).cast("int")
        parts = nodes.select(*node, part.alias("part"), "blocks")
        if level:
            parts = parts.groupBy(*node, "part").agg(F.sum("blocks").alias("blocks"))
        held = parts.groupBy(*node, F.floor(F.col("part") / FAN_OUT).cast("int").alias("range")).agg(
            F.sort_array(F.collect_list(F.struct("part", "blocks"))).alias("parts"),
            F.sum("blocks").alias("total"),
        )
        if drawn is None:
            held = held.withColumn("room", room)
        else:
            above = drawn.select(*node, F.col("part").alias("range"), F.col("left").alias("room"))
            held = held.join(above, [*node, "range"])
        drawn = _draw_parts(held, F.xxhash64(F.lit(seed), F.lit(level), *node))
    left = F.struct(F.col("first"), left_shards.alias("shards"), F.col("left").alias("blocks"))
    right = F.struct(
        (F.col("first") + left_shards).alias("first"),
        (F.col("shards") - left_shards).alias("shards"),
        F.col("right").alias("blocks"),
    )
    return drawn.select(
        F.col("part").alias("source_number"),
        F.inline(F.when(F.col("shards") > 1, F.array(left, right)).otherwise(F.array(left))),
    )


def _draw_parts(held: DataFrame, chance: Column) -> DataFrame:
    """Draw ``room`` of each row's blocks: how many of each part go ``left``, and how many ``right``.

    Parts are drawn one by one: given what earlier ones have sent left, the next one's
    number is hypergeometric.
    """
    start = F.struct(
        F.col("total").alias("total"),
        F.col("room").alias("room"),
        F.array().cast("array<struct<part:int,left:bigint,right:bigint>>").alias("done"),
    )

    def draw(state: Column, one: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("chance", one["part"]), 11)
        uniform = (bits + 0.5) / float(1 << 53)
        left = hypergeometric(one["blocks"], state["total"], state["room"], uniform)
        # The draw is made once and then used three times.
        return F.element_at(
            F.transform(
                F.array(left),
                lambda n: F.struct(
                    (state["total"] - one["blocks"]).alias("total"),
                    (state["room"] - n).alias("room"),
                    F.array_append(
                        state["done"],
                        F.struct(
                            one["part"].alias("part"), n.alias("left"), (one["blocks"] - n).alias("right")
                        ),
                    ).alias("done"),
                ),
            ),
            1,
        )

    return held.withColumn("chance", chance).select(
        "first", "shards", F.inline(F.aggregate("parts", start, draw, lambda s: s["done"]))
    )


def plan_mixture(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = WEIGHTS,
    total: float = TOTAL,
    max_repeats: int = MAX_REPEATS,
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Decide for every document how often, and in which shards, the mixture takes it.

    Returns one row per row of ``docs``: the id, ``size`` (words), ``source_size``,
    ``target`` (words that the mixture is to take from the source) and ``draws``, an
    array with the shard of each copy taken, empty if the document is left out.  The same
    documents give the same plan.  Documents without words are never drawn; a null
    source is a source of its own.
    """
    sized = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
        )
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, total, max_repeats)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = F.sum("target").over(Window.partitionBy())
    # Sources at their limit are taken as a whole, so any number of blocks meets their target.
    shared = F.when(F.col("target") < F.col("source_size") * max_repeats, F.col("target"))
    smallest = F.min(shared).over(Window.partitionBy())
    block = F.greatest(
        F.lit(1.0), F.least(everything / (shards * BLOCKS_PER_SHARD), smallest / BLOCKS_PER_SOURCE)
    )
    # A source has the whole number of blocks nearest to that size, so that each pass
    # over it takes the same blocks.
    targets = materialize(
        targets.withColumn("source_number", F.row_number().over(by_name))
        .withColumn("in_source", F.greatest(F.lit(1), F.round(F.col("source_size") / block)).cast("long"))
        .withColumn(
            "quota",
            F.when(
                F.col("source_size") > 0,
                F.round(F.col("target") * F.col("in_source") / F.col("source_size")),
            )
            .otherwise(0)
            .cast("long"),
        )
    )
    placed = running_total(
        sized, ["source"], F.xxhash64(F.lit(seed), "id"), F.col("size"), ties=["id", "size"]
    )
    named = targets.withColumnRenamed("source", "of_source")
    sources, blocks = targets.agg(F.count(F.lit(1)), F.sum("quota")).first()
    # With very many sources these tables are too large for every executor to hold.
    named = F.broadcast(named) if sources <= MOST_BROADCAST else named
    middle = (F.col("before") + F.col("size") / 2) / F.col("source_size")
    blocked = placed.join(named, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "id",
        "size",
        "source_size",
        "target",
        "source_number",
        F.when(F.col("size") > 0, F.floor(middle * F.col("in_source"))).alias("block"),
    )
    drawn = _drawn_blocks(targets, shard_quotas(targets, shards, seed), seed)
    if (blocks or 0) <= MOST_BROADCAST:
        drawn = F.broadcast(drawn)
    return blocked.join(drawn, ["source_number", "block"], "left").select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        F.coalesce("draws", F.array().cast("array<int>")).alias("draws"),
    )


def _drawn_blocks(targets: DataFrame, dealt: DataFrame, seed: int) -> DataFrame:
    """``(source_number, block, draws)``: the shards that take each block of a source.

    Blocks are numbered in the source's random document order.  A quota takes blocks from
    the first on, once more from the first when all are taken; which of them go to which
    shard follows from a permutation.
    """
    taken = targets.where(F.col("quota") > 0).select(
        "source_number", "in_source", F.explode(F.sequence(F.lit(0).cast("long"), F.col("quota") - 1)).alias("turn")
    )
    shuffled = Window.partitionBy("source_number").orderBy(
        F.xxhash64(F.lit(seed + 1), "source_number", "turn"), "turn"
    )
    permuted = taken.withColumn("place", F.row_number().over(shuffled))
    by_shard = Window.partitionBy("source_number").orderBy("shard")
    runs = dealt.withColumn("last", F.sum("blocks").over(by_shard)).where(F.col("blocks") > 0)
    places = runs.select(
        "source_number",
        "shard",
        F.explode(F.sequence(F.col("last") - F.col("blocks") + 1, F.col("last"))).alias("place"),
    )
    return (
        permuted.join(places, ["source_number", "place"])
        .groupBy("source_number", (F.col("turn") % F.col("in_source")).alias("block"))
        .agg(F.sort_array(F.collect_list("shard")).alias("draws"))
    )


def mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
    shard_column: str = "shard",
    **options,
) -> DataFrame:
    """The mixture itself: the drawn documents with their shard, each as often as it is taken.

    Rows are shuffled within their shard.  Rows with a null or repeated id are drawn one by
    one, like any other.  A column of ``docs`` named like ``shard_column`` is replaced.  Takes
    the options of :func:`plan_mixture`.
    """
    # Numbered names, so that no column clashes with those added on the way.
    numbers = {name: f"column{i}" for i, name in enumerate(docs.columns)}
    own = [F.col(f"`{name}`").alias(number) for name, number in numbers.items()]
    keyed = docs.select(row_key(docs, id_column).alias("key"), *own)
    plan = plan_mixture(keyed, "key", numbers[text_column], numbers[source_column], seed=seed, **options)
    # Rows with equal contents share a key.  They are numbered, and each range of numbers
    # has its own draws.
    ranges = Window.partitionBy("key").orderBy("draws")
    drawn = (
        plan.groupBy("key", "draws")
        .agg(F.count("*").alias("rows"))
        .withColumn("last", F.sum("rows").over(ranges))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("last", "draws"))).alias("ranges"))
        .where(F.exists("ranges", lambda r: F.size(r["draws"]) > 0))
    )
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    numbered = keyed.join(drawn, "key").withColumn("number", number)
    draws = F.filter("ranges", lambda r: r["last"] >= F.col("number"))[0]["draws"]
    copies = numbered.select("key", "number", *numbers.values(), F.posexplode(draws).alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed + 2), "key", "number", "copy")
    named = [F.col(number).alias(name) for name, number in numbers.items() if name.lower() != shard_column.lower()]
    return (
        copies.repartition("shard", F.pmod(order, F.lit(64)))
        .sortWithinPartitions("shard", order)
        .select(*named, F.col("shard").alias(shard_column))
    )
