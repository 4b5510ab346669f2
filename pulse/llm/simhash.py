"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of the document's word shingles, so documents that share most shingles
differ in few bits.  Fingerprints link at ``max_distance`` differing bits or fewer.

Links are found by multi-index hashing.  Fingerprints are cut into segments, and a
table holds each fingerprint under the value of each of its segments.  Two linked
fingerprints agree in at least one segment up to a small number of bits, so it is
enough to look up the small Hamming ball around each segment's value and to compare
the complete fingerprints of the matches.  The number of segments follows the number
of fingerprints, which keeps the table's buckets small at any size.

A bucket can still be crowded where thousands of documents are near copies of each
other.  Comparing all pairs in there would cost the square of their number.  Their
fingerprints are linked through the points half-way between them instead: every
fingerprint is listed under each point of the ball of half the distance around it,
and all that share a point are within the full distance of each other, so one link
from each to the smallest of them joins exactly the right ones.
"""

from __future__ import annotations

import math
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.functions.storage import materialize
from pulse.llm.components import connected_components
from pulse.llm.words import each_utf8, lower_ascii

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints in one bucket that are still compared pair by pair.
CROWDED = 128
#: Hashes whose bits are counted at once, which bounds the memory of a long text.
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of one text; 0 for a text without words.

    A text of fewer words than a shingle counts as one shingle.
    """
    words = lower_ascii(text or b"").split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[shingle_words:] or starts[-1:]
    shingles = map(joined.__getitem__, map(slice, starts, (end - 1 for end in ends)))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype("<u8"), len(ends)
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of the SimHash fingerprints of a text column, as signed 64-bit integers."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in each_utf8(texts)], pa.int64())

    return of(text)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id under its own name, ``fingerprint``
    (signed integer) and ``component_id``, the smallest id of the group, which is the
    document's own where it has no near copy.  Null and blank texts have fingerprint 0
    and link like any other.  Rows with a null id belong to their group but never name
    it; a group without any id has a null ``component_id``.
    """
    spark = docs.sparkSession
    rows = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            fingerprints(F.col(text_column), shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    if distinct.isEmpty():
        groups = spark.createDataFrame([], "fingerprint long, component long")
    else:
        groups = connected_components(link(distinct.select("fingerprint"), max_distance))
        groups = groups.withColumnRenamed("node", "fingerprint")
    # Only a few fingerprints have a group of several; the others name themselves.
    named = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = materialize(named)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.select("fingerprint", "component").join(smallest, "component")
    return rows.join(ids.drop("component"), "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def link(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits.

    ``distinct`` has one column, ``fingerprint``, without repeats.  Outside crowded
    buckets every such pair is returned.  In crowded ones the returned links connect
    the same fingerprints, each link being within the distance.
    """
    count = distinct.count()
    segments = segment_widths(count)
    table = distinct.select(
        "fingerprint", F.explode(_ball_keys(segments, [0] * len(segments))).alias("key")
    )
    sizes = table.groupBy("key").agg(F.count("*").alias("size"))
    crowded = materialize(sizes.where(F.col("size") > CROWDED).select("key"))
    probes = distinct.select(
        "fingerprint", F.explode(_ball_keys(segments, radii(len(segments), max_distance))).alias("key")
    )
    sparse = table.join(crowded, "key", "left_anti").withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = probes.withColumnRenamed("fingerprint", "a").join(sparse, "key")
    pairs = pairs.where((F.col("a") != F.col("b")) & near).select("a", "b")
    if crowded.isEmpty():
        return pairs
    members = table.join(crowded, "key", "left_semi").select("fingerprint").distinct()
    return pairs.unionAll(_link_through_midpoints(materialize(members), max_distance))


def segment_widths(count: int) -> list[int]:
    """Bits of each segment: about as many as it takes to number the fingerprints."""
    parts = min(BITS // 8, max(2, round(BITS / max(1.0, math.log2(max(2, count))))))
    return [BITS // parts + (i < BITS % parts) for i in range(parts)]


def radii(segments: int, max_distance: int) -> list[int]:
    """Radius to search in each segment so that no linked pair is missed; -1: none.

    If every segment differed in more bits than its radius, the whole fingerprints
    would differ in more than ``max_distance`` bits.
    """
    whole, rest = divmod(max_distance, segments)
    return [whole if i <= rest else whole - 1 for i in range(segments)]


def _masks(width: int, radius: int) -> list[int]:
    """All values of ``width`` bits with at most ``radius`` ones."""
    return [
        sum(1 << bit for bit in ones)
        for size in range(radius + 1)
        for ones in combinations(range(width), size)
    ]


def _ball_keys(widths: list[int], radius: list[int]) -> Column:
    """Array of table keys within each segment's radius of the fingerprint's segments."""
    found, shift = [], 0
    for i, (width, most) in enumerate(zip(widths, radius, strict=True)):
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1))
        own = value.bitwiseOR(F.lit(i << 40))
        found += [own.bitwiseXOR(F.lit(mask)) for mask in _masks(width, most)]
        shift += width
    return F.array(*found)


def _link_through_midpoints(members: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within the distance, at a cost that grows only with their number."""
    inner, outer = max_distance // 2, (max_distance + 1) // 2
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in _masks(BITS, outer)]
    near = len(_masks(BITS, inner))
    points = members.select("fingerprint", F.posexplode(F.lit(masks)).alias("at", "mask")).select(
        "fingerprint",
        (F.col("at") < near).alias("inside"),
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point"),
    )
    smallest = points.groupBy("point").agg(
        F.min(F.when(F.col("inside"), F.col("fingerprint"))).alias("b"), F.count("*").alias("size")
    )
    shared = smallest.where((F.col("size") > 1) & F.col("b").isNotNull()).select("point", "b")
    return (
        points.join(shared, "point")
        .where(F.col("fingerprint") != F.col("b"))
        .select(F.col("fingerprint").alias("a"), "b")
        .distinct()
    )
