"""Connected components of a graph given as a table of links.

The links are rewired until every node points at the smallest node of its
component: each node first hands its larger neighbours to the smallest node it
knows, then its smaller ones.  The number of rounds grows with the logarithm of
the longest path.  No round gathers a node's neighbours in one place: minima are
combined before the shuffle, and the joins can be split where a node has very
many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.functions.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it can reach.

    ``links`` has two columns of one orderable type; their order, repeated links
    and links of a node to itself don't matter, and links with a null are
    ignored.  Returns ``(node, component)`` with one row for each node that has a
    link to another node.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    links = materialize(links.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = _state(links)
    while state[0]:
        links = materialize(_hand_over_smaller(_hand_over_larger(links)))
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionAll(roots)


def _state(links: DataFrame) -> tuple[int, int | None]:
    """Count and checksum: equal before and after a round that changed nothing."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())


def _hand_over_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it knows, itself included."""
    both = links.unionAll(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("least"))
    larger = links.select(F.col("to").alias("node"), F.col("node").alias("larger"))
    return (
        larger.join(smallest, "node")
        .select(F.col("larger").alias("node"), F.least("node", "least").alias("to"))
        .distinct()
    )


def _hand_over_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = links.join(smallest, "node").where(F.col("to") != F.col("least"))
    return (
        moved.select(F.col("to").alias("node"), F.col("least").alias("to"))
        .unionAll(smallest.select("node", F.col("least").alias("to")))
        .distinct()
    )
