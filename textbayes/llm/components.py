"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.tables import saved


def _shape(links: DataFrame) -> tuple:
    """A count and an order-free checksum, which tell whether a round changed anything."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b): the smallest node it can reach.

    Each round hangs a node's larger neighbours onto its smallest one, then does the same for the
    smaller neighbours, so every component shrinks to a star in a number of rounds that grows with
    the logarithm of its size. Minima are combined before the shuffle, and each round's links are
    written, so a lost executor repeats one round at most. The minima are written too: a node with very
    many neighbours then meets its minimum in a plain join, which Spark can split over many tasks. Rows
    with a null end are left out.
    """
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    nodes = ends.where("node = component").select("node", "component")
    current = saved(ends.where("node > component").distinct(), "links")
    before = _shape(current)
    while before[0]:
        both = current.union(current.select("component", "node"))
        least = saved(both.groupBy("node").agg(F.min("component").alias("low")), "minima")
        large = (
            both.join(least, "node")
            .where("component > node")
            .select(F.col("component").alias("node"), F.least("low", "node").alias("component"))
            .distinct()
        )
        large = saved(large, "links")
        least = saved(large.groupBy("node").agg(F.min("component").alias("low")), "minima")
        small = large.join(least, "node").where("component > low")
        small = small.select(F.col("component").alias("node"), F.col("low").alias("component"))
        current = saved(small.union(least).distinct(), "links")
        after = _shape(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("component").alias("node"), "component")
    return current.union(roots).union(nodes).groupBy("node").agg(F.min("component").alias("component"))
