"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logshelf.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each node can reach: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``; direction and repeats don't matter, and null ends are
    left out. Nodes that no link joins to another don't appear. Each round points the larger
    neighbours of every node, then the smaller ones, at the least neighbour (the large-star and
    small-star steps), until every component is a star around its least node; the number of rounds
    grows with the logarithm of the longest path. A round only takes minima per node and joins them
    back, so a node with very many links is pre-aggregated and its join can be split.
    """
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = scratch.save(ordered.distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        after = scratch.save(_small_star(_large_star(edges)), "links")
        scratch.drop(edges)
        edges = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's least neighbour (or itself)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    # A node's larger neighbours are the ``a`` of links whose ``b`` is the node.
    joined = edges.join(least.select(F.col("a").alias("b"), "least"), "b", "left")
    return joined.select("a", F.coalesce("least", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a")
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").union(
        least.select("a", "least")).distinct()
