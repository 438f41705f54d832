"""Connected components of a graph of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.scratch import write_and_reread


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node that is not the smallest of its component: ``node, component``.

    ``component`` is the smallest node reachable. Each round ties every node's
    larger neighbours to its smallest one, then its smaller neighbours likewise
    (the alternating large-star and small-star steps), which shortens paths by
    half at least, so rounds grow with the logarithm of the longest chain. It
    ends when a round changes nothing. The smallest neighbours are written before
    the edges join them, as Spark splits a node with very many edges only in a
    join of plain tables.
    """
    edges = write_and_reread(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component")).distinct())
    before = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())
        if state == before:
            return edges
        before = state
        edges = write_and_reread(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", F.col("component").alias("next")).union(
        edges.select(F.col("component"), F.col("node")))
    lowest = write_and_reread(both.groupBy(F.col("node").alias("centre")).agg(F.min("next").alias("lowest")))
    return (both.join(lowest, F.col("node") == F.col("centre")).where(F.col("next") > F.col("node"))
            .select(F.col("next").alias("node"), F.least("lowest", "node").alias("component")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    edges = write_and_reread(edges)
    lowest = write_and_reread(edges.groupBy(F.col("node").alias("centre")).agg(F.min("component").alias("lowest")))
    moved = (edges.join(lowest, F.col("node") == F.col("centre")).where(F.col("component") != F.col("lowest"))
             .select(F.col("component").alias("node"), F.col("lowest").alias("component")))
    return moved.union(lowest).distinct()
