"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _lowest_neighbour(both).select("u", F.least("u", "low").alias("low"))
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = _lowest_neighbour(edges)
    return (edges.join(low, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(low.select("u", F.col("low").alias("v"))).distinct())


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component: columns ``u`` and ``root``.

    ``edges`` has columns ``u`` and ``v``; direction, repeats and self-loops do
    not matter, and nodes without an edge do not appear. Every round replaces
    edges by shorter ones (a large star, then a small star) until all point at
    a root, in a number of rounds that grows with the logarithm of the longest
    path. Minima are combined before each shuffle, so a node with very many
    neighbours is reduced in every task.
    """
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("u", F.col("v").alias("root"))
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
