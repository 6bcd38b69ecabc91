"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptledger.llm.staging import staged


def _linked_to_lowest_around(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours linked to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    around = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _linked_to_lowest_below(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours linked to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    smaller = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.union(lowest.select("a", F.col("low").alias("b")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour and no larger one, or only larger ones."""
    ends = edges.selectExpr("a AS node", "1 AS below", "0 AS above").union(edges.selectExpr("b", "0", "1"))
    around = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return around.where("below > 1 OR below = 1 AND above = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component`` for every node with an edge.

    ``edges`` has columns ``a`` and ``b``; loops and repeats are harmless. Steps alternate: one links every
    node's larger neighbours to the smallest node around it, the next its smaller ones, until the graph is a set
    of stars; the number of steps grows with the logarithm of the longest chain, and stars need none. Steps are
    written to the shared folder, and only minima by node are grouped, so a node with very many edges is no burden.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = staged(edges, "edges")
    steps = cycle([_linked_to_lowest_around, _linked_to_lowest_below])
    while not _are_stars(edges):
        edges = staged(next(steps)(edges).where("a != b").distinct(), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
