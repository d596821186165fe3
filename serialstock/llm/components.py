"""Connected components of a large undirected graph, by repeated joins.

Alternates the large-star and small-star steps: each points every node's
neighbours at the smallest node known near it, until all edges lead straight to
the smallest node of their component. Minima are grouped sums that combine
before the shuffle and come back by a join, so a node with very many neighbours
never has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialstock.llm.texts import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest of a and all its neighbours."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _nearest(edges)
    return (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(linked.select("a", F.col("least").alias("b"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), where component is its smallest node.

    Self-links, repeats and either direction are allowed. An empty table gives
    an empty result.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    before, now = None, _state(edges)
    while now != before and now[0]:
        starred = _small_star(_large_star(edges).distinct()).where("a > b").distinct()
        edges = stored(starred, "links")
        before, now = now, _state(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
