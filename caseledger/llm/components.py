"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caseledger.session import checkpoint_root


def _nearest(edges: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _stars(edges: DataFrame) -> DataFrame:
    """One round in which neighbours of a node move to its smallest neighbour:
    first the larger ones, then the smaller ones. Edges go from larger to smaller."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .distinct())
    nearest = _nearest(large)
    return (large.join(nearest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(nearest.select("a", F.col("m").alias("b"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) to (node, component), where a component is named by its
    smallest node. Nodes without an edge to another are left out. The number of
    rounds grows with the logarithm of the longest path."""
    checkpoint_root(edges.sparkSession)
    turned = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = turned.filter("a > b").distinct().checkpoint(), None
    while True:
        # Finished when every node has one edge, and none leads to a node that has one.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = _stars(now).checkpoint()
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(now.select("b", "b").distinct())
