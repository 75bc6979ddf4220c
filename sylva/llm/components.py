"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sylva.session import cut_lineage


def _pairs(edges: DataFrame) -> DataFrame:
    both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return both.where("a <> b").distinct()


def _unsettled(edges: DataFrame) -> DataFrame:
    """Nodes that hang on two others, or on one while others hang on them."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    return roles.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs + holds > 1 and hangs > 0")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``edges`` has bigint columns a and b, in any order, with repeats and self-links allowed.
    Returns (node, component) for nodes with a link to another node, the smallest included.

    Alternates two steps until every node hangs on one root: hang each node's larger neighbours
    on its smallest neighbour, then its smaller neighbours. Both need only minima per node and a
    join, so a node with very many links is never gathered; rounds grow with the logarithm of
    the size.
    """
    edges = cut_lineage(_pairs(edges), "links")
    while not _unsettled(edges).isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = _pairs(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select("b", "low").unionByName(low.select(F.col("a").alias("b"), "low"))
        edges = cut_lineage(_pairs(small.toDF("a", "b")), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
