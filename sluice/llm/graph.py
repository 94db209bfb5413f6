"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import materialise


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for nodes with an edge.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type. Each turn
    links all neighbours of a node to the smallest of them, first the larger
    neighbours and then the smaller ones, until every component is a star
    around its smallest node; the number of turns grows with the logarithm of
    a component's size. A node with very many neighbours is reduced by partial
    aggregation and joined by a shuffle that adaptive execution can split.
    A root itself has no row; null nodes and loops are ignored.
    """
    stars = materialise(edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = _fingerprint(stars)
    while before[0]:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        larger = materialise(larger)
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = materialise(smaller.union(least.select("node", F.col("least").alias("root"))).distinct())
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars
