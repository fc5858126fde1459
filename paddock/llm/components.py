"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paddock.llm.stage import staged


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns a and b, in any direction, repeated or not.  Returns node and root for
    every node in a link.  Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour.  Only minima are
    gathered per node, so a node may have any number of neighbours.
    """
    edges = staged(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = staged(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
                       .unionByName(smaller.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
