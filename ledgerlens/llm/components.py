"""Connected components of a graph of any size, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest of itself and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return stored(least.select("a", F.least("a", "least").alias("least")), "least_neighbours")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, from pairs ``a``, ``b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest that it knows.  Either
    keeps components whole and never adds links, and the number of rounds grows
    with the logarithm of the longest path.  Each round starts from stored files.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_least_neighbours(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(larger.distinct(), "links")
        smaller = links.join(_least_neighbours(links), "a")  # here b is always the smaller one
        smaller = smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        links = stored(smaller.select("x.*").where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("a")).distinct()
    return links.unionByName(roots.withColumn("b", F.col("a"))).select(F.col("a").alias("node"), F.col("b").alias("component"))
