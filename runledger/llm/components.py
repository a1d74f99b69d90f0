"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the links ``a``, ``b``.

    Each round hangs the larger neighbours of a node under its least one, then the smaller ones, until
    every node hangs under the least of its component. The number of rounds grows with the logarithm
    of the longest path. A node with many neighbours is summed up before rows are moved.
    """
    a, b = F.col("a"), F.col("b")
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = small.select(b.alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        edges = saved(edges.where(a != b).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
