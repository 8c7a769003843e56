"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.runtime import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (``a``, ``b``); the component is its smallest node.

    Alternates two steps until nothing changes: every node points its larger neighbours at the
    smallest node it knows, then its smaller ones.  Paths shorten as by doubling, so the
    number of passes grows with the logarithm of the longest chain.  Each pass is written to the
    shared checkpoint folder; a hub's edges are aggregated, never gathered.
    """
    links = reliable_checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .where("a <> b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        links = reliable_checkpoint(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
