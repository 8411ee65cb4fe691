"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph with links (a, b): columns node, component (its smallest node).

    Each round links every larger neighbour of a node to the smallest node around it, then does the
    same for smaller neighbours, until every component is a star around its smallest node. That
    takes a number of rounds near the logarithm of the longest chain. Nodes without a link to
    another node are absent.
    """
    work_dir(links.sparkSession)  # sets the checkpoint folder

    def least_around(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))

    def digest(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before, now = None, digest(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(least_around(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = least_around(large)
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        before, now = now, digest(links)
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
