"""Faunal provinces: groups of sites and genera with more links among them than chance would have it.

Sites and genera take turns. With the provinces of all genera given, each site moves to the province
where its genera exceed what chance would give it by most, and then each genus does the same with its
sites. No move depends on another of the same turn, so all are made at once, and no turn can lower the
modularity of the whole. Every turn is one join and one grouping of the links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.analysis import genus_of
from strata.session import fresh_path


def move(spark: SparkSession, links: DataFrame, side: str, other: str, placed: DataFrame, provinces: int) -> tuple[DataFrame, float]:
    """The best province of every node of `side`, given those of `other`; and the modularity then.

    Placed nodes have columns name, province, links (all of the node's) and inside (those within its province).
    """
    sizes = {r["province"]: r["links"] for r in placed.groupBy("province").agg(F.sum("links").alias("links")).collect()}
    total = sum(sizes.values()) or 1
    own = links.join(placed.select(F.col("name").alias(other), "province"), other)
    counts = own.groupBy(F.col(side).alias("name")).agg(
        F.count("*").alias("links"), *[F.count(F.when(F.col("province") == k, 1)).alias(f"in_{k}") for k in range(provinces)])

    def excess(k: int) -> Column:
        return F.struct((F.col(f"in_{k}") - F.col("links") * F.lit(sizes.get(k, 0) / total)).alias("excess"),
                        F.lit(-k).alias("first"), F.col(f"in_{k}").alias("inside"))

    best = counts.select("name", "links", F.greatest(*map(excess, range(provinces))).alias("best"))
    path = fresh_path(spark, "provinces")
    best.select("name", (-F.col("best.first")).cast("long").alias("province"), "links", "best.inside").write.parquet(path)
    moved = spark.read.parquet(path)
    parts = moved.groupBy("province").agg(F.sum("links").alias("links"), F.sum("inside").alias("inside")).collect()
    return moved, sum(r["inside"] / total - r["links"] * sizes.get(r["province"], 0) / total ** 2 for r in parts)


def faunal_provinces(spark: SparkSession, occurrences: DataFrame, provinces: int = 8, gain: float = 1e-4) -> DataFrame:
    """The province of every site and genus: kind, name, province.

    There are at most `provinces` of them. Turns go on until a pair of them adds less than `gain` to the
    modularity.
    """
    path = fresh_path(spark, "site-genera")
    (occurrences.where(F.col("cid").isNotNull() & F.col("tna").isNotNull())
     .select(F.col("cid").alias("site"), genus_of(F.col("tna")).alias("genus")).distinct().write.parquet(path))
    links = spark.read.parquet(path)
    genera = links.groupBy(F.col("genus").alias("name")).agg(F.count("*").alias("links")).withColumn(
        "province", F.pmod(F.xxhash64("name"), F.lit(provinces)))
    before = -1.0
    while True:
        sites, _ = move(spark, links, "site", "genus", genera, provinces)
        genera, reached = move(spark, links, "genus", "site", sites, provinces)
        if reached - before < gain:
            break
        before = reached
    return sites.select(F.lit("site").alias("kind"), "name", "province").unionByName(
        genera.select(F.lit("genus").alias("kind"), "name", "province"))
