"""Following parent (or senior-name) links to the end of each chain, with loop detection.

Each start node walks its chain one link per round. A round is one join of the walking
frontier with the link table; finished walks are written out and the frontier is
checkpointed, so the plan does not grow with the number of rounds. The number of rounds is
the length of the longest chain; no walk is ever cut short.

Late rounds funnel most walkers onto a few top-level nodes (many species share one phylum);
the link table has one row per node, so adaptive execution either broadcasts it after
measuring it or splits the skewed frontier partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_path

ROOT, MISSING, CYCLE = "root", "missing", "cycle"


def follow_links(spark: SparkSession, links: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Walk from every start node along `next` until the chain ends.

    `links` has one row per node: (node string, next string), `next` NULL at a chain's end.
    Returns one row per start: start, last (the last node reached that is in `links`), steps
    (links followed to it), path (nodes from start to last), stop ('root' when last has no
    next, 'missing' when its next is not a node, 'cycle' when its next is already on the path).
    """
    known = links.select(F.col("node").alias("_k"))
    table = (links.join(known, links["next"] == known["_k"], "left")
             .select(F.col("node").alias("current"), "next", F.col("_k").isNotNull().alias("next_known")))
    begin = (starts if starts is not None else links.select("node")).select(
        F.col("node").alias("start"), F.col("node").alias("current"),
        F.array(F.col("node")).alias("path"), F.lit(0).cast("long").alias("steps"))
    finished = fresh_path(spark, "walks")
    frontier = begin
    while True:
        step = frontier.join(table, "current", "inner")
        stop = (F.when(F.col("next").isNull(), F.lit(ROOT))
                .when(~F.col("next_known"), F.lit(MISSING))
                .when(F.array_contains("path", F.col("next")), F.lit(CYCLE)))
        step = step.withColumn("stop", stop).checkpoint()
        (step.where(F.col("stop").isNotNull())
         .select("start", F.col("current").alias("last"), "steps", "path", "stop")
         .write.mode("append").parquet(finished))
        frontier = step.where(F.col("stop").isNull()).select(
            "start", F.col("next").alias("current"), F.array_append("path", F.col("next")).alias("path"),
            (F.col("steps") + 1).alias("steps"))
        if frontier.isEmpty():
            break
    return spark.read.parquet(finished)


def parent_links(df: DataFrame, node: str, parent: str) -> DataFrame:
    """One link per node: its smallest non-NULL parent (code-point order), or NULL."""
    return df.where(F.col(node).isNotNull()).groupBy(F.col(node).alias("node")) \
        .agg(F.min(parent).alias("next"))


def lineage(spark: SparkSession, links: DataFrame, id_name: str, top_name: str) -> DataFrame:
    """Depth, top node, path and stop reason of every node's walk to the top of its hierarchy."""
    walks = follow_links(spark, links)
    return walks.select(F.col("start").alias(id_name), F.col("steps").alias("depth"),
                        F.col("last").alias(top_name), "path", F.col("stop").alias("stop_reason"))


SYNONYM_STATUSES = ("subjective synonym of", "objective synonym of", "replaced by")


def senior_links(opinions: DataFrame) -> DataFrame:
    """One link per taxon with a ruling opinion: to its senior name when that opinion makes it a
    junior synonym, else NULL. Taxa named as seniors without a ruling opinion end chains."""
    from strata.operators.dedup import keep_first

    ruling = keep_first(opinions.where((F.col("otp") == "C") & F.col("tid").isNotNull())
                        .select("tid", "opy", "oid", "sta", "par"),
                        ["tid"], ["opy", "oid"], descending=True)
    junior = F.col("sta").isin(list(SYNONYM_STATUSES)) & F.col("par").isNotNull()
    links = ruling.select(F.col("tid").alias("node"), F.when(junior, F.col("par")).alias("next"))
    ends = links.where(F.col("next").isNotNull()).select(F.col("next").alias("node")).distinct() \
        .join(links.select("node"), "node", "left_anti").select("node", F.lit(None).cast("string").alias("next"))
    return links, links.unionByName(ends)


def resolve_synonyms(spark: SparkSession, opinions: DataFrame) -> DataFrame:
    """Per taxon with a ruling opinion: its valid senior name and the hops to it, or a loop."""
    ruled, links = senior_links(opinions)
    walks = follow_links(spark, links, starts=ruled.select("node"))
    looped = F.col("stop") == CYCLE
    return walks.select(
        F.col("start").alias("taxon_id"),
        F.when(~looped, F.col("last")).alias("senior_taxon_id"),
        F.when(~looped, F.col("steps")).cast("long").alias("hops"),
        looped.alias("in_cycle"))
