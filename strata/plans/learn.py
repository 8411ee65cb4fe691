"""Models learned from the warehouse with grouped aggregates and joins.

Site environment: a naive Bayes classifier over the taxa found at a site. Per-taxon evidence
is counted from (site, taxon) pairs of training sites, and a site's score is the sum of its
taxa's log-odds, so training and scoring are two aggregations and one join, with no per-site
collection of taxa lists.

Occurrence ages: estimates for occurrences without usable ages from the dated occurrences at
the same site, else in the same formation, else of the same taxon.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Environment vocabulary as labels: marine settings first, then non-marine ones.
MARINE_ENVIRONMENTS = [
    "marine indet.", "shallow subtidal indet.", "offshore shelf", "deep subtidal",
    "reef, buildup", "lagoonal", "carbonate indet.", "estuary", "marine shelf",
]
NON_MARINE_ENVIRONMENTS = ["fluvial", "lacustrine", "terrestrial indet.", "non-marine indet.", "deltaic"]


def environment_label(environment: Column) -> Column:
    """1 for a marine setting, 0 for a non-marine one, else NULL (trimmed, lower-cased text)."""
    e = F.lower(F.trim(environment))
    return F.when(e.isin(MARINE_ENVIRONMENTS), F.lit(1)).when(e.isin(NON_MARINE_ENVIRONMENTS), F.lit(0)) \
        .otherwise(F.lit(None)).cast("int")


def holdout_flag(key: Column, prefixes: str = "0123") -> Column:
    """True for keys whose hex MD5 starts with one of `prefixes` (a stable quarter of keys)."""
    return F.substring(F.md5(key.cast("string")), 1, 1).isin(list(prefixes))


def environment_classifier(collections: DataFrame, occurrences: DataFrame,
                           smoothing: float = 1.0) -> DataFrame:
    """(collection_id, label, in_holdout, p_marine) for every site that has occurrences."""
    labels = (collections.where(F.col("collection_id").isNotNull())
              .groupBy("collection_id")
              .agg(F.max(environment_label(F.col("environment"))).alias("label")))
    pairs = (occurrences.where(F.col("collection_id").isNotNull() & F.col("taxon_id").isNotNull())
             .select("collection_id", "taxon_id").distinct())
    sites = (occurrences.where(F.col("collection_id").isNotNull()).select("collection_id").distinct()
             .join(labels, "collection_id", "left")
             .withColumn("in_holdout", holdout_flag(F.col("collection_id"))))
    train = sites.where(~F.col("in_holdout") & F.col("label").isNotNull())
    evidence = pairs.join(train.select("collection_id", "label"), "collection_id", "inner")
    per_taxon = evidence.groupBy("taxon_id").agg(
        F.sum("label").alias("m"), F.sum(F.lit(1) - F.col("label")).alias("n"))
    totals = per_taxon.agg(F.sum("m").alias("M"), F.sum("n").alias("N"),
                           F.count(F.lit(1)).alias("V")).first()
    priors = train.agg(F.sum("label").alias("pm"), F.sum(F.lit(1) - F.col("label")).alias("pn")).first()
    big_m, big_n, vocab = (float(totals[k] or 0) for k in ("M", "N", "V"))
    a = F.lit(smoothing)
    weights = per_taxon.select(
        "taxon_id",
        (F.log((F.col("m") + a) / F.lit(big_m + smoothing * vocab))
         - F.log((F.col("n") + a) / F.lit(big_n + smoothing * vocab))).alias("w"))
    scores = pairs.join(weights, "taxon_id", "inner").groupBy("collection_id") \
        .agg(F.sum("w").alias("evidence"))
    prior = math.log((float(priors["pm"] or 0) + smoothing) / (float(priors["pn"] or 0) + smoothing))
    scored = sites.join(scores, "collection_id", "left")
    logit = F.lit(prior) + F.coalesce(F.col("evidence"), F.lit(0.0))
    return scored.select("collection_id", "label", "in_holdout",
                         (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("p_marine"))


def usable_ages(early: Column, late: Column) -> Column:
    """Both ages present, not negative and in order (early >= late)."""
    return early.isNotNull() & late.isNotNull() & (late >= 0) & (early >= late)


AGE_LEVELS = {"collection": "collection_id", "formation": "formation", "taxon": "taxon_id", "genus": "genus",
              "family": "family", "order": "taxon_order", "class": "taxon_class", "phylum": "phylum"}


def undated_age_estimate(enriched: DataFrame) -> DataFrame:
    """An age estimate for every occurrence without usable ages.

    The estimate is the mean midpoint of dated occurrences at the same site; failing that, in
    the same formation, of the same taxon, then of ever wider groups of taxa, and at last of all
    dated occurrences. `estimate_source` names the level used and `support` the dated rows behind
    it; the estimate is NULL only when no occurrence at all is dated.
    """
    ok = usable_ages(F.col("early_age_ma"), F.col("latest_age_ma"))
    dated = enriched.where(ok).select(*AGE_LEVELS.values(),
                                      ((F.col("early_age_ma") + F.col("latest_age_ma")) / 2).alias("mid"))
    undated = enriched.where(~F.coalesce(ok, F.lit(False))).select(
        "occurrence_id", *AGE_LEVELS.values(), "early_age_ma", "latest_age_ma")
    out = undated
    for name, key in AGE_LEVELS.items():
        stats = dated.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.avg("mid").alias(f"{name}_age"), F.count(F.lit(1)).alias(f"{name}_n"))
        out = out.join(stats, key, "left")
    everything = dated.agg(F.avg("mid").alias("all_age"), F.count(F.lit(1)).alias("all_n"))
    out = out.join(F.broadcast(everything), F.lit(True), "left")  # one row
    levels = [*AGE_LEVELS, "all"]
    age = F.coalesce(*[F.col(f"{n}_age") for n in levels])
    source = F.coalesce(*[F.when(F.col(f"{n}_age").isNotNull(), F.lit(n)) for n in levels])
    support = F.coalesce(*[F.when(F.col(f"{n}_age").isNotNull(), F.col(f"{n}_n")) for n in levels])
    return out.select("occurrence_id", "collection_id", "taxon_id", "early_age_ma", "latest_age_ma",
                      age.alias("estimated_age_ma"), source.alias("estimate_source"),
                      support.cast("long").alias("support"))
