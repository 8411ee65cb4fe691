"""The diversity curve kept current while occurrences land as a stream, joined to static
sites and taxa.

Each micro-batch is staged and enriched like the batch model, then reduced to one row per bin,
combination of names and environment class, with a row count. Those reduced rows are the
distinct-count state per bin; the bins a micro-batch touches are recomputed from them exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import staging
from strata.plans.enrich import occurrences_enriched
from strata.plans.marts import DIVERSITY_COLUMNS, MARINE_PATTERN, environment_class
from strata.schemas import RAW_SCHEMAS
from strata.streaming.landed import FILE, LandedStore, landed_stream, rebuild_slices, run_to_completion

NAMES = ["genus", "family", "taxon_order", "taxon_class", "phylum", "taxon_name"]


def reduce_batch(enriched: DataFrame, marine_pattern: str = MARINE_PATTERN) -> DataFrame:
    binned = enriched.where(F.col("time_bin_start").isNotNull())
    return binned.groupBy(
        F.col("time_bin_start").alias("bin_start"), *NAMES,
        environment_class(F.col("environment"), marine_pattern).alias("env_class"), FILE) \
        .agg(F.count(F.lit(1)).alias("n"))


def curve_of(reduced: DataFrame, width: int = 10) -> DataFrame:
    curve = reduced.groupBy("bin_start").agg(
        F.sum("n").cast("long").alias("total_occurrences"),
        F.count_distinct("genus").alias("genus_richness"),
        F.count_distinct("family").alias("family_richness"),
        F.count_distinct("taxon_order").alias("order_richness"),
        F.count_distinct("taxon_class").alias("class_richness"),
        F.count_distinct("phylum").alias("phylum_richness"),
        F.count_distinct("taxon_name").alias("species_name_count"),
        F.count_distinct(F.when(F.col("env_class") == 1, F.col("genus"))).alias("marine_genus_richness"),
        F.count_distinct(F.when(F.col("env_class") == 0, F.col("genus"))).alias("non_marine_genus_richness"))
    return curve.select(
        "bin_start", (F.col("bin_start") + F.lit(width)).cast("long").alias("bin_end"),
        (F.col("bin_start").cast("double") + F.lit(width / 2.0)).alias("bin_midpoint"),
        *DIVERSITY_COLUMNS[3:])


def stream_diversity_curve(spark: SparkSession, landing_glob: str, collections: DataFrame,
                           taxa: DataFrame, output: str, store: str, checkpoint: str,
                           loaded_at=staging.DEFAULT_LOAD_TIME) -> None:
    """Keep the curve at `output` (partitioned by bin) current from landing occurrence files.

    `collections` and `taxa` are the raw static tables; they are staged once here and joined
    to each micro-batch (a stream-static join).
    """
    schema = RAW_SCHEMAS["occurrences"]
    stream = landed_stream(spark, landing_glob, schema)
    sites = staging.stage_collections(collections, loaded_at)
    kept_taxa = staging.stage_taxa(taxa, loaded_at)
    landed = LandedStore(spark, store, ["bin_start"], identity=None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(
            *[F.col(code).alias(name) for name, code in staging.STAGE_RENAMES["occurrences"]],
            staging.load_stamp(loaded_at).alias("_dbt_loaded_at"), FILE)
        enriched = occurrences_enriched(staged, sites, kept_taxa, carry=[FILE])
        rebuild_slices(spark, reduce_batch(enriched), landed, output, curve_of)

    run_to_completion(stream, handle, checkpoint)


def current_curve(spark: SparkSession, output: str) -> DataFrame:
    stored = spark.read.parquet(output).withColumn("bin_start", F.col("bin_start").cast("long"))
    return stored.select(*DIVERSITY_COLUMNS).orderBy("bin_start")
