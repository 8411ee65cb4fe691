"""Data-test jobs: single checks over raw tables and models, verdicts, audits and the full report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.models import build_models
from strata.operators import quality as Q
from strata.plans.enrich import ENRICHED_COLUMNS, join_tasks, occurrences_enriched
from strata.plans.models import TABLE_MODELS, VIEW_MODELS, Models
from strata.plans.quality_report import quality_report as run_report
from strata.schemas import RAW_TABLES
from strata.sinks.warehouse import Warehouse
from strata.sources.tables import read_raw

# Site environments the project accepts.
ACCEPTED_ENVIRONMENTS = [
    "marine indet.", "shallow subtidal indet.", "offshore shelf", "deep subtidal",
    "reef, buildup", "lagoonal", "carbonate indet.", "estuary", "fluvial", "lacustrine",
    "terrestrial indet.", "non-marine indet.", "deltaic",
]
STRATA_COLUMNS = ["county", "formation", "strat_group", "strat_member"]
DEFAULT_CHECK_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


def check_unique_occurrence_id(spark: SparkSession, folder: str) -> DataFrame:
    """Raw occurrence ids that occur on more than one row."""
    return Q.check_unique(read_raw(spark, folder, "occurrences"), "oid")


def check_not_null_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Staged opinions without a parent taxon id, as whole rows."""
    return Q.check_not_null(Models(spark, folder).stg_taxonomic_opinions, "parent_taxon_id")


def check_collection_links(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched occurrences whose site id is missing from the staged sites."""
    m = Models(spark, folder)
    return Q.check_relationships(m.int_occurrences_enriched, "collection_id",
                                 m.stg_collections, "collection_id")


def check_accepted_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Site environments outside the accepted vocabulary, with row counts."""
    return Q.check_accepted_values(Models(spark, folder).stg_collections, "environment",
                                   ACCEPTED_ENVIRONMENTS)


def value_range_violations(enriched: DataFrame) -> DataFrame:
    """(column_name, occurrence_id, value) per failing age or coordinate, one scan."""
    tests = [("early_age_ma", 0, None), ("latest_age_ma", 0, None),
             ("longitude", -180, 180), ("latitude", -90, 90)]
    cells = F.array(*[
        F.when(Q.out_of_range(F.col(c), lo, hi),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")))
        for c, lo, hi in tests])
    return (enriched.select("occurrence_id", F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("_v"))
            .select(F.col("_v.column_name").alias("column_name"), "occurrence_id",
                    F.col("_v.value").alias("value")))


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Negative ages and out-of-range coordinates of enriched occurrences."""
    return value_range_violations(Models(spark, folder).int_occurrences_enriched)


def age_order_violations(enriched: DataFrame) -> DataFrame:
    """(test, occurrence and ages) for each failing age-order or midpoint test."""
    early, late, mid = F.col("early_age_ma"), F.col("latest_age_ma"), F.col("midpoint_age_ma")
    tests = F.array(
        F.when(F.coalesce(~(early >= late), F.lit(False)), F.lit("age_order")),
        F.when(F.coalesce(~(mid >= 0), F.lit(False)), F.lit("midpoint_non_negative")))
    return enriched.select(F.explode(F.filter(tests, lambda x: x.isNotNull())).alias("test"),
                           "occurrence_id", "early_age_ma", "latest_age_ma", "midpoint_age_ma")


def check_age_order(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched occurrences with reversed ages or a negative midpoint."""
    return age_order_violations(Models(spark, folder).int_occurrences_enriched)


def check_coordinate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of enriched occurrences with a longitude and with a latitude."""
    return Q.check_not_null_proportion(Models(spark, folder).int_occurrences_enriched,
                                       ["longitude", "latitude"], 0.8)


def check_not_null_many(spark: SparkSession, folder: str) -> DataFrame:
    """One row per missing place or strata cell of the staged sites."""
    return Q.check_not_null_many(Models(spark, folder).stg_collections, STRATA_COLUMNS)


def check_unique_many(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated site ids and repeated site names, each column on its own."""
    return Q.check_unique_many(Models(spark, folder).stg_collections,
                               ["collection_id", "collection_name"])


def check_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the taxon-id uniqueness test: failures, warn and error."""
    return Q.check_summary(Q.check_unique(read_raw(spark, folder, "taxa"), "oid"))


def check_summary_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per column of the multi-column not-null test."""
    return Q.check_summary_by_column(check_not_null_many(spark, folder))


def store_failures(violations: DataFrame, audit_table: str, warehouse: Warehouse,
                   warn_if: str = "!= 0", error_if: str = "!= 0") -> DataFrame:
    """Replace the audit table with the violation rows, then judge the test from what was stored."""
    stored = warehouse.replace_table(violations, audit_table)
    return Q.check_summary(stored, warn_if=warn_if, error_if=error_if).select(
        F.lit(audit_table).alias("audit_table"), "failures", "should_warn", "should_error")


def store_collection_link_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Store the orphaned site links in an audit table and judge from it."""
    return store_failures(check_collection_links(spark, folder), "audit_collection_links",
                          Warehouse(spark))


def quarantine_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched occurrences split into a clean table and a quarantine of those that fail row tests.

    Values are kept as they are. Returns each occurrence with the table it went to and the tests it fails.
    """
    models, warehouse = Models(spark, folder), Warehouse(spark)
    sites = models.stg_collections.dropDuplicates(["collection_id"])
    staged = models.stg_occurrences
    once = staged.repartition(join_tasks(staged.count()), "occurrence_id").dropDuplicates(["occurrence_id"])
    enriched = occurrences_enriched(once, sites, models.stg_taxa, carry=["known_site"], named_in=staged)
    failed = Q.failed_tests({
        **{c: Q.out_of_range(F.col(c), min_value=0) for c in ("early_age_ma", "latest_age_ma", "midpoint_age_ma")},
        "age_order": F.col("early_age_ma") < F.col("latest_age_ma"),
        "longitude": Q.out_of_range(F.col("longitude"), -180, 180),
        "latitude": Q.out_of_range(F.col("latitude"), -90, 90),
        "collection_id": F.col("collection_id").isNotNull() & F.col("known_site").isNull(),
    })
    tested = enriched.select(*ENRICHED_COLUMNS, failed.alias("failed_tests"))
    clean, quarantine = "clean_occurrences", "quarantined_occurrences"
    warehouse.split_table(
        tested.withColumn("table", F.when(F.size("failed_tests") == 0, clean).otherwise(quarantine))
        .sortWithinPartitions("table", "collection_id", "taxon_id"), "table",
        {clean: ENRICHED_COLUMNS, quarantine: [*ENRICHED_COLUMNS, "failed_tests"]})
    return warehouse.read(clean).select(
        "occurrence_id", F.lit("clean").alias("destination"), F.array().cast("array<string>").alias("failed_tests")).unionByName(
        warehouse.read(quarantine).select("occurrence_id", F.lit("quarantine").alias("destination"), "failed_tests"))


def opinion_feed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrence-selected opinions against taxonomic opinions, as multisets on four fields."""
    return Q.table_diff(read_raw(spark, folder, "occurrence_opinions"),
                        read_raw(spark, folder, "taxonomic_opinions"), ["oid", "tid", "par", "sta"])


def revision_freshness(spark: SparkSession, folder: str, check_time=DEFAULT_CHECK_TIME) -> DataFrame:
    """Latest landing time of the revision feed against the check time."""
    return Q.source_freshness(read_raw(spark, folder, "occurrence_revisions"), "fetched_at", check_time)


def report_over(models: Models, warehouse: Warehouse) -> DataFrame:
    """Build the models (storing the marts) and run all declared tests over them.

    Tests on the enriched occurrences read the stored mart_occurrences, which holds exactly
    the enriched rows, so the two joins run once.
    """
    build_models(models, warehouse)
    resolved: dict[str, DataFrame] = {name: models.model(name) for name in VIEW_MODELS}
    for name in TABLE_MODELS:
        resolved[name] = warehouse.read(name)
    raw = {t: models.raw(t) for t in RAW_TABLES}
    return run_report(resolved, raw)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the models and run the 51 declared data tests, one row each."""
    return report_over(Models(spark, folder), Warehouse(spark))
