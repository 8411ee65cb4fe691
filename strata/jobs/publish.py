"""Publishing jobs and the project's daily run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.jobs.checks import report_over
from strata.jobs.ingest import refresh_raw_tables
from strata.plans.enrich import occurrences_enriched, range_midpoint, task_by_size, time_bin_start
from strata.plans.marts import diversity_through_time
from strata.plans.models import Models
from strata.plans.quality_report import REPORT_COLUMNS
from strata.schemas import RAW_TABLES
from strata.sinks import publish as S
from strata.sinks.warehouse import Warehouse
from strata.sources.tables import read_raw

# Column documentation of the published reference table.
REFERENCE_DESCRIPTIONS = {
    "reference_id": "Publication identifier (ref: prefix)",
    "publication_type": "Kind of publication, such as journal article or book",
    "reference_title": "Title of the publication",
    "publication_year": "Year the publication appeared",
    "author1_first_initial": "Initials of the first author",
    "author1_last_name": "Surname of the first author",
    "publication_name": "Journal or series the publication appeared in",
    "volume": "Volume of the journal or series, as text",
    "page_first": "First page, as text (roman numerals and suffixes occur)",
    "page_last": "Last page, as text",
    "language": "Language of the publication as recorded",
    "_dbt_loaded_at": "Time the staged rows were loaded",
}

GEOLOGIC_TIME_CONTRACT = T.StructType([
    T.StructField(n, t) for n, t in [
        ("interval_id", T.StringType()), ("interval_name", T.StringType()),
        ("interval_type", T.StringType()), ("parent_interval_id", T.StringType()),
        ("abbreviation", T.StringType()), ("color_hex", T.StringType()),
        ("early_age_ma", T.DoubleType()), ("latest_age_ma", T.DoubleType()),
        ("interval_reference_id", T.StringType()), ("timescale_id", T.StringType()),
        ("timescale_name", T.StringType()), ("timescale_scope", T.StringType()),
        ("timescale_early_age_ma", T.DoubleType()), ("timescale_latest_age_ma", T.DoubleType()),
        ("timescale_reference_id", T.StringType()), ("_dbt_loaded_at", T.TimestampType()),
    ]])


def publish_view(spark: SparkSession, folder: str, full_refresh: bool = False) -> DataFrame:
    """Publish the staged occurrences as a view; refuses to replace a table."""
    return S.publish_view(Warehouse(spark), Models(spark, folder).stg_occurrences, "stg_occurrences",
                          full_refresh)


def publish_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged publications as a table with column descriptions."""
    return S.publish_table(Warehouse(spark), Models(spark, folder).stg_references, "mart_references",
                           REFERENCE_DESCRIPTIONS)


def publish_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Store enriched occurrences in bin-range partitions; rows per partition."""
    bins, models = (0, 4000, 100), Models(spark, folder)
    partition = S.range_partition_key(time_bin_start(range_midpoint(F.col("early_age_ma"), F.col("latest_age_ma"))), *bins)
    sizes = {r["_partition"]: r["count"] for r in models.stg_occurrences.groupBy(partition.alias("_partition")).count().collect()}

    def together(tasks: int) -> Column:
        """A partition's rows go to as many tasks as its size needs, those of a site to one."""
        return task_by_size(tasks, partition, sizes, F.coalesce("collection_id", "occurrence_id")) if sizes else F.lit(0)

    enriched = occurrences_enriched(models.stg_occurrences, models.stg_collections, models.stg_taxa, together=together)
    stored = S.publish_partitioned(Warehouse(spark), enriched, "occurrences_by_bin_range", "time_bin_start", *bins,
                                   ["phylum", "family", "genus"], gathered=True)
    return S.partition_row_counts(stored)


def publish_with_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the geologic time mart only if it meets its column contract."""
    return S.publish_with_contract(Warehouse(spark), Models(spark, folder).mart_geologic_time,
                                   "mart_geologic_time", GEOLOGIC_TIME_CONTRACT,
                                   not_null=["interval_id"], unique=["interval_id"])


def refresh_table(spark: SparkSession, folder: str, full_refresh: bool = False) -> DataFrame:
    """Keep a stored diversity curve, rebuilt only when missing or on full refresh."""
    models = Models(spark, folder)
    return S.refresh_table(Warehouse(spark), "mart_diversity_snapshot",
                           lambda: diversity_through_time(models.int_occurrences_enriched),
                           full_refresh).orderBy("bin_start")


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh raw tables from the landed pages, rebuild all models, run every declared test.

    After a failed ingest no model is rebuilt and no rows are returned. Every write replaces
    a whole table, so rerunning after an interruption reaches the same state.
    """
    warehouse = Warehouse(spark)
    outcomes, loaded = refresh_raw_tables(spark, read_raw(spark, folder, "api_pages"), warehouse)
    if any(r["outcome"] == "failed" for r in outcomes.collect()):
        schema = "model string, column_name string, test_kind string, failures long, passed boolean"
        return spark.createDataFrame([], schema).select(*REPORT_COLUMNS)
    raw = {t: loaded[t] if t in loaded else read_raw(spark, folder, t) for t in RAW_TABLES}
    return report_over(Models(spark, folder, raw=raw), warehouse)
