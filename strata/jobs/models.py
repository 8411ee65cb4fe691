"""Jobs that build the staged models and publish the marts from a folder of raw tables.

Each job takes a session and the folder holding the raw Parquet tables and returns a DataFrame.
Jobs that publish a mart store it in the warehouse (replaced in full) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import check_unique
from strata.plans.models import TABLE_MODELS, VIEW_MODELS, Models
from strata.sinks.warehouse import Warehouse


def stage_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Raw occurrences under readable names with the load stamp; every row kept."""
    return Models(spark, folder).stg_occurrences


def stage_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sites under readable names with the load stamp; repeated sites kept."""
    return Models(spark, folder).stg_collections


def stage_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Raw taxa renamed, one record per taxon id: the one with the highest reported count."""
    return Models(spark, folder).stg_taxa


def stage_taxonomic_opinions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw taxonomic opinions under readable names with the load stamp."""
    return Models(spark, folder).stg_taxonomic_opinions


def stage_occurrence_opinions(spark: SparkSession, folder: str) -> DataFrame:
    """Opinions selected through occurrences, renamed; repeated opinions kept."""
    return Models(spark, folder).stg_occurrence_opinions


def stage_references(spark: SparkSession, folder: str) -> DataFrame:
    """Raw publications under readable bibliographic names with the load stamp."""
    return Models(spark, folder).stg_references


def stage_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw intervals renamed, one record per interval: the one in the lowest scale id."""
    return Models(spark, folder).stg_intervals


def stage_timescales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw time scales under readable names with the load stamp."""
    return Models(spark, folder).stg_timescales


def occurrences_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences with their site and accepted taxon, midpoint age, 10 Ma bin and coordinates."""
    return Models(spark, folder).int_occurrences_enriched


def _publish(spark: SparkSession, folder: str, model: str) -> DataFrame:
    return Warehouse(spark).replace_table(Models(spark, folder).model(model), model)


def mart_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Store the enriched occurrences as a table rebuilt in full; returns the stored rows."""
    return _publish(spark, folder, "mart_occurrences")


def mart_references(spark: SparkSession, folder: str) -> DataFrame:
    """Store the staged publications as a table rebuilt in full."""
    return _publish(spark, folder, "mart_references")


def mart_geologic_time(spark: SparkSession, folder: str) -> DataFrame:
    """Store the interval dimension with its time scale, one row per interval."""
    return _publish(spark, folder, "mart_geologic_time")


def mart_occurrences_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Store enriched occurrences with publication, interval and scale columns."""
    return _publish(spark, folder, "mart_occurrences_extended")


def mart_taxonomic_opinions(spark: SparkSession, folder: str) -> DataFrame:
    """Store opinions with their subject's classification and parent's name."""
    return _publish(spark, folder, "mart_taxonomic_opinions")


def mart_occurrence_opinions(spark: SparkSession, folder: str) -> DataFrame:
    """Store occurrence-selected opinions with subject and parent taxa."""
    return _publish(spark, folder, "mart_occurrence_opinions")


def diversity_through_time(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship diversity curve, stored as mart_diversity_through_time, in bin order."""
    return _publish(spark, folder, "mart_diversity_through_time").orderBy("bin_start")


def build_models(models: Models, warehouse: Warehouse) -> DataFrame:
    """Build every model in dependency order, storing the marts; one row count per model.

    Marts that do not depend on each other are written concurrently (Spark runs jobs from
    several threads side by side). The extended mart holds the enriched rows with more columns, so
    the occurrences are joined once for it and mart_occurrences takes its columns from there. Only if a
    publication id is repeated, and with it occurrences, are they joined anew. The diversity curve reads
    mart_occurrences.
    """
    from concurrent.futures import ThreadPoolExecutor

    from strata.plans import marts

    for name in VIEW_MODELS:
        warehouse.replace_view(models.model(name), name, full_refresh=True)
    first = ["mart_references", "mart_geologic_time", "mart_taxonomic_opinions", "mart_occurrence_opinions"]
    with ThreadPoolExecutor(max_workers=len(first)) as pool:
        built = dict(zip(first, pool.map(lambda n: warehouse.replace_table(models.model(n), n), first)))
    extended = warehouse.replace_table(
        models.extended_with(built["mart_references"], built["mart_geologic_time"]), "mart_occurrences_extended")
    repeated = not check_unique(built["mart_references"], "reference_id").isEmpty()
    occurrences = warehouse.replace_table(
        models.mart_occurrences if repeated else marts.mart_occurrences(extended), "mart_occurrences")
    built |= {"mart_occurrences_extended": extended, "mart_occurrences": occurrences,
              "mart_diversity_through_time": warehouse.replace_table(
                  marts.diversity_through_time(occurrences), "mart_diversity_through_time")}
    # The enriched view holds exactly the rows of the stored mart_occurrences; count those.
    counts = [(name, "view", built["mart_occurrences"] if name == "int_occurrences_enriched"
               else models.model(name)) for name in VIEW_MODELS] + \
        [(name, "table", built[name]) for name in TABLE_MODELS]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("model"), F.lit(kind).alias("materialization"), "row_count")
             for name, kind, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """All sixteen models from the raw tables; the seven marts are stored."""
    return build_models(Models(spark, folder), Warehouse(spark))
