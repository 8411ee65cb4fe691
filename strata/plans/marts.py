"""Published models: the geologic time dimension, the wide occurrence table, the opinion marts
and the diversity curve.

Only the geologic intervals are sent to every task: there are a few hundred, however many occurrences
there are, a third of which name none and would meet in one task of a shuffle. Other lookups grow with
the data, so Spark picks their joins by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first
from strata.plans.enrich import ENRICHED_COLUMNS
from strata.schemas import LOADED_AT

MARINE_PATTERN = "%marine%"

DIVERSITY_COLUMNS = [
    "bin_start", "bin_end", "bin_midpoint", "total_occurrences", "genus_richness",
    "family_richness", "order_richness", "class_richness", "phylum_richness",
    "species_name_count", "marine_genus_richness", "non_marine_genus_richness",
]


def mart_occurrences(enriched: DataFrame) -> DataFrame:
    return enriched.select(*ENRICHED_COLUMNS)


def mart_references(staged_refs: DataFrame) -> DataFrame:
    return staged_refs.select("*")


def mart_geologic_time(intervals: DataFrame, timescales: DataFrame) -> DataFrame:
    """Each kept interval with its time scale; one row per interval id (lowest scale id)."""
    ts = timescales.select(
        F.col("timescale_id").alias("s_timescale_id"),
        "timescale_name",
        F.col("geographic_scope").alias("timescale_scope"),
        F.col("early_age_ma").alias("timescale_early_age_ma"),
        F.col("latest_age_ma").alias("timescale_latest_age_ma"),
        F.col("reference_id").alias("timescale_reference_id"),
    )
    joined = intervals.join(ts, intervals["timescale_id"] == ts["s_timescale_id"], "left")
    shaped = joined.select(
        "interval_id", "interval_name", "interval_type", "parent_interval_id", "abbreviation",
        "color_hex", "early_age_ma", "latest_age_ma",
        F.col("reference_id").alias("interval_reference_id"), "timescale_id", "timescale_name",
        "timescale_scope", "timescale_early_age_ma", "timescale_latest_age_ma",
        "timescale_reference_id", LOADED_AT,
    )
    return keep_first(shaped, ["interval_id"], ["timescale_id"], descending=False)


EXTENDED_EXTRA = [
    "publication_type", "reference_title", "publication_year", "author1_first_initial",
    "author1_last_name", "publication_name", "reference_volume", "reference_page_first",
    "reference_page_last", "reference_language", "interval_name", "interval_type",
    "interval_abbreviation", "interval_early_age_ma", "interval_latest_age_ma",
    "timescale_name", "timescale_scope",
]


def publication_details(references: DataFrame) -> DataFrame:
    """What the wide occurrence table tells of a publication, by `r_reference_id`."""
    return references.select(
        F.col("reference_id").alias("r_reference_id"), "publication_type", "reference_title",
        "publication_year", "author1_first_initial", "author1_last_name", "publication_name",
        F.col("volume").alias("reference_volume"), F.col("page_first").alias("reference_page_first"),
        F.col("page_last").alias("reference_page_last"), F.col("language").alias("reference_language"),
    )


def mart_occurrences_extended(enriched: DataFrame, geologic_time: DataFrame) -> DataFrame:
    """Enriched occurrences that have their publication details, with interval and scale names."""
    g = geologic_time.select(
        F.col("interval_id").alias("g_interval_id"), "interval_name", "interval_type",
        F.col("abbreviation").alias("interval_abbreviation"),
        F.col("early_age_ma").alias("interval_early_age_ma"),
        F.col("latest_age_ma").alias("interval_latest_age_ma"), "timescale_name", "timescale_scope",
    )
    return enriched.join(F.broadcast(g), enriched["interval_id"] == F.col("g_interval_id"), "left").select(
        *[enriched[c] for c in ENRICHED_COLUMNS], *EXTENDED_EXTRA).sortWithinPartitions("collection_id", "taxon_id")  # a join undoes the order


OPINION_MART_COLUMNS = [
    "opinion_id", "opinion_type_code", "opinion_subject_rank_code", "opinion_subject_name",
    "taxon_id", "name_variant_id", "opinion_status", "opinion_parent_name", "parent_taxon_id",
    "spelling_reason", "opinion_author", "opinion_publication_year", "reference_id",
    "accepted_subject_rank_code", "subject_taxon_occurrence_count", "subject_phylum",
    "subject_class", "subject_order", "subject_family", "subject_genus",
    "parent_accepted_name", "parent_accepted_rank_code", LOADED_AT,
]


def mart_opinions(opinions: DataFrame, taxa: DataFrame) -> DataFrame:
    """Opinions with their subject's classification and their parent's accepted name.

    One lookup each way; synonyms are not followed. Repeated opinion rows stay repeated.
    """
    subject = taxa.select(
        F.col("taxon_id").alias("s_taxon_id"),
        F.col("taxon_rank_code").alias("accepted_subject_rank_code"),
        F.col("occurrence_count").alias("subject_taxon_occurrence_count"),
        F.col("phylum").alias("subject_phylum"), F.col("taxon_class").alias("subject_class"),
        F.col("taxon_order").alias("subject_order"), F.col("family").alias("subject_family"),
        F.col("genus").alias("subject_genus"),
    )
    parent = taxa.select(
        F.col("taxon_id").alias("p_taxon_id"),
        F.col("taxon_name").alias("parent_accepted_name"),
        F.col("taxon_rank_code").alias("parent_accepted_rank_code"),
    )
    o = opinions.alias("o")
    joined = (o.join(subject, F.col("o.taxon_id") == F.col("s_taxon_id"), "left")
               .join(parent, F.col("o.parent_taxon_id") == F.col("p_taxon_id"), "left"))
    return joined.select(
        "o.opinion_id", "o.opinion_type_code",
        F.col("o.taxonomic_rank_code").alias("opinion_subject_rank_code"),
        F.col("o.taxon_name").alias("opinion_subject_name"), "o.taxon_id", "o.name_variant_id",
        "o.opinion_status", F.col("o.parent_taxon_name").alias("opinion_parent_name"),
        "o.parent_taxon_id", "o.spelling_reason", "o.opinion_author",
        "o.opinion_publication_year", "o.reference_id", "accepted_subject_rank_code",
        "subject_taxon_occurrence_count", "subject_phylum", "subject_class", "subject_order",
        "subject_family", "subject_genus", "parent_accepted_name", "parent_accepted_rank_code",
        F.col(f"o.{LOADED_AT}"),
    )


def environment_class(environment: Column, pattern: str = MARINE_PATTERN) -> Column:
    """1 when the text matches the marine pattern, 0 when other non-NULL text, NULL when NULL."""
    return F.when(environment.isNull(), F.lit(None).cast("int")) \
        .when(environment.like(pattern), F.lit(1)).otherwise(F.lit(0))


def diversity_through_time(enriched: DataFrame, width: int = 10,
                           marine_pattern: str = MARINE_PATTERN) -> DataFrame:
    """Per non-NULL bin: occurrences and exact distinct counts of each rank and of marine and
    non-marine genera, ordered by bin.

    Spark counts the distinct values of all columns in one aggregate. What moves between tasks is each
    task's distinct values per bin, column by column: less than the distinct combinations of all names.
    """
    binned = enriched.where(F.col("time_bin_start").isNotNull()).select(
        F.col("time_bin_start").alias("bin_start"), "genus", "family", "taxon_order",
        "taxon_class", "phylum", "taxon_name",
        environment_class(F.col("environment"), marine_pattern).alias("env_class"),
    )
    curve = binned.groupBy("bin_start").agg(
        F.count(F.lit(1)).alias("total_occurrences"),
        F.count_distinct("genus").alias("genus_richness"),
        F.count_distinct("family").alias("family_richness"),
        F.count_distinct("taxon_order").alias("order_richness"),
        F.count_distinct("taxon_class").alias("class_richness"),
        F.count_distinct("phylum").alias("phylum_richness"),
        F.count_distinct("taxon_name").alias("species_name_count"),
        F.count_distinct(F.when(F.col("env_class") == 1, F.col("genus"))).alias("marine_genus_richness"),
        F.count_distinct(F.when(F.col("env_class") == 0, F.col("genus"))).alias("non_marine_genus_richness"),
    )
    return curve.select(
        "bin_start",
        (F.col("bin_start") + F.lit(width)).cast("long").alias("bin_end"),
        (F.col("bin_start").cast("double") + F.lit(width / 2.0)).alias("bin_midpoint"),
        *DIVERSITY_COLUMNS[3:],
    ).orderBy("bin_start")
