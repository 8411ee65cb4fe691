"""Analysis jobs over a folder of raw tables: diversity variants, ranges, audits, revision views,
derived columns and user functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import udf
from strata.functions.arrays import array_append, array_concat, array_construct
from strata.functions.text import identified_name_parts
from strata.jobs.loads import landing_month, month_count, run_time
from strata.operators.sets import except_distinct, intersect_distinct, union_tables
from strata.plans import analysis as A
from strata.plans import faunas, provinces
from strata.plans import revised_diversity as D
from strata.plans import revisions as R
from strata.plans.models import Models
from strata.sources.tables import read_raw

REVISION_SERIES = (dt.date(2024, 1, 1), dt.date(2026, 1, 1))


def genus_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Oldest and youngest midpoint age, occurrences and sites of every genus."""
    return A.genus_ranges(Models(spark, folder).int_occurrences_enriched)


def match_intervals_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """The narrowest interval of every time scale that holds an occurrence's whole age range."""
    return A.match_intervals_by_age(read_raw(spark, folder, "occurrences"), read_raw(spark, folder, "intervals"))


def range_through_richness(spark: SparkSession, folder: str) -> DataFrame:
    """Per 10 Ma bin: genera whose known range spans it and genera confined to it."""
    return A.range_through_richness(A.genus_ranges(Models(spark, folder).int_occurrences_enriched))


def diversity_by_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and genera per bin, split into marine, non-marine and unknown."""
    return A.diversity_by_environment(Models(spark, folder).int_occurrences_enriched)


def diversity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and genera per country and bin, for regional curves."""
    return A.diversity_by_country(Models(spark, folder).int_occurrences_enriched)


def diversity_with_empty_bins(spark: SparkSession, folder: str) -> DataFrame:
    """The diversity curve over a gap-free bin series, empty bins as zeros."""
    return A.diversity_with_empty_bins(Models(spark, folder).mart_diversity_through_time)


def approx_diversity_through_time(spark: SparkSession, folder: str) -> DataFrame:
    """The diversity curve with sketch-based distinct counts for very large data."""
    return A.approx_diversity_through_time(Models(spark, folder).int_occurrences_enriched)


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile midpoint ages per country."""
    return A.approx_age_quantiles(Models(spark, folder).int_occurrences_enriched)


def rarefied_genus_richness(spark: SparkSession, folder: str) -> DataFrame:
    """Expected genera per bin in a draw of 100 occurrences, to compare unequal sampling."""
    return A.rarefied_genus_richness(Models(spark, folder).int_occurrences_enriched)


def taxon_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxon's reported occurrence count against the occurrences loaded for it."""
    m = Models(spark, folder)
    return A.taxon_count_audit(m.stg_taxa, m.stg_occurrences)


def collection_age_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences whose age range reaches outside their site's age range."""
    m = Models(spark, folder)
    return A.collection_age_audit(m.stg_occurrences, m.stg_collections)


def interval_age_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences whose midpoint lies outside the span of their interval."""
    m = Models(spark, folder)
    return A.interval_age_audit(m.int_occurrences_enriched, m.mart_geologic_time)


def reference_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each publication is cited by occurrences, sites and opinions."""
    m = Models(spark, folder)
    return A.reference_citation_counts(m.stg_references, m.stg_occurrences, m.stg_collections,
                                       m.stg_taxonomic_opinions)


def collection_taxon_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's first twenty distinct names in order, and its name count."""
    return A.collection_taxon_list(Models(spark, folder).int_occurrences_enriched)


def formation_any_country(spark: SparkSession, folder: str) -> DataFrame:
    """One representative country per rock formation, with its site rows."""
    return A.formation_any_country(Models(spark, folder).stg_collections)


def country_marine_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any site of a country is marine, with its site rows."""
    return A.country_marine_flag(Models(spark, folder).stg_collections)


def top_collections(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred sites with the most occurrences, ranked."""
    return A.top_collections(Models(spark, folder).int_occurrences_enriched)


# revision feed ----------------------------------------------------------------------------
def latest_occurrence_state(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently modified record of every occurrence in the revision feed."""
    return R.latest_occurrence_state(read_raw(spark, folder, "occurrence_revisions"))


def daily_revision_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Edits, occurrences and late landings per day over a complete day series."""
    return R.daily_revision_counts(spark, read_raw(spark, folder, "occurrence_revisions"),
                                   *REVISION_SERIES)


def revision_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Date, month, Sunday week, month end and landing delay of every edit."""
    return R.revision_calendar(read_raw(spark, folder, "occurrence_revisions"))


def occurrence_edit_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day between each record's creation and modification."""
    return R.occurrence_edit_days(read_raw(spark, folder, "occurrence_revisions"))


# opinion feeds ----------------------------------------------------------------------------
def union_opinions(spark: SparkSession, folder: str) -> DataFrame:
    """Both opinion feeds in one table by column name, tagged with their feed."""
    return union_tables([read_raw(spark, folder, "taxonomic_opinions"),
                         read_raw(spark, folder, "occurrence_opinions")],
                        source_col="feed", sources=["taxonomic", "occurrence"])


def opinions_in_both(spark: SparkSession, folder: str) -> DataFrame:
    """Opinion records present, identical in every field, in both feeds."""
    return intersect_distinct(read_raw(spark, folder, "taxonomic_opinions"),
                              read_raw(spark, folder, "occurrence_opinions"))


def opinions_only_in_taxonomic_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Taxonomic opinion records that never appear in the occurrence feed."""
    return except_distinct(read_raw(spark, folder, "taxonomic_opinions"),
                           read_raw(spark, folder, "occurrence_opinions"))


# derived columns and user functions -------------------------------------------------------
def parse_identified_names(spark: SparkSession, folder: str) -> DataFrame:
    """Words, length, position of 'cf.' and content hash of identified names."""
    occ = Models(spark, folder).stg_occurrences
    parts = identified_name_parts(F.col("identified_name"))
    return occ.select("occurrence_id", *[c.alias(n) for n, c in parts.items()])


def occurrence_name_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Names and interval labels of each occurrence as array columns."""
    occ = Models(spark, folder).stg_occurrences
    names = array_construct([F.col("identified_name"), F.col("taxon_name")])
    intervals = array_append(array_construct([F.col("early_interval")]), F.col("late_interval"))
    return occ.select("occurrence_id", names.alias("names"), intervals.alias("intervals"),
                      array_concat(names, intervals).alias("all_labels"))


def apply_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Bin every enriched midpoint age by 25 Ma with a typed SQL function."""
    name = udf.bin_start_function(spark)
    enriched = Models(spark, folder).int_occurrences_enriched.select("occurrence_id", "midpoint_age_ma")
    return udf.apply_sql_function(enriched, name, ["midpoint_age_ma", "25"], "bin25")


def apply_python_function(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise every staged taxon name with a vectorised Python function."""
    occ = Models(spark, folder).stg_occurrences.select("occurrence_id", "taxon_name")
    return udf.apply_python_function(occ, udf.normalize_name, "string", "taxon_name", "normalized_name")


def apply_aggregate_function(spark: SparkSession, folder: str) -> DataFrame:
    """Age span of every site's occurrences with a user aggregate."""
    occ = Models(spark, folder).stg_occurrences.where(F.col("collection_id").isNotNull())
    return udf.apply_aggregate_function(occ, ["collection_id"], {
        "age_span": udf.age_span(F.col("early_age_ma"), F.col("latest_age_ma")),
        "n_rows": F.count(F.lit(1)),
    })


def plate_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences, genera and sites per palaeo-plate and bin."""
    return A.plate_diversity(Models(spark, folder).int_occurrences_enriched)


def paleolatitude_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and genera per 10-degree palaeo-latitude band and bin."""
    return A.paleolatitude_bands(Models(spark, folder).int_occurrences_enriched)


def taxon_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stated against observed appearance ranges of taxa with dated occurrences."""
    m = Models(spark, folder)
    return A.taxon_range_check(m.stg_taxa, m.int_occurrences_enriched)


# diversity beyond the plain curve ---------------------------------------------------------------
def diversity_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The diversity curve as the database stood at the start of each month."""
    states = D.as_of_periods(read_raw(spark, folder, "occurrences"), read_raw(spark, folder, "occurrence_revisions"),
                             F.greatest(landing_month(F.col("fetched_at")), F.lit(0)), month_count())
    return D.diversity_as_of(states, month_count(), run_time)


def turnover_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Origination and extinction rates of genera per 10 Ma bin, by the genera that cross its boundaries."""
    return D.turnover_rates(read_raw(spark, folder, "occurrences"))


def diversity_age_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Expected occurrences and genera per 10 Ma bin when ages are only known as ranges."""
    return D.diversity_age_uncertainty(read_raw(spark, folder, "occurrences"))


# faunas and ranges ------------------------------------------------------------------------------
def collection_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sites with similar faunas in a 10 Ma bin."""
    return faunas.collection_overlap(read_raw(spark, folder, "occurrences"))


def genus_geographic_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """How far each genus was spread over the ancient globe in each 10 Ma bin."""
    return faunas.genus_geographic_ranges(Models(spark, folder).int_occurrences_enriched)


def faunal_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """All sites and genera in provinces that share genera more than chance would have it."""
    return provinces.faunal_provinces(spark, read_raw(spark, folder, "occurrences"))
