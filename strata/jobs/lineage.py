"""Hierarchy walks: taxon classification chains, interval hierarchies and synonym resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import graph as G
from strata.plans import taxonomy as T
from strata.plans.models import Models
from strata.sources.tables import read_raw


def taxon_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Depth, root and path of every taxon's classification chain."""
    links = G.parent_links(read_raw(spark, folder, "taxa"), "oid", "par")
    return G.lineage(spark, links, "taxon_id", "root_taxon_id")


def interval_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Depth, top interval and path of every interval's parent chain."""
    links = G.parent_links(Models(spark, folder).mart_geologic_time, "interval_id", "parent_interval_id")
    return G.lineage(spark, links, "interval_id", "top_interval_id")


def synonym_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Every taxon's valid senior name through synonym opinions, with loops flagged."""
    return G.resolve_synonyms(spark, read_raw(spark, folder, "taxonomic_opinions"))


def reclassify_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence under its taxon's senior name, with the genus and higher taxa that holds."""
    return T.reclassify_occurrences(read_raw(spark, folder, "occurrences"), read_raw(spark, folder, "taxa"),
                                    taxon_lineage(spark, folder), synonym_resolution(spark, folder))


def resolve_unlinked_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa for the occurrences that lack a taxon id, found by the name they were identified as."""
    return T.resolve_unlinked_occurrences(read_raw(spark, folder, "occurrences"), read_raw(spark, folder, "taxa"))


def clade_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa, occurrences, sites and age range of every taxon with all that is classified under it."""
    return T.clade_totals(taxon_lineage(spark, folder), read_raw(spark, folder, "occurrences"))


def find_misspelt_names(spark: SparkSession, folder: str) -> DataFrame:
    """Taxon names of a rank that differ by one slip of spelling."""
    return T.find_misspelt_names(read_raw(spark, folder, "taxa"))
