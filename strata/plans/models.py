"""The model graph as plain function composition over one folder of raw tables.

`Models` builds each staged, intermediate and mart DataFrame on first use, so a job asks for
the model it needs and the others are never planned.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import marts, staging
from strata.plans.enrich import occurrences_enriched
from strata.sources.tables import read_raw


class Models:
    """Lazy staged and published models over the raw tables in `folder`."""

    def __init__(self, spark: SparkSession, folder: str, loaded_at=staging.DEFAULT_LOAD_TIME,
                 raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.loaded_at = loaded_at
        self._raw = dict(raw or {})

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.folder, name)
        return self._raw[name]

    # staging ---------------------------------------------------------------------------
    @cached_property
    def stg_occurrences(self) -> DataFrame:
        return staging.stage_occurrences(self.raw("occurrences"), self.loaded_at)

    @cached_property
    def stg_collections(self) -> DataFrame:
        return staging.stage_collections(self.raw("collections"), self.loaded_at)

    @cached_property
    def stg_taxa(self) -> DataFrame:
        return staging.stage_taxa(self.raw("taxa"), self.loaded_at)

    @cached_property
    def stg_taxonomic_opinions(self) -> DataFrame:
        return staging.stage_taxonomic_opinions(self.raw("taxonomic_opinions"), self.loaded_at)

    @cached_property
    def stg_occurrence_opinions(self) -> DataFrame:
        return staging.stage_occurrence_opinions(self.raw("occurrence_opinions"), self.loaded_at)

    @cached_property
    def stg_references(self) -> DataFrame:
        return staging.stage_references(self.raw("refs"), self.loaded_at)

    @cached_property
    def stg_intervals(self) -> DataFrame:
        return staging.stage_intervals(self.raw("intervals"), self.loaded_at)

    @cached_property
    def stg_timescales(self) -> DataFrame:
        return staging.stage_timescales(self.raw("timescales"), self.loaded_at)

    # intermediate and marts ------------------------------------------------------------
    @cached_property
    def int_occurrences_enriched(self) -> DataFrame:
        return occurrences_enriched(self.stg_occurrences, self.stg_collections, self.stg_taxa)

    @cached_property
    def mart_occurrences(self) -> DataFrame:
        return marts.mart_occurrences(self.int_occurrences_enriched)

    @cached_property
    def mart_references(self) -> DataFrame:
        return marts.mart_references(self.stg_references)

    @cached_property
    def mart_geologic_time(self) -> DataFrame:
        return marts.mart_geologic_time(self.stg_intervals, self.stg_timescales)

    @cached_property
    def mart_occurrences_extended(self) -> DataFrame:
        return self.extended_with(self.mart_references, self.mart_geologic_time)

    def extended_with(self, references: DataFrame, geologic_time: DataFrame) -> DataFrame:
        """The wide occurrence table from these publications and intervals, which may be stored ones."""
        enriched = occurrences_enriched(self.stg_occurrences, self.stg_collections, self.stg_taxa,
                                        publications=marts.publication_details(references))
        return marts.mart_occurrences_extended(enriched, geologic_time)

    @cached_property
    def mart_taxonomic_opinions(self) -> DataFrame:
        return marts.mart_opinions(self.stg_taxonomic_opinions, self.stg_taxa)

    @cached_property
    def mart_occurrence_opinions(self) -> DataFrame:
        return marts.mart_opinions(self.stg_occurrence_opinions, self.stg_taxa)

    @cached_property
    def mart_diversity_through_time(self) -> DataFrame:
        return marts.diversity_through_time(self.int_occurrences_enriched)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)


VIEW_MODELS = [
    "stg_occurrences", "stg_collections", "stg_taxa", "stg_taxonomic_opinions",
    "stg_occurrence_opinions", "stg_references", "stg_intervals", "stg_timescales",
    "int_occurrences_enriched",
]
TABLE_MODELS = [
    "mart_occurrences", "mart_references", "mart_geologic_time", "mart_occurrences_extended",
    "mart_taxonomic_opinions", "mart_occurrence_opinions", "mart_diversity_through_time",
]
