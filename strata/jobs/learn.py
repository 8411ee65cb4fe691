"""Learned tables: site environment scores and age estimates for undated occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import learn as M
from strata.plans.models import Models


def environment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each site is marine, learned from the taxa found there."""
    m = Models(spark, folder)
    return M.environment_classifier(m.stg_collections, m.stg_occurrences)


def undated_age_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """An age estimate for every occurrence without usable ages."""
    return M.undated_age_estimate(Models(spark, folder).int_occurrences_enriched)
