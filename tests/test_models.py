"""Staged models, enriched occurrences, marts and the diversity curve."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.jobs import models as jobs
from strata.jobs import sql_statements as ref
from strata.plans import marts, staging
from strata.plans.enrich import occurrences_enriched
from strata.plans.models import Models
from tests.oracle import assert_same, duck

CASES = [
    (jobs.stage_occurrences, ref.STAGE_OCCURRENCES_SQL),
    (jobs.stage_collections, ref.STAGE_COLLECTIONS_SQL),
    (jobs.stage_taxa, ref.STAGE_TAXA_SQL),
    (jobs.stage_taxonomic_opinions, ref.STAGE_TAXONOMIC_OPINIONS_SQL),
    (jobs.stage_occurrence_opinions, ref.STAGE_OCCURRENCE_OPINIONS_SQL),
    (jobs.stage_references, ref.STAGE_REFERENCES_SQL),
    (jobs.stage_intervals, ref.STAGE_INTERVALS_SQL),
    (jobs.stage_timescales, ref.STAGE_TIMESCALES_SQL),
    (jobs.occurrences_enriched, ref.OCCURRENCES_ENRICHED_SQL),
    (jobs.mart_occurrences, ref.MART_OCCURRENCES_SQL),
    (jobs.mart_references, ref.MART_REFERENCES_SQL),
    (jobs.mart_geologic_time, ref.MART_GEOLOGIC_TIME_SQL),
    (jobs.mart_occurrences_extended, ref.MART_OCCURRENCES_EXTENDED_SQL),
    (jobs.mart_taxonomic_opinions, ref.MART_TAXONOMIC_OPINIONS_SQL),
    (jobs.mart_occurrence_opinions, ref.MART_OCCURRENCE_OPINIONS_SQL),
    (jobs.diversity_through_time, ref.DIVERSITY_THROUGH_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_models_match_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_same(job(spark, folder), duck(folder), sql)


def _worked_example(spark):
    # Small made-up tables with the traps of the enrichment rules.
    occ = spark.createDataFrame(
        [("occ:1", "col:1", "txn:1", "Alpha one", 72.0, 66.0, 10.0, 20.0, 101),
         ("occ:2", "col:2", "txn:1", "Alpha two", 68.0, None, None, 5.0, None),
         ("occ:3", "col:3", "txn:2", "Beta", None, 61.0, None, None, None),
         ("occ:4", "col:4", "txn:2", "Beta", 75.0, 65.0, None, None, None),
         ("occ:5", "col:9", "txn:9", "Gamma", 72.0, 70.0, None, None, None),
         ("occ:6", "col:1", "txn:1", "Alpha one", None, None, None, None, None),
         ("occ:7", "col:5", "txn:1", "Alpha one", 600.0, 620.0, 190.0, 0.0, None)],
        "oid string, cid string, tid string, tna string, eag double, lag double, lng double, lat double, gpl long")
    col = spark.createDataFrame(
        [("col:1", "marine indet.", 99.0, 1.0, 2.0, "201"),
         ("col:2", "reef", None, 30.0, 40.0, "unknown"),
         ("col:3", "non-marine", None, 50.0, 60.0, "301"),
         ("col:4", None, None, None, None, None),
         ("col:5", "Marine shelf", None, 70.0, 80.0, "501")],
        "oid string, env string, eag double, lng double, lat double, gpl string")
    taxa = spark.createDataFrame(
        [("txn:1", 9, "Alpha"), ("txn:1", 2, "Stale"), ("txn:1", None, "Void"), ("txn:2", None, "Beta")],
        "oid string, noc long, gnl string")
    from strata.schemas import RAW_SCHEMAS

    def widen(df, table):
        return df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMAS[table].fields])

    return occurrences_enriched(staging.stage_occurrences(widen(occ, "occurrences")),
                                staging.stage_collections(widen(col, "collections")),
                                staging.stage_taxa(widen(taxa, "taxa")))


def test_worked_example_enrichment(spark):
    rows = {r.occurrence_id: r for r in _worked_example(spark).collect()}
    assert rows["occ:1"].genus == "Alpha" and rows["occ:1"].time_bin_start == 60
    assert rows["occ:2"].longitude == 30 and rows["occ:2"].geoplate_id == "unknown"
    assert rows["occ:3"].midpoint_age_ma == 61 and rows["occ:3"].geoplate_id == "301"
    assert rows["occ:5"].genus is None and rows["occ:5"].time_bin_start == 70
    assert rows["occ:6"].time_bin_start is None and rows["occ:6"].longitude == 1
    assert rows["occ:7"].time_bin_start == 610 and rows["occ:7"].geoplate_id == "501"


def test_worked_example_diversity(spark):
    curve = marts.diversity_through_time(_worked_example(spark)).collect()
    got = [(r.bin_start, r.total_occurrences, r.genus_richness, r.species_name_count,
            r.marine_genus_richness, r.non_marine_genus_richness) for r in curve]
    assert got == [(60, 3, 2, 3, 2, 1), (70, 2, 1, 2, 0, 0), (610, 1, 1, 1, 0, 1)]


def test_joins_keep_row_count_against_unique_lookups(spark, sf_small):
    m = Models(spark, sf_small)
    assert m.mart_occurrences_extended.count() == m.int_occurrences_enriched.count()


def test_build_all_models_counts(spark, sf_small):
    rows = {r.model: r for r in jobs.build_all_models(spark, sf_small).collect()}
    assert len(rows) == 16
    assert rows["mart_occurrences"].row_count == rows["int_occurrences_enriched"].row_count
    assert rows["stg_taxa"].row_count == spark.read.parquet(f"{sf_small}/taxa.parquet").select("oid").distinct().count()
