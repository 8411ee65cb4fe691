"""Analysis jobs against SQL statements, plus properties for the approximate ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata.functions.udf import normalize_name_value
from strata.jobs import analysis as jobs
from strata.jobs import models as model_jobs
from strata.jobs import sql_statements as ref
from tests.oracle import assert_same, duck

CASES = [
    (jobs.genus_ranges, ref.GENUS_RANGES_SQL),
    (jobs.range_through_richness, ref.RANGE_THROUGH_RICHNESS_SQL),
    (jobs.diversity_by_environment, ref.DIVERSITY_BY_ENVIRONMENT_SQL),
    (jobs.diversity_by_country, ref.DIVERSITY_BY_COUNTRY_SQL),
    (jobs.taxon_count_audit, ref.TAXON_COUNT_AUDIT_SQL),
    (jobs.collection_age_audit, ref.COLLECTION_AGE_AUDIT_SQL),
    (jobs.interval_age_audit, ref.INTERVAL_AGE_AUDIT_SQL),
    (jobs.reference_citation_counts, ref.REFERENCE_CITATION_COUNTS_SQL),
    (jobs.collection_taxon_list, ref.COLLECTION_TAXON_LIST_SQL),
    (jobs.country_marine_flag, ref.COUNTRY_MARINE_FLAG_SQL),
    (jobs.top_collections, ref.TOP_COLLECTIONS_SQL),
    (jobs.rarefied_genus_richness, ref.RAREFIED_GENUS_RICHNESS_SQL),
    (jobs.latest_occurrence_state, ref.LATEST_OCCURRENCE_STATE_SQL),
    (jobs.daily_revision_counts, ref.DAILY_REVISION_COUNTS_SQL),
    (jobs.revision_calendar, ref.REVISION_CALENDAR_SQL),
    (jobs.occurrence_edit_days, ref.OCCURRENCE_EDIT_DAYS_SQL),
    (jobs.union_opinions, ref.UNION_OPINIONS_SQL),
    (jobs.opinions_in_both, ref.OPINIONS_IN_BOTH_SQL),
    (jobs.opinions_only_in_taxonomic_feed, ref.OPINIONS_ONLY_IN_TAXONOMIC_FEED_SQL),
    (jobs.parse_identified_names, ref.PARSE_IDENTIFIED_NAMES_SQL),
    (jobs.occurrence_name_arrays, ref.OCCURRENCE_NAME_ARRAYS_SQL),
    (jobs.apply_sql_function, ref.APPLY_SQL_FUNCTION_SQL),
    (jobs.apply_aggregate_function, ref.APPLY_AGGREGATE_FUNCTION_SQL),
    (jobs.plate_diversity, ref.PLATE_DIVERSITY_SQL),
    (jobs.paleolatitude_bands, ref.PALEOLATITUDE_BANDS_SQL),
    (jobs.taxon_range_check, ref.TAXON_RANGE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_same(job(spark, folder), duck(folder), sql)


def test_diversity_with_empty_bins_fills_gaps(spark, sf_small):
    full = jobs.diversity_with_empty_bins(spark, sf_small).collect()
    curve = {r.bin_start: r for r in model_jobs.diversity_through_time(spark, sf_small).collect()}
    starts = [r.bin_start for r in full]
    assert starts == list(range(min(curve), max(curve) + 10, 10))
    for r in full:
        if r.bin_start in curve:
            assert r.asDict() == curve[r.bin_start].asDict()
        else:
            assert r.total_occurrences == 0 and r.genus_richness == 0 and r.bin_end == r.bin_start + 10


def test_approx_diversity_close_to_exact(spark, sf_mid):
    exact = {r.bin_start: r.asDict() for r in model_jobs.diversity_through_time(spark, sf_mid).collect()}
    approx = {r.bin_start: r.asDict() for r in jobs.approx_diversity_through_time(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for b, e in exact.items():
        assert approx[b]["total_occurrences"] == e["total_occurrences"]
        for c in ("genus_richness", "family_richness", "species_name_count", "marine_genus_richness"):
            if e[c] == 0:
                assert approx[b][c] == 0
            else:
                assert abs(approx[b][c] - e[c]) <= max(1, 0.1 * e[c])


def test_approx_quantiles_within_rank_error(spark, sf_small):
    from strata.plans.models import Models
    e = Models(spark, sf_small).int_occurrences_enriched.where(F.col("midpoint_age_ma").isNotNull())
    groups: dict = {}
    for r in e.select("country_code", "midpoint_age_ma").collect():
        groups.setdefault(r.country_code, []).append(r.midpoint_age_ma)
    for r in jobs.approx_age_quantiles(spark, sf_small).collect():
        vals = sorted(groups[r.country_code])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_formation_country_is_from_the_formation(spark, odd_dir):
    from strata.plans.models import Models
    c = Models(spark, odd_dir).stg_collections
    allowed: dict = {}
    for r in c.where(F.col("formation").isNotNull()).collect():
        allowed.setdefault(r.formation, set()).add(r.country_code)
    rows = jobs.formation_any_country(spark, odd_dir).collect()
    assert len(rows) == len(allowed)
    for r in rows:
        assert r.country_code in allowed[r.formation]
        if r.country_code is None:
            assert allowed[r.formation] == {None}


def test_normalize_name_ignores_case_and_spacing(spark, sf_small):
    assert normalize_name_value("  aLPHA   beta\t") == "Alpha beta"
    assert normalize_name_value(None) is None
    rows = jobs.apply_python_function(spark, sf_small).collect()
    for r in rows:
        if r.taxon_name is not None:
            assert r.normalized_name == normalize_name_value(r.taxon_name.upper())
