"""Data tests, verdicts, audit storage and the declared-test report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.jobs import checks
from strata.jobs import sql_statements as ref
from strata.operators import quality as Q
from tests.oracle import assert_same, duck

CASES = [
    (checks.check_unique_occurrence_id, ref.CHECK_UNIQUE_OCCURRENCE_ID_SQL),
    (checks.check_not_null_parent, ref.CHECK_NOT_NULL_PARENT_SQL),
    (checks.check_collection_links, ref.CHECK_COLLECTION_LINKS_SQL),
    (checks.check_accepted_environment, ref.CHECK_ACCEPTED_ENVIRONMENT_SQL),
    (checks.check_value_ranges, ref.CHECK_VALUE_RANGES_SQL),
    (checks.check_age_order, ref.CHECK_AGE_ORDER_SQL),
    (checks.check_coordinate_coverage, ref.CHECK_COORDINATE_COVERAGE_SQL),
    (checks.check_not_null_many, ref.CHECK_NOT_NULL_MANY_SQL),
    (checks.check_unique_many, ref.CHECK_UNIQUE_MANY_SQL),
    (checks.check_summary, ref.CHECK_SUMMARY_SQL),
    (checks.check_summary_by_column, ref.CHECK_SUMMARY_BY_COLUMN_SQL),
    (checks.store_collection_link_failures, ref.STORE_FAILURES_SQL),
    (checks.opinion_feed_diff, ref.TABLE_DIFF_SQL),
    (checks.revision_freshness, ref.SOURCE_FRESHNESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_checks_match_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_same(job(spark, folder), duck(folder), sql)


def test_planted_faults_are_found(spark):
    # Made-up rows: one repeated id, one NULL, one out-of-range value, one orphan.
    df = spark.createDataFrame([("a", 1.0, "x"), ("a", -5.0, None), ("b", None, "y")],
                               "k string, v double, p string")
    parent = spark.createDataFrame([("x",)], "p string")
    assert Q.check_unique(df, "k").collect()[0].asDict() == {"unique_field": "a", "n_records": 2}
    assert Q.check_not_null(df, "p").count() == 1
    assert Q.check_range(df, "v", 0, None).count() == 1
    assert [r.from_field for r in Q.check_relationships(df, "p", parent, "p").collect()] == ["y"]
    assert Q.check_expression(df, "v >= 0").count() == 1
    s = Q.check_summary(Q.check_unique(df, "k"), warn_if=">5").collect()[0]
    assert (s.failures, s.should_warn, s.should_error) == (1, False, True)
    limited = Q.check_summary(df, limit=2).collect()[0]
    assert limited.failures == 2


def test_empty_table_coverage_passes(spark):
    empty = spark.createDataFrame([], "x double")
    row = Q.check_not_null_proportion(empty, ["x"], 0.8).collect()[0]
    assert row.total == 0 and row.proportion is None and row.passed is True


def test_quality_report_has_all_declared_tests(spark, sf_small):
    report = checks.quality_report(spark, sf_small)
    rows = report.collect()
    assert len(rows) == 51
    assert len({(r.model, r.column_name, r.test_kind) for r in rows}) == 51
    by_key = {(r.model, r.column_name, r.test_kind): r for r in rows}
    raw_dups = spark.read.parquet(f"{sf_small}/occurrences.parquet").groupBy("oid").count().where("count > 1").count()
    assert by_key[("occurrences", "oid", "unique")].failures == raw_dups
    assert by_key[("stg_taxa", "taxon_id", "unique")].passed
    assert by_key[("mart_diversity_through_time", "bin_start", "unique")].passed
    assert report.where(F.col("failures").isNull()).count() == 0
