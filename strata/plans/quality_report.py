"""The project's 51 declared data tests, run as a handful of Spark jobs, one row per test.

Row-level tests (not NULL, ranges, expressions, coverage) on one table share a single
conditional aggregate, so each table is scanned once for all of them. A key's not-null and
unique tests come from one grouped aggregate on the key, which also answers for models holding the
same rows under other names. The relationship test is one anti join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import quality as Q
from strata.schemas import RAW_TABLES

REPORT_COLUMNS = ["model", "column_name", "test_kind", "failures", "passed"]

# Staged models and marts whose key is tested unique and not NULL.
KEYED_MODELS = [
    ("stg_taxa", "taxon_id"), ("stg_taxonomic_opinions", "opinion_id"),
    ("stg_references", "reference_id"), ("stg_intervals", "interval_id"),
    ("stg_timescales", "timescale_id"),
    ("mart_references", "reference_id"), ("mart_geologic_time", "interval_id"),
    ("mart_occurrences_extended", "occurrence_id"), ("mart_taxonomic_opinions", "opinion_id"),
    ("mart_diversity_through_time", "bin_start"),
]
# Raw tables whose key is tested, and the staged models that hold every row of them under new names.
KEYED_RAW = {"occurrences": ("stg_occurrences", "occurrence_id"), "collections": ("stg_collections", "collection_id")}
NOT_NULL_ONLY = [("stg_occurrence_opinions", "opinion_id"), ("mart_occurrence_opinions", "opinion_id")]
ENRICHED = "int_occurrences_enriched"
COVERAGE_AT_LEAST = 0.8


def _row_tests(model: str, df: DataFrame, tests: list[tuple[str | None, str, Column]]) -> DataFrame:
    """One scan: each (column, kind, violation predicate) counted with a conditional sum."""
    agg = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(f"_t{i}") for i, (_, _, cond) in enumerate(tests)])
    rows = F.array(*[F.struct(F.lit(col).cast("string").alias("column_name"),
                              F.lit(kind).alias("test_kind"),
                              F.col(f"_t{i}").cast("long").alias("failures"))
                     for i, (col, kind, _) in enumerate(tests)])
    return agg.select(F.lit(model).alias("model"), F.inline(rows))


def _key_tests(df: DataFrame, key: str, reported_as: list[tuple[str, str]]) -> DataFrame:
    """Not-null and unique tests of one key from a single grouped aggregate: the NULL group's
    rows are the not-null failures, the other groups with more than one row the unique ones.

    `reported_as` lists the (model, column) pairs that hold this key.
    """
    groups = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    counts = groups.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("_null"),
        F.count(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), F.lit(1))).cast("long").alias("_dup"))
    rows = F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(kind).alias("test_kind"),
                 F.col(failures).alias("failures"))
        for model, column in reported_as for kind, failures in (("not_null", "_null"), ("unique", "_dup"))])
    return counts.select(F.inline(rows))


def quality_report(models: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """Run every declared test; `models` maps model names to their (preferably stored) rows."""
    parts: list[DataFrame] = []
    for table in RAW_TABLES:
        if table in KEYED_RAW:
            parts.append(_key_tests(raw[table], "oid", [(table, "oid"), KEYED_RAW[table]]))
        else:
            parts.append(_row_tests(table, raw[table], [("oid", "not_null", F.col("oid").isNull())]))
    for model, key in KEYED_MODELS:
        parts.append(_key_tests(models[model], key, [(model, key)]))
    for model, key in NOT_NULL_ONLY:
        parts.append(_row_tests(model, models[model], [(key, "not_null", F.col(key).isNull())]))

    # The stored mart_occurrences holds exactly the enriched rows.
    e = models["mart_occurrences"]
    parts.append(_key_tests(e, "occurrence_id", [("mart_occurrences", "occurrence_id"), (ENRICHED, "occurrence_id")]))
    parts.append(_key_tests(e, "occurrence_surrogate_key", [(ENRICHED, "occurrence_surrogate_key")]))
    early, late, mid = F.col("early_age_ma"), F.col("latest_age_ma"), F.col("midpoint_age_ma")
    parts.append(_row_tests(ENRICHED, e, [
        ("early_age_ma", "range", Q.out_of_range(early, 0, None)),
        ("latest_age_ma", "range", Q.out_of_range(late, 0, None)),
        ("longitude", "range", Q.out_of_range(F.col("longitude"), -180, 180)),
        ("latitude", "range", Q.out_of_range(F.col("latitude"), -90, 90)),
        ("midpoint_age_ma", "expression", F.coalesce(~(mid >= 0), F.lit(False))),
        (None, "expression", F.coalesce(~(early >= late), F.lit(False))),
    ]))
    orphans = Q.check_relationships(e, "collection_id", models["stg_collections"], "collection_id")
    parts.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(ENRICHED).alias("model"), F.lit("collection_id").alias("column_name"),
        F.lit("relationships").alias("test_kind"), "failures"))
    coverage = Q.check_not_null_proportion(e, ["longitude", "latitude"], COVERAGE_AT_LEAST)
    parts.append(coverage.select(
        F.lit(ENRICHED).alias("model"), "column_name", F.lit("not_null_proportion").alias("test_kind"),
        F.when(F.col("passed"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("failures")))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", "test_kind", "failures",
                      (F.col("failures") == 0).alias("passed"))
