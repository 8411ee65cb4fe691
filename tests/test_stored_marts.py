"""The mart kept current from edits, the quarantine and intervals found by age, against plain replays."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from strata.jobs import analysis, checks, loads, models, publish
from strata.operators.quality import table_diff
from strata.plans import enrich
from strata.plans.analysis import match_intervals_by_age
from strata.plans.enrich import occurrences_enriched
from strata.plans.marts import diversity_through_time
from strata.plans.models import Models
from strata.schemas import OCCURRENCE_FIELDS
from strata.sinks.warehouse import Warehouse
from strata.sources.tables import read_raw
from tests.test_taxonomy import _rows


def test_edits_of_all_new_runs_are_enriched_at_once(spark, odd_dir, monkeypatch):
    calls = []
    monkeypatch.setattr(loads, "occurrences_enriched", lambda *a, **k: calls.append(k) or occurrences_enriched(*a, **k))
    loads.update_occurrence_mart(spark, odd_dir)
    assert len(calls) == 1


def _failures(r, sites):
    found = [c for c in ("early_age_ma", "latest_age_ma", "midpoint_age_ma") if r[c] is not None and r[c] < 0]
    if None not in (r["early_age_ma"], r["latest_age_ma"]) and r["early_age_ma"] < r["latest_age_ma"]:
        found.append("age_order")
    found += [c for c, most in (("longitude", 180), ("latitude", 90)) if r[c] is not None and abs(r[c]) > most]
    if r["collection_id"] is not None and r["collection_id"] not in sites:
        found.append("collection_id")
    return sorted(found)


def test_every_occurrence_is_clean_or_in_quarantine(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        sites = {c["oid"] for c in _rows(folder, "collections")}
        expected = {r.occurrence_id: _failures(r, sites) for r in models.occurrences_enriched(spark, folder).collect()}
        got = checks.quarantine_occurrences(spark, folder).collect()
        assert {r.occurrence_id: r.failed_tests for r in got} == expected and len(got) == len(expected)
        assert all(r.destination == ("quarantine" if r.failed_tests else "clean") for r in got)
        clean, quarantine = (Warehouse(spark).read(n) for n in ("clean_occurrences", "quarantined_occurrences"))
        assert quarantine.columns == [*clean.columns, "failed_tests"] and len(clean.columns) == 41
        both = clean.unionByName(quarantine.drop("failed_tests"))
        assert table_diff(both, models.occurrences_enriched(spark, folder).distinct()).count() == 0


def test_a_table_without_rows_becomes_empty(spark, tmp_dir):
    warehouse = Warehouse(spark, tmp_dir)
    for part in ("split_a", "split_b"):
        rows = spark.createDataFrame([(1, "x", part)], "n int, t string, part string")
        warehouse.split_table(rows, "part", {"split_a": ["n"], "split_b": ["n", "t"]})
        assert [warehouse.read(n).count() for n in ("split_a", "split_b")] == [part == "split_a", part == "split_b"]


def _plain_intervals(occurrences, intervals):
    spans = [(min(i["eag"], i["lag"]), max(i["eag"], i["lag"]), i["tsc"], i["oid"]) for i in intervals
             if None not in (i["eag"], i["lag"], i["tsc"])]
    best = {}
    for o in occurrences:
        if None not in (o["eag"], o["lag"]):
            young, old = sorted((o["eag"], o["lag"]))
            for start, end, scale, name in spans:
                if start <= young and old <= end:
                    rank = (round(end - start, 6), -start, name)
                    best[o["oid"], scale] = min(best.get((o["oid"], scale), (math.inf,)), rank)
    return {(*key, rank[2]) for key, rank in best.items()}


def test_intervals_by_age_equal_a_search(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        got = [tuple(r) for r in analysis.match_intervals_by_age(spark, folder).collect()]
        expected = _plain_intervals(_rows(folder, "occurrences"), _rows(folder, "intervals"))
        assert set(got) == expected and len(got) == len(expected)


def test_intervals_at_odd_ages(spark):
    # Made-up ages: on boundaries, reversed, below 0, beyond the Earth's age, missing.
    ages = [(10.0, 20.0), (20.0, 10.0), (0.0, -0.0), (-5.0, 3.0), (-50.0, -40.0), (9000.0, 8000.0), (4.0, None), (15.0, 25.0), (20.0, 20.0)]
    spans = [(20.0, 10.0, "s"), (10.0, 20.0, "s"), (30.0, 20.0, "s"), (30.0, 0.0, "s"), (1e9, -1e9, "s"), (1e9, -1e9, None), (5.0, -5.0, "t"),
             (9500.0, 7000.0, "t"), (None, 4.0, "t")]
    occurrences = [{"oid": f"o{k}", "eag": a, "lag": b} for k, (a, b) in enumerate(ages)]
    intervals = [{"oid": f"i{k}", "eag": a, "lag": b, "tsc": s} for k, (a, b, s) in enumerate(spans)]
    got = match_intervals_by_age(spark.createDataFrame(occurrences * 2, "oid string, eag double, lag double"),
                                 spark.createDataFrame(intervals, "oid string, eag double, lag double, tsc string")).collect()
    assert {tuple(r) for r in got} == _plain_intervals(occurrences, intervals) and len(got) == len({r[:2] for r in got})


def test_number_of_joining_tasks_grows_with_the_occurrences(spark, sf_small, monkeypatch):
    monkeypatch.setattr(enrich, "SMALL_TASK", 100)
    tasks = enrich.join_tasks(read_raw(spark, sf_small, "occurrences").count())
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = Models(spark, sf_small)
    assert found.int_occurrences_enriched.rdd.getNumPartitions() == tasks
    assert found.mart_occurrences_extended.rdd.getNumPartitions() == tasks
    assert enrich.join_tasks(78_000_000) == 312


def test_quarantine_is_written_by_the_joining_tasks(spark, sf_small, monkeypatch):
    written, split = [], Warehouse.split_table
    monkeypatch.setattr(enrich, "SMALL_TASK", 100)
    monkeypatch.setattr(Warehouse, "split_table", lambda self, df, *a: written.append(df.rdd.getNumPartitions()) or split(self, df, *a))
    checks.quarantine_occurrences(spark, sf_small)
    assert written == [enrich.join_tasks(read_raw(spark, sf_small, "occurrences").count())]


def test_partitioned_occurrences_are_not_moved_again(spark, sf_small, monkeypatch):
    written, replace = [], Warehouse.replace_table
    monkeypatch.setattr(Warehouse, "replace_table", lambda self, df, *a, **k: written.append(df) or replace(self, df, *a, **k))
    counts = publish.publish_partitioned(spark, sf_small)
    assert "Rebalance" not in written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert sum(r.row_count for r in counts.collect()) == models.occurrences_enriched(spark, sf_small).count()


def test_both_occurrence_marts_come_from_one_join(spark, sf_small, monkeypatch):
    written, replace = {}, Warehouse.replace_table
    monkeypatch.setattr(Warehouse, "replace_table", lambda self, df, name, *a, **k: written.update({name: df}) or replace(self, df, name, *a, **k))
    references = read_raw(spark, sf_small, "refs")
    for raw, once in ((references, True), (references.unionByName(references.limit(3)), False)):
        models.build_models(Models(spark, sf_small, raw={"refs": raw}), Warehouse(spark))
        assert ("Join" not in written["mart_occurrences"]._jdf.queryExecution().optimizedPlan().toString()) == once
        assert table_diff(Warehouse(spark).read("mart_occurrences"), models.occurrences_enriched(spark, sf_small)).count() == 0


def test_tasks_write_about_as_much_of_a_large_partition(spark, tmp_dir, monkeypatch):
    written, replace = [], Warehouse.replace_table
    monkeypatch.setattr(enrich, "SMALL_TASK", 500)
    monkeypatch.setattr(Warehouse, "replace_table", lambda self, df, *a, **k: written.append(df) or replace(self, df, *a, **k))
    # Made-up ages: nine tenths of the occurrences lie in one partition, the others in two and in none.
    rows = [(f"occ:{k}", None if k % 40 == 0 else 50.0 if k % 10 else 100.0 + 100 * (k % 20 == 0)) for k in range(8000)]
    spark.createDataFrame(rows, "oid string, eag double").write.parquet(f"{tmp_dir}/occurrences.parquet")
    for table in ("collections", "taxa"):
        spark.createDataFrame([("x",)], "oid string").write.parquet(f"{tmp_dir}/{table}.parquet")
    counts = publish.publish_partitioned(spark, tmp_dir).collect()
    assert {r.partition_key: r.row_count for r in counts} == {"0": 7200, "100": 400, "200": 200, "__NULL__": 200}
    by_task = written[0].groupBy(F.spark_partition_id()).count().collect()
    assert len(by_task) == 16 and max(r["count"] for r in by_task) < 700


def test_stored_tables_are_packed(spark, sf_small):
    assert all(".zstd." in name for name in models.mart_occurrences(spark, sf_small).inputFiles())


def test_extended_mart_keeps_sites_together(spark, sf_small):
    for name in models.mart_occurrences_extended(spark, sf_small).inputFiles():
        sites = [r.collection_id or "" for r in spark.read.parquet(name).coalesce(1).select("collection_id").collect()]
        assert sites == sorted(sites)


def test_curve_moves_names_once(spark, sf_small):
    rows = models.mart_occurrences(spark, sf_small)
    plan = diversity_through_time(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the distinct values, then the counts of each bin
