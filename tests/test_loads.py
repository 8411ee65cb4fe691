"""Incremental loads, time slices and type 2 history.

Loads with a closed form are checked against SQL; the sequential ones (predicate merges and
monthly history runs) against a direct run-by-run replay in plain Python.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from strata.jobs import loads as jobs
from strata.jobs import sql_statements as ref
from strata.operators import history as H
from strata.operators import incremental as W
from tests.oracle import assert_same, duck, rows_of

CASES = [
    (jobs.incremental_append, ref.INCREMENTAL_APPEND_SQL),
    (jobs.incremental_merge, ref.INCREMENTAL_MERGE_SQL),
    (jobs.incremental_delete_insert, ref.INCREMENTAL_DELETE_INSERT_SQL),
    (jobs.overwrite_partitions_dynamic, ref.OVERWRITE_PARTITIONS_DYNAMIC_SQL),
    (jobs.overwrite_partitions_static, ref.OVERWRITE_PARTITIONS_STATIC_SQL),
    (jobs.incremental_high_watermark, ref.INCREMENTAL_HIGH_WATERMARK_SQL),
    (jobs.microbatch_backfill, ref.MICROBATCH_BACKFILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_loads_match_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_same(job(spark, folder), duck(folder), sql)


def _clean(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _revisions(folder):
    df = pd.read_parquet(os.path.join(folder, "occurrence_revisions.parquet"))
    return [{k: _clean(v) for k, v in r.items()} for r in df.to_dict("records")]


def _month_runs():
    runs, ts = [], dt.datetime(2024, 2, 1)
    while ts <= dt.datetime(2026, 4, 1):
        runs.append(ts)
        ts = dt.datetime(ts.year + (ts.month == 12), ts.month % 12 + 1, 1)
    return runs


def _source(revs, run_ts):
    prev = dt.datetime(run_ts.year - (run_ts.month == 1), (run_ts.month - 2) % 12 + 1, 1)
    best = {}
    for r in revs:
        if prev <= r["fetched_at"] < run_ts:
            cur = best.get(r["oid"])
            if cur is None or (r["dmd"], r["fetched_at"]) > (cur["dmd"], cur["fetched_at"]):
                best[r["oid"]] = r
    return best


def _replay_history(revs, strategy, deletes=None):
    """Apply the monthly runs one by one, exactly as the history rules read."""
    tracked = jobs.TRACKED
    versions = []
    for i, run_ts in enumerate(_month_runs()):
        src = _source(revs, run_ts)
        open_by = {v["oid"]: v for v in versions if v["dbt_valid_to"] is None}
        for oid, row in src.items():
            vals = {c: row[c] for c in tracked}
            cur = open_by.get(oid)
            if strategy == "timestamp":
                if cur is None:
                    versions.append({"oid": oid, **vals, "dbt_updated_at": row["dmd"],
                                     "dbt_valid_from": row["dmd"], "dbt_valid_to": None})
                elif row["dmd"] > cur["dbt_valid_from"]:
                    cur["dbt_valid_to"] = row["dmd"]
                    versions.append({"oid": oid, **vals, "dbt_updated_at": row["dmd"],
                                     "dbt_valid_from": row["dmd"], "dbt_valid_to": None})
                continue
            new = {"oid": oid, **vals, "dbt_updated_at": run_ts, "dbt_valid_from": run_ts,
                   "dbt_valid_to": None, "dbt_is_deleted": "False"}
            if cur is None:
                versions.append(new)
            elif cur.get("dbt_is_deleted") == "True" or any(cur[c] != vals[c] for c in tracked):
                cur["dbt_valid_to"] = run_ts
                versions.append(new)
        if deletes:
            for oid, cur in open_by.items():
                if oid not in src and cur.get("dbt_is_deleted") != "True":
                    cur["dbt_valid_to"] = run_ts
                    if deletes == "tombstones":
                        versions.append({"oid": oid, **{c: cur[c] for c in tracked},
                                         "dbt_updated_at": run_ts, "dbt_valid_from": run_ts,
                                         "dbt_valid_to": None, "dbt_is_deleted": "True"})
        if strategy == "timestamp" and i == 0:
            continue
    return versions


HISTORY = [
    (jobs.scd2_timestamp, "timestamp", None),
    (jobs.scd2_check, "check", None),
    (jobs.scd2_invalidate_deletes, "check", "invalidate"),
    (jobs.scd2_tombstones, "check", "tombstones"),
]


@pytest.mark.parametrize("job,strategy,deletes", HISTORY, ids=[h[0].__name__ for h in HISTORY])
def test_history_equals_run_by_run_replay(spark, sf_small, odd_dir, job, strategy, deletes):
    for folder in (sf_small, odd_dir):
        got = job(spark, folder).drop("dbt_scd_id").toPandas()
        expected = pd.DataFrame(_replay_history(_revisions(folder), strategy, deletes))
        expected = expected[[c for c in got.columns]]
        assert rows_of(got) == rows_of(expected)
        assert got.groupby("oid")["dbt_valid_to"].apply(lambda s: s.isna().sum()).max() <= 1


def test_scd2_initial_is_first_run(spark, sf_small):
    got = jobs.scd2_initial(spark, sf_small).toPandas()
    src = _source(_revisions(sf_small), dt.datetime(2024, 2, 1))
    assert sorted(got["oid"]) == sorted(src)
    for r in got.itertuples():
        assert r.dbt_valid_from == src[r.oid]["dmd"] and pd.isna(r.dbt_valid_to)


def _replay_predicate_merge(folder, min_eag=250.0):
    occ = pd.read_parquet(os.path.join(folder, "occurrences.parquet"))
    cols = list(occ.columns)
    state = [{k: _clean(v) for k, v in r.items()} for r in occ.to_dict("records")]
    revs = _revisions(folder)
    by_day = {}
    for r in revs:
        by_day.setdefault(r["fetched_at"].date(), {}).setdefault(r["oid"], []).append(r)
    for day in sorted(by_day):
        for oid, rows in by_day[day].items():
            b = max(rows, key=lambda r: (r["dmd"], r["fetched_at"]))
            matched = [s for s in state if s["oid"] == oid and s["eag"] is not None and s["eag"] >= min_eag]
            if matched:
                for s in matched:
                    for c in cols:
                        s[c] = b[c]
            else:
                state.append({c: b[c] for c in cols})
    return pd.DataFrame(state, columns=cols)


def test_merge_with_predicate_equals_replay(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        got = jobs.incremental_merge_with_predicate(spark, folder).toPandas()
        assert rows_of(got) == rows_of(_replay_predicate_merge(folder))


def test_evolve_schema_policies(spark, sf_small):
    rows = jobs.evolve_schema(spark, sf_small).collect()
    names = [r.column_name for r in rows]
    assert names[:20] == [n for n, _ in jobs.OCCURRENCE_FIELDS] and names[20:] == ["dmd", "fetched_at", "dcr"]
    assert rows[20].data_type == "timestamp_ntz" and rows[0].position == 1
    t = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(2, 3.0)], "k long, w double")
    assert W.evolve_schema(t.schema, b.schema, "bogus") == t.schema
    with pytest.raises(ValueError):
        W.evolve_schema(t.schema, b.schema, "fail")
    synced = W.evolve_schema(t.schema, b.schema, "sync_all_columns")
    assert [(f.name, f.dataType.simpleString()) for f in synced.fields] == [("k", "bigint"), ("w", "double")]


@pytest.mark.parametrize("policy, added", [("ignore", 0), ("append_new_columns", 3)])
def test_evolved_table_holds_the_batch(spark, sf_small, policy, added):
    old, batch = (jobs.read_raw(spark, sf_small, t) for t in ("occurrences", "occurrence_revisions"))
    jobs.evolve_schema(spark, sf_small, policy)
    stored = spark.table("evolving_occurrences")
    assert len(stored.columns) == len(old.columns) + added
    assert stored.count() == old.count() + batch.count()
    if added:
        assert stored.where("dmd IS NULL").count() == old.count()


def test_history_is_stored(spark, sf_small):
    returned = jobs.scd2_check(spark, sf_small)
    assert spark.table("occurrence_history").count() == returned.count() > 0


def test_merge_rejects_both_column_lists(spark):
    t = spark.createDataFrame([(1, "a")], "k int, v string")
    with pytest.raises(ValueError):
        W.incremental_merge(t, t, "k", update_columns=["v"], exclude_columns=["v"])
    with pytest.raises(ValueError):
        W.incremental_merge(t, t.unionByName(t), "k")
    merged = W.incremental_merge(t, spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string"), "k")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "b"), (2, "c")]
    again = W.incremental_merge(merged, spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string"), "k")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "b"), (2, "c")]


@pytest.mark.parametrize("strategy,deletes", [("timestamp", None), ("check", None),
                                              ("check", "invalidate"), ("check", "tombstones")])
def test_run_by_run_merge_equals_one_pass(spark, sf_small, strategy, deletes):
    from pyspark.sql import functions as F
    from strata.sources.tables import read_raw

    snaps = jobs.monthly_snapshots(read_raw(spark, sf_small, "occurrence_revisions")).cache()
    runs = _month_runs()
    history = None
    for i, ts in enumerate(runs):
        snap = snaps.where(F.col("run") == i)
        history = H.merge_run(history, snap, "oid", jobs.TRACKED, ts, strategy,
                              updated_at="dmd", invalidate_deletes=deletes == "invalidate",
                              tombstones=deletes == "tombstones")
        history = spark.createDataFrame(history.collect(), history.schema)
    one_pass = {
        ("timestamp", None): jobs.scd2_timestamp, ("check", None): jobs.scd2_check,
        ("check", "invalidate"): jobs.scd2_invalidate_deletes, ("check", "tombstones"): jobs.scd2_tombstones,
    }[(strategy, deletes)](spark, sf_small)
    assert rows_of(history.toPandas()) == rows_of(one_pass.toPandas())


def test_merge_on_several_key_columns(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("a", 2, "old")], "k string, n int, v string")
    batch = spark.createDataFrame([("a", 2, "new"), ("b", 1, "new")], "k string, n int, v string")
    merged = W.incremental_merge(target, batch, ["k", "n"])
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1, "old"), ("a", 2, "new"), ("b", 1, "new")]


def test_history_with_two_keys_and_a_new_tracked_column(spark):
    first = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), (None, 3, "x")], "k string, n int, v string")
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    history = H.merge_run(None, first, ["k", "n"], ["v"], day[0])
    same = H.merge_run(history, first, ["k", "n"], ["v"], day[1])
    assert rows_of(same.toPandas()) == rows_of(history.toPandas())
    changed = spark.createDataFrame([("a", 1, "y"), ("a", 2, "x")], "k string, n int, v string")
    after = H.merge_run(history, changed, ["k", "n"], ["v"], day[1])
    assert [(r.k, r.n, r.v) for r in after.where("dbt_valid_to IS NOT NULL").collect()] == [("a", 1, "x")]
    wider = changed.selectExpr("*", "7 AS w")
    grown = H.merge_run(after, wider, ["k", "n"], ["v", "w"], day[2])
    current = grown.where("dbt_valid_to IS NULL")
    assert {(r.k, r.n, r.v, r.w) for r in current.collect()} == {("a", 1, "y", 7), ("a", 2, "x", 7), (None, 3, "x", None)}
    assert grown.where("dbt_valid_to IS NOT NULL AND w IS NULL").count() == 3


def test_feed_with_new_fields_equals_a_daily_replay(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        target = [{k: _clean(v) for k, v in r.items()} for r in pd.read_parquet(os.path.join(folder, "occurrences.parquet")).to_dict("records")]
        by_key, days = {}, {}
        for row in target:
            by_key.setdefault((row["oid"], row["pm1"]), []).append(row)
        for r in _revisions(folder):
            best = days.setdefault(r["fetched_at"].date(), {})
            old = best.get((r["oid"], r["pm1"]))
            if old is None or (r["dmd"], r["fetched_at"]) > (old["dmd"], old["fetched_at"]):
                best[r["oid"], r["pm1"]] = r
        for day in sorted(days):
            for key, r in days[day].items():
                hits = by_key.get(key, []) if key[1] is not None else []
                for row in hits:
                    row.update(r)
                if not hits:
                    target.append(dict(r))
                    if key[1] is not None:
                        by_key[key] = [target[-1]]
        got = jobs.merge_feed_with_new_fields(spark, folder).toPandas()
        assert list(got.columns)[20:] == ["dmd", "fetched_at", "dcr"]
        assert rows_of(got) == rows_of(pd.DataFrame(target, columns=list(got.columns)))


def test_added_columns_are_null_in_older_rows(spark, tmp_dir):
    from pyspark.sql import types as T
    from strata.sinks.warehouse import Warehouse

    warehouse = Warehouse(spark, root=tmp_dir)
    warehouse.replace_table(spark.createDataFrame([(1,)], "k int"), "widened")
    warehouse.add_columns("widened", [T.StructField("v", T.StringType())])
    warehouse.append(spark.createDataFrame([(2, "b")], "k int, v string"), "widened")
    assert sorted(tuple(r) for r in warehouse.read("widened").collect()) == [(1, None), (2, "b")]
