"""Reusable operators on small made-up tables, including odd rows (NULLs, repeats, ties)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import dates as D
from strata.functions import text as X
from strata.functions.arrays import array_append, array_concat, array_construct
from strata.functions.conform import conform_types
from strata.operators import aggregates as A
from strata.operators import generators as G
from strata.operators import sets as S
from strata.operators.dedup import keep_first
from strata.sinks import publish as P
from strata.sinks.warehouse import Warehouse, load_raw
from strata.sources.files import read_json_inferred


def test_keep_first_orders_nulls_lowest_and_breaks_ties(spark):
    df = spark.createDataFrame([("a", None, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", None, "q"),
                                ("b", None, "p")], "k string, n long, v string")
    hi = {r.k: (r.n, r.v) for r in keep_first(df, ["k"], ["n"], True).collect()}
    lo = {r.k: (r.n, r.v) for r in keep_first(df, ["k"], ["n"], False).collect()}
    assert hi == {"a": (3, "z"), "b": (None, "q")}
    assert lo == {"a": (None, "x"), "b": (None, "p")}


def test_richness_and_split(spark):
    df = spark.createDataFrame(
        [("g1", "A", "marine"), ("g1", "A", "reef"), ("g1", "B", None), ("g1", None, "marine"),
         ("g2", "C", "non-marine")], "grp string, genus string, env string")
    r = {x.grp: x.asDict() for x in A.richness(df, ["grp"], ["genus", "env"]).collect()}
    assert r["g1"] == {"grp": "g1", "n_rows": 4, "genus_richness": 2, "env_richness": 2}
    s = {x.grp: (x.matching, x.not_matching) for x in A.richness_split(df, ["grp"], "genus", "env", "%marine%").collect()}
    assert s == {"g1": (1, 1), "g2": (1, 0)}


def test_listagg_order_limit_distinct(spark):
    df = spark.createDataFrame([("k", "b"), ("k", "a"), ("k", "b"), ("k", None), ("j", "z")], "k string, v string")
    got = {r.k: r.listagg for r in A.listagg(df, ["k"], "v", "|").collect()}
    assert got == {"k": "a|b|b", "j": "z"}
    got = {r.k: r.listagg for r in A.listagg(df, ["k"], "v", "|", limit=1).collect()}
    assert got == {"k": "a", "j": "z"}
    got = {r.k: r.listagg for r in A.listagg(df, ["k"], "v", "|", distinct=True).collect()}
    assert got == {"k": "a|b", "j": "z"}


def test_any_value_bool_or_preview(spark):
    df = spark.createDataFrame([("k", None, None), ("k", "x", False), ("m", None, None)],
                               "k string, v string, b boolean")
    assert {r.k: r.v for r in A.agg_any_value(df, ["k"], "v").collect()} == {"k": "x", "m": None}
    assert {r.k: r.any for r in A.agg_bool_or(df, ["k"], F.col("b")).collect()} == {"k": False, "m": None}
    nums = spark.range(10)
    assert [r.id for r in A.ordered_preview(nums, [F.col("id").desc()], 3).collect()] == [9, 8, 7]


def test_generators(spark):
    assert [r.generated_number for r in G.generate_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        G.generate_series(spark, 0)
    months = [r.date_period for r in G.date_spine(spark, "month", dt.datetime(2024, 1, 31), dt.datetime(2024, 4, 1)).collect()]
    assert len(months) == 3 and months[0] == dt.datetime(2024, 1, 31)
    hours = G.date_spine(spark, "hour", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 5)).count()
    assert hours == 5
    assert G.date_spine(spark, "day", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1)).count() == 0
    df = spark.createDataFrame([(dt.date(2024, 2, 27), dt.date(2024, 3, 1)), (dt.date(2024, 1, 1), None)],
                               "s date, e date")
    got = [r.days for r in df.select(G.expand_date_ranges(F.col("s"), F.col("e")).alias("days")).collect()]
    assert got[0] == ["20240227", "20240228", "20240229", "20240301"]
    bad = spark.createDataFrame([(dt.date(2024, 2, 2), dt.date(2024, 2, 1))], "s date, e date")
    with pytest.raises(Exception):
        bad.select(G.expand_date_ranges(F.col("s"), F.col("e"))).collect()


def test_text_functions(spark):
    df = spark.createDataFrame([("a.b..c",), (None,)], "s string")
    r = df.select(X.split_part(F.col("s"), ".", 1).alias("p1"), X.split_part(F.col("s"), ".", -1).alias("last"),
                  X.split_part(F.col("s"), ".", 9).alias("none"), X.split_part(F.col("s"), ".", 0).alias("zero"),
                  X.split_part(F.col("s"), "..", 2).alias("multi"), X.right(F.col("s"), 2).alias("r2"),
                  X.right(F.col("s"), 0).alias("r0"), X.position(F.col("s"), "b").alias("pos"),
                  X.sql_concat(F.col("s"), F.lit("!")).alias("cat")).collect()
    assert tuple(r[0]) == ("a", "c", None, None, "c", ".c", "", 3, "a.b..c!")
    assert r[1].p1 is None and r[1].cat is None


def test_date_functions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 0), dt.datetime(2024, 2, 1, 1, 0))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(D.datediff("month", F.col("a"), F.col("b")).alias("m"),
                  D.datediff("day", F.col("a"), F.col("b")).alias("d"),
                  D.datediff("hour", F.col("a"), F.col("b")).alias("h"),
                  D.week_start(F.col("a")).alias("w"), D.last_day(F.col("a")).alias("ld"),
                  D.last_day(F.col("a"), "quarter").alias("lq"),
                  D.date_trunc("week", F.col("b")).alias("tw"),
                  D.dateadd("month", 1, F.col("a")).alias("am")).collect()[0]
    assert (r.m, r.d, r.h) == (1, 1, 2)
    assert r.w == dt.date(2024, 1, 28) and r.ld == dt.date(2024, 1, 31) and r.lq == dt.date(2024, 3, 31)
    assert r.tw == dt.datetime(2024, 1, 28) and r.am == dt.datetime(2024, 2, 29, 23, 0)


def test_arrays_and_sets(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    r = df.select(array_construct([F.col("x")]).alias("a"), array_construct([]).alias("e"),
                  array_append(array_construct([F.col("x")]), F.col("y")).alias("b"),
                  array_concat(array_construct([F.col("x")]), array_construct([F.col("y")])).alias("c")).collect()[0]
    assert r.a == ["a"] and r.e == [] and r.b == ["a", None] and r.c == ["a", None]
    a = spark.createDataFrame([("x", None), ("x", None), ("y", 1)], "k string, v long")
    b = spark.createDataFrame([("x", None)], "k string, v long")
    assert [tuple(r) for r in S.intersect_distinct(a, b).collect()] == [("x", None)]
    assert [tuple(r) for r in S.except_distinct(a, b).collect()] == [("y", 1)]
    assert S.union_tables([a, b], "src", ["a", "b"]).count() == 4


def test_conform_types(spark):
    df = spark.createDataFrame([("12", "x", ["1", "q"])], "n string, s string, arr array<string>")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.LongType()),
                           T.StructField("arr", T.ArrayType(T.LongType())), T.StructField("missing", T.DoubleType())])
    r = conform_types(df, schema).collect()[0]
    assert (r.n, r.s, r.arr, r.missing) == (12, None, [1, None], None)
    with pytest.raises(Exception):
        conform_types(df, schema, safe=False).collect()


def test_json_files_and_raw_loads(spark, tmp_dir):
    path = os.path.join(tmp_dir, "records.json")
    with open(path, "w") as fh:
        for rec in ({"oid": "a", "n": 1}, {"oid": "b", "n": "2"}, {"oid": "c"}):
            fh.write(json.dumps(rec) + "\n")
    df = read_json_inferred(spark, path)
    assert dict((f.name, f.dataType.simpleString()) for f in df.schema.fields) == {"n": "string", "oid": "string"}
    wh = Warehouse(spark, root=os.path.join(tmp_dir, "wh"))
    empty = df.limit(0)
    assert load_raw(wh, empty, "raw_x", "replace") is False and not wh.exists("raw_x")
    assert load_raw(wh, df, "raw_x", "replace") and wh.read("raw_x").count() == 3
    assert load_raw(wh, df, "raw_x", "append") and wh.read("raw_x").count() == 6
    assert load_raw(wh, df, "raw_x", "if_empty") is False and wh.read("raw_x").count() == 6
    assert load_raw(wh, empty, "raw_x", "replace") is False and wh.read("raw_x").count() == 6


def test_publish_rules(spark, tmp_dir):
    wh = Warehouse(spark, root=os.path.join(tmp_dir, "wh"))
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    wh.replace_table(df, "tbl_rules")
    with pytest.raises(ValueError):
        P.publish_view(wh, df, "tbl_rules")
    assert P.publish_view(wh, df, "tbl_rules", full_refresh=True).collect()[0].row_count == 2
    with pytest.raises(ValueError):
        P.load_csv(wh, tmp_dir, "tbl_rules")
    contract = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    assert P.publish_with_contract(wh, df, "c1", contract, ["k"], ["k"]).collect()[0].accepted
    dup = df.unionByName(df)
    assert P.publish_with_contract(wh, dup, "c2", contract, ["k"], ["k"]).collect()[0].reason == "unique"
    nulls = spark.createDataFrame([(None, 1)], "k string, v long")
    assert P.publish_with_contract(wh, nulls, "c3", contract, ["k"]).collect()[0].reason == "not_null"
    assert P.publish_with_contract(wh, df.select("k"), "c4", contract).collect()[0].reason == "column_count"
    assert P.publish_with_contract(wh, df.withColumnRenamed("v", "w"), "c5", contract).collect()[0].reason == "column_name"
    assert P.publish_with_contract(wh, df.withColumn("v", F.col("v").cast("int")), "c6", contract).collect()[0].reason == "column_type"
    assert not wh.exists("c2") and wh.read("c1").columns == ["k", "v"]
    kept = P.refresh_table(wh, "snap", lambda: df)
    again = P.refresh_table(wh, "snap", lambda: df.limit(1))
    assert kept.count() == again.count() == 2
    assert P.refresh_table(wh, "snap", lambda: df.limit(1), full_refresh=True).count() == 1


def _brute_sessions(rows, gap):
    out = []
    by = {}
    for oid, t in rows:
        by.setdefault(oid, []).append(t)
    for oid, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev <= gap:
                n += 1
            else:
                out.append((oid, start, prev + gap, n))
                start, n = t, 1
            prev = t
        out.append((oid, start, prev + gap, n))
    return sorted(out)


def test_sessions_stitch_across_midnight(spark):
    from strata.streaming.revisions import sessions

    gap = dt.timedelta(minutes=30)
    base = dt.datetime(2024, 3, 1, 22, 0)
    # Made-up edits: a run every 20 minutes across two midnights, repeats, and isolated edits.
    rows = [("a", base + dt.timedelta(minutes=20 * i)) for i in range(160)]
    rows += [("a", base), ("a", base + dt.timedelta(days=5)), ("a", base + dt.timedelta(days=5, minutes=30)),
             ("b", dt.datetime(2024, 3, 1, 23, 59)), ("b", dt.datetime(2024, 3, 2, 0, 1)),
             ("b", dt.datetime(2024, 3, 2, 12, 0)), ("b", dt.datetime(2024, 3, 2, 23, 45)),
             ("b", dt.datetime(2024, 3, 3, 0, 20)), ("c", dt.datetime(2024, 3, 3, 0, 0))]
    df = spark.createDataFrame(rows, "oid string, dmd timestamp_ntz")
    got = sorted(tuple(r) for r in sessions(df, gap).collect())
    assert got == _brute_sessions(rows, gap)


def test_single_batch_load_strategies(spark):
    from strata.operators import incremental as W

    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "n", "z")], "k int, v string, w string")
    batch = spark.createDataFrame([(2, "B", "Y"), (3, "C", "Z"), (None, "N", "Z2")], "k int, v string, w string")

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    assert rows(W.incremental_merge(target, batch, "k")) == sorted(
        [(1, "a", "x"), (2, "B", "Y"), (None, "n", "z"), (3, "C", "Z"), (None, "N", "Z2")], key=str)
    assert rows(W.incremental_merge(target, batch, "k", null_safe=True)) == sorted(
        [(1, "a", "x"), (2, "B", "Y"), (None, "N", "Z2"), (3, "C", "Z")], key=str)
    assert (2, "B", "y") in rows(W.incremental_merge(target, batch, "k", update_columns=["v"]))
    assert (2, "b", "Y") in rows(W.incremental_merge(target, batch, "k", exclude_columns=["v"]))
    di = rows(W.incremental_delete_insert(target, batch, "k", predicate=F.col("w") == "never"))
    assert (2, "b", "y") in di and (2, "B", "Y") in di
    parts = spark.createDataFrame([("d1", 1), ("d2", 2), (None, 3)], "p string, v int")
    new = spark.createDataFrame([("d2", 20), (None, 30)], "p string, v int")
    assert rows(W.overwrite_partitions_dynamic(parts, new, ["p"])) == sorted(
        [("d1", 1), ("d2", 20), (None, 3), (None, 30)], key=str)
    static = W.overwrite_partitions_static(parts, new, "p", ["d1", "d9"])
    assert rows(static) == sorted([("d2", 2), (None, 3), ("d2", 20), (None, 30)], key=str)
    only = W.overwrite_partitions_static(parts, new, "p", ["d2"], only_listed=True)
    assert rows(only) == sorted([("d1", 1), (None, 3), ("d2", 20)], key=str)
    assert W.incremental_high_watermark(parts, None, "v").count() == 3
    assert rows(W.incremental_high_watermark(parts, new.where("v = 20"), "v")) == []
    assert rows(W.incremental_high_watermark(parts, parts.where("v = 2"), "v")) == sorted([("d2", 2), (None, 3)], key=str)


def test_predicate_merge_with_differing_target_rows(spark):
    from strata.operators import incremental as W

    # Made-up rows: key 1 has two different target rows, one matching the predicate.
    target = spark.createDataFrame([(1, 300.0, "t1"), (1, 10.0, "t2"), (2, 5.0, "t3")], "k int, eag double, tag string")
    batch = spark.createDataFrame([(1, 100.0, "b1", 1), (1, 400.0, "b2", 2), (1, 500.0, "b3", 3),
                                   (2, 260.0, "b4", 1), (2, 1.0, "b5", 2), (3, None, "b6", 1)],
                                  "k int, eag double, tag string, day int")
    got = sorted(tuple(r) for r in W.merge_with_predicate(
        target, batch, "k", "day", lambda col: col("eag") >= 250).collect())
    # Key 1: t1 matches and becomes b1 (100, no longer matching); b2 finds no match and is
    # inserted, then b3 updates it. Key 2: b4 inserted (t3 never matches), b5 updates it.
    assert got == sorted([(1, 100.0, "b1"), (1, 10.0, "t2"), (1, 500.0, "b3"), (2, 5.0, "t3"),
                          (2, 1.0, "b5"), (3, None, "b6")])


def test_partitioned_publish_by_range_and_time(spark, tmp_dir):
    wh = Warehouse(spark, root=os.path.join(tmp_dir, "wh"))
    df = spark.createDataFrame(
        [(130, dt.datetime(2024, 1, 31, 5), "b"), (99, dt.datetime(2024, 2, 1), "a"), (None, None, "c"),
         (4000, dt.datetime(2024, 2, 9), "d"), (-10, dt.datetime(2024, 2, 9), "e")],
        "bin long, ts timestamp_ntz, g string")
    by_range = P.partition_row_counts(P.publish_partitioned(wh, df, "by_range", "bin", 0, 4000, 100, ["g"]))
    assert {r.partition_key: r.row_count for r in by_range.collect()} == {
        "100": 1, "0": 1, "__NULL__": 1, "__UNPARTITIONED__": 2}
    by_month = P.partition_row_counts(P.publish_partitioned(wh, df, "by_month", "ts", cluster_by=["g"],
                                                            granularity="month"))
    assert {r.partition_key: r.row_count for r in by_month.collect()} == {
        "202401": 1, "202402": 3, "__NULL__": 1}
    assert wh.read("by_range").count() == 5


def test_python_aggregate_matches_composed_aggregate(spark, sf_small):
    from strata.functions import udf
    from strata.plans.models import Models

    occ = Models(spark, sf_small).stg_occurrences.where(F.col("collection_id").isNotNull())
    composed = {r.collection_id: r.age_span for r in occ.groupBy("collection_id").agg(
        udf.age_span(F.col("early_age_ma"), F.col("latest_age_ma")).alias("age_span")).collect()}
    span = udf.python_aggregate(udf.age_span_python, "double")
    python = {r.collection_id: r.age_span for r in occ.groupBy("collection_id").agg(
        span(F.col("early_age_ma"), F.col("latest_age_ma")).alias("age_span")).collect()}
    assert composed.keys() == python.keys()
    for k, v in composed.items():
        assert (v is None and python[k] is None) or abs(v - python[k]) < 1e-9


def test_worked_examples_for_loads(spark):
    from strata.operators import incremental as W

    schema = "k long, v string, p string"
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "c", "y"), (4, "d", None)], schema)
    batch = spark.createDataFrame([(2, "B", "x"), (5, "E", None)], schema)

    def kv(df):
        return sorted(f"{r.k}:{r.v}" for r in df.collect())

    assert kv(W.incremental_append(target, batch)) == ["1:a", "2:B", "2:b", "3:c", "4:d", "5:E"]
    assert kv(W.incremental_merge(target, batch, "k")) == ["1:a", "2:B", "3:c", "4:d", "5:E"]
    assert kv(W.incremental_delete_insert(target, batch, "k")) == ["1:a", "2:B", "3:c", "4:d", "5:E"]
    one = batch.withColumn("n", F.lit(1))
    assert kv(W.merge_with_predicate(target, one, "k", "n", lambda col: col("p") == "y")) == \
        ["1:a", "2:B", "2:b", "3:c", "4:d", "5:E"]
    assert kv(W.overwrite_partitions_dynamic(target, batch, ["p"])) == ["2:B", "3:c", "4:d", "5:E"]
    assert kv(W.overwrite_partitions_static(target, batch, "p", ["y"])) == ["1:a", "2:B", "2:b", "4:d", "5:E"]


def test_worked_examples_for_history(spark):
    from strata.operators import history as H

    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    schema = "k long, v string, updated_at timestamp_ntz"
    first = spark.createDataFrame([(1, "a", t1), (2, "b", t1), (3, "c", t1)], schema)
    second = spark.createDataFrame([(1, "A", t2), (2, "B", t1), (4, "d", t2)], schema)

    def versions(strategy, **kw):
        h = H.merge_run(None, first, "k", ["v"], t1, strategy, "updated_at", **kw)
        h = H.merge_run(h, second, "k", ["v"], t3, strategy, "updated_at", **kw)
        return sorted((r.k, r.v, r.dbt_valid_from, r.dbt_valid_to,
                       r["dbt_is_deleted"] if "dbt_is_deleted" in r.asDict() else None) for r in h.collect())

    assert versions("timestamp") == sorted([
        (1, "a", t1, t2, None), (1, "A", t2, None, None), (2, "b", t1, None, None),
        (3, "c", t1, None, None), (4, "d", t2, None, None)])
    assert versions("check") == sorted([
        (1, "a", t1, t3, None), (1, "A", t3, None, None), (2, "b", t1, t3, None),
        (2, "B", t3, None, None), (3, "c", t1, None, None), (4, "d", t3, None, None)])
    assert versions("timestamp", invalidate_deletes=True) == sorted([
        (1, "a", t1, t2, None), (1, "A", t2, None, None), (2, "b", t1, None, None),
        (3, "c", t1, t3, None), (4, "d", t2, None, None)])
    assert versions("timestamp", tombstones=True) == sorted([
        (1, "a", t1, t2, "False"), (1, "A", t2, None, "False"), (2, "b", t1, None, "False"),
        (3, "c", t1, t3, "False"), (3, "c", t3, None, "True"), (4, "d", t2, None, "False")])


def test_table_switches_to_new_rows_and_new_columns(spark, tmp_dir):
    wh = Warehouse(spark, root=os.path.join(tmp_dir, "wh"))
    for rows in (3, 5):
        assert wh.replace_table(spark.range(rows), "switched").count() == rows
        assert wh.location("switched").startswith("file:") and spark.table("switched").count() == rows
    wider = wh.replace_table(wh.read("switched").selectExpr("id", "id * 2 AS twice"), "switched")
    assert wider.columns == ["id", "twice"] and wider.count() == 5
