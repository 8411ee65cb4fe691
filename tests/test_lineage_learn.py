"""Hierarchy walks against a direct walk in Python; learned tables against held-out data."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.jobs import learn, lineage
from strata.plans import learn as M
from strata.plans.models import Models


def _walk(parent: dict, start):
    path, node = [start], start
    while True:
        nxt = parent.get(node)
        if nxt is None:
            return node, len(path) - 1, path, "root"
        if nxt not in parent:
            return node, len(path) - 1, path, "missing"
        if nxt in path:
            return node, len(path) - 1, path, "cycle"
        path.append(nxt)
        node = nxt


def _parents(df, node, par):
    out = {}
    for r in df[[node, par]].itertuples(index=False):
        n, p = r
        if n is None:
            continue
        p = None if p is None or (isinstance(p, float) and pd.isna(p)) else p
        if n not in out or (p is not None and (out[n] is None or p < out[n])):
            out[n] = p
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_taxon_lineage_matches_walk(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    parent = _parents(pd.read_parquet(os.path.join(folder, "taxa.parquet")), "oid", "par")
    got = {r.taxon_id: (r.root_taxon_id, r.depth, list(r.path), r.stop_reason)
           for r in lineage.taxon_lineage(spark, folder).collect()}
    assert got == {n: _walk(parent, n) for n in parent}


def test_lineage_stops_on_missing_and_cycles(spark):
    from strata.operators import graph as G
    # Made-up links: a loop a->b->a, a dangling parent, and a plain chain.
    links = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("c", "zz"), ("d", "e"), ("e", None)], "node string, next string")
    got = {r.n: (r.top, r.depth, list(r.path), r.stop_reason)
           for r in G.lineage(spark, links, "n", "top").collect()}
    parent = {"a": "b", "b": "a", "c": "zz", "d": "e", "e": None}
    assert got == {n: _walk(parent, n) for n in parent}
    assert got["c"] == ("c", 0, ["c"], "missing") and got["a"][3] == "cycle"


def test_interval_lineage_matches_walk(spark, odd_dir):
    geo = Models(spark, odd_dir).mart_geologic_time.select("interval_id", "parent_interval_id").toPandas()
    parent = _parents(geo, "interval_id", "parent_interval_id")
    got = {r.interval_id: (r.top_interval_id, r.depth, list(r.path), r.stop_reason)
           for r in lineage.interval_lineage(spark, odd_dir).collect()}
    assert got == {n: _walk(parent, n) for n in parent}


def test_synonym_resolution_matches_walk(spark, odd_dir):
    ops = pd.read_parquet(os.path.join(odd_dir, "taxonomic_opinions.parquet"))
    ruling = {}
    for r in ops[ops["otp"] == "C"].to_dict("records"):
        if r["tid"] is None:
            continue
        key = (r["opy"] if not pd.isna(r["opy"]) else float("-inf"), r["oid"])
        if r["tid"] not in ruling or key > ruling[r["tid"]][0]:
            ruling[r["tid"]] = (key, r)
    senior = {t: (r["par"] if r["sta"] in ("subjective synonym of", "objective synonym of", "replaced by")
                  and r["par"] is not None else None) for t, (_, r) in ruling.items()}
    expected = {}
    for t in senior:
        path, node = [t], t
        while senior.get(node) is not None and senior[node] not in path:
            node = senior[node]
            path.append(node)
        if senior.get(node) is not None:
            expected[t] = (None, None, True)
        else:
            expected[t] = (node, len(path) - 1, False)
    got = {r.taxon_id: (r.senior_taxon_id, r.hops, r.in_cycle)
           for r in lineage.synonym_resolution(spark, odd_dir).collect()}
    assert got == expected


def _auc(pairs):
    pos = [p for p, label in pairs if label == 1]
    neg = [p for p, label in pairs if label == 0]
    wins = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_environment_classifier_holdout_auc(spark, sf_mid):
    rows = learn.environment_classifier(spark, sf_mid).collect()
    assert len({r.collection_id for r in rows}) == len(rows)
    assert all(0.0 <= r.p_marine <= 1.0 for r in rows)
    holdout = [(r.p_marine, r.label) for r in rows if r.in_holdout and r.label is not None]
    assert len(holdout) > 20 and _auc(holdout) >= 0.75


def test_age_estimates_beat_global_mean_on_held_out_rows(spark, sf_mid):
    enriched = Models(spark, sf_mid).int_occurrences_enriched
    ok = M.usable_ages(F.col("early_age_ma"), F.col("latest_age_ma"))
    hide = M.holdout_flag(F.col("occurrence_id"), "01")
    truth = enriched.where(ok & hide).select("occurrence_id", F.col("midpoint_age_ma").alias("truth"))
    blanked = enriched.withColumn("early_age_ma", F.when(ok & hide, F.lit(None)).otherwise(F.col("early_age_ma")))
    est = M.undated_age_estimate(blanked).join(truth, "occurrence_id").toPandas()
    mean_age = enriched.where(ok & ~hide).agg(F.avg("midpoint_age_ma")).first()[0]
    assert est["estimated_age_ma"].notna().all()
    model_error = (est["estimated_age_ma"] - est["truth"]).abs().mean()
    baseline_error = (mean_age - est["truth"]).abs().mean()
    assert len(est) > 100 and model_error < 0.5 * baseline_error
    every = M.undated_age_estimate(enriched)
    assert every.count() == enriched.where(~F.coalesce(ok, F.lit(False))).count()
    assert every.where(ok | F.col("estimated_age_ma").isNull()).count() == 0
