"""The daily run: a clean ingest rebuilds and tests everything; a failed one changes nothing."""

from __future__ import annotations

import os
import shutil

import pandas as pd

from strata.jobs import ingest, publish
from strata.sinks.warehouse import Warehouse


def _copy_tables(src: str, dst: str) -> None:
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(src, name), os.path.join(dst, name))


def test_daily_refresh_runs_all_tests(spark, sf_small):
    rows = publish.daily_refresh(spark, sf_small).collect()
    assert len(rows) == 51 and all(r.failures is not None for r in rows)
    outcomes = {r.endpoint: r.outcome for r in ingest.ingest_all_endpoints(spark, sf_small).collect()}
    wh = Warehouse(spark)
    if outcomes["occs/list.json"] == "loaded":
        stored = wh.read("occurrences").count()
        raw_test = [r for r in rows if r.model == "stg_occurrences" and r.test_kind == "not_null"]
        assert stored > 0 and raw_test and raw_test[0].passed


def test_daily_refresh_stops_after_a_failed_ingest(spark, sf_small, tmp_dir):
    _copy_tables(sf_small, tmp_dir)
    pages = pd.read_parquet(os.path.join(tmp_dir, "api_pages.parquet"))
    # Made-up failure: the latest occurrence run's first page answers 502.
    occ = pages[(pages["endpoint"] == "occs/list.json") & (pages["offset"] == 0)]
    latest_run = occ.sort_values("fetched_at").iloc[-1]["run_id"]
    hit = (pages["run_id"] == latest_run) & (pages["endpoint"] == "occs/list.json") & (pages["offset"] == 0)
    pages.loc[hit, "status"] = 502
    pages.loc[hit, "body"] = "<html>502 Bad Gateway</html>"
    pages.to_parquet(os.path.join(tmp_dir, "api_pages.parquet"), index=False)
    outcomes = [tuple(r) for r in ingest.ingest_all_endpoints(spark, tmp_dir).collect()]
    assert outcomes[0][3] == "failed" and all(o[3] == "skipped" for o in outcomes[1:])
    assert publish.daily_refresh(spark, tmp_dir).count() == 0
