"""Histories that are kept between runs: each update reads only new runs, and a repeated one changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from strata.jobs import loads as jobs
from strata.sinks.history import StoredHistory
from strata.sources.tables import read_raw
from tests.oracle import rows_of
from tests.test_loads import _month_runs, _revisions, _source


def files_in(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


@pytest.mark.parametrize("options", [{"updated_at": "dmd"}, {}, {"invalidate_deletes": True}, {"tombstones": True}],
                         ids=["time", "check", "closed", "deletions"])
def test_updates_in_parts_equal_one_pass(spark, odd_dir, tmp_dir, options):
    runs = jobs.monthly_snapshots(read_raw(spark, odd_dir, "occurrence_revisions")).cache()
    whole, parts = (StoredHistory(spark, f"{tmp_dir}/{name}", "oid", jobs.run_time, **options) for name in ("whole", "parts"))
    assert whole.take(runs, 26, jobs.TRACKED)
    for last in (0, 1, 9, 10, 26):
        assert parts.take(runs, last, jobs.TRACKED)
    assert rows_of(parts.read().toPandas()) == rows_of(whole.read().toPandas())
    before = files_in(tmp_dir)
    assert not parts.take(runs, 26, jobs.TRACKED) and not parts.take(runs, 4, jobs.TRACKED)
    assert files_in(tmp_dir) == before


def test_interrupted_update_does_not_count(spark, sf_small, tmp_dir):
    runs = jobs.monthly_snapshots(read_raw(spark, sf_small, "occurrence_revisions")).cache()
    history = StoredHistory(spark, f"{tmp_dir}/h", "oid", jobs.run_time)
    with pytest.raises(ValueError):
        history.read()
    history.take(runs, 3, jobs.TRACKED)
    # The made-up remains of an update that wrote its versions but never reached the record.
    part = history.updates()[0]["part"]
    shutil.copytree(f"{tmp_dir}/h/versions/part={part}", f"{tmp_dir}/h/versions/part=4-interrupted")
    whole = StoredHistory(spark, f"{tmp_dir}/w", "oid", jobs.run_time)
    whole.take(runs, 5, jobs.TRACKED)
    history.take(runs, 5, jobs.TRACKED)
    assert rows_of(history.read().toPandas()) == rows_of(whole.read().toPandas())


def test_jobs_continue_a_history(spark, sf_small, tmp_dir):
    feed = read_raw(spark, sf_small, "occurrence_revisions")
    feed.where(F.col("fetched_at") < F.lit("2025-03-01").cast("timestamp_ntz")).write.parquet(f"{tmp_dir}/early/occurrence_revisions.parquet")
    history = StoredHistory(spark, f"{tmp_dir}/h", "oid", jobs.run_time)
    history.take(jobs.monthly_snapshots(read_raw(spark, f"{tmp_dir}/early", "occurrence_revisions")), 13, jobs.TRACKED)
    continued = jobs.scd2_check(spark, sf_small, f"{tmp_dir}/h")
    assert [u["last_run"] for u in history.updates()] == [13, 26]
    assert rows_of(continued.toPandas()) == rows_of(jobs.scd2_check(spark, sf_small).toPandas())


def _replay_positions(revs):
    versions, open_by = [], {}
    for run_ts in _month_runs():
        tracked = ["pln", "pla"] + (["gpl"] if run_ts >= dt.datetime(2025, 1, 1) else [])
        models = {r["pm1"] for r in revs} - {None}
        source = {(oid, m): r for m in models for oid, r in _source([r for r in revs if r["pm1"] == m], run_ts).items()}
        for key, row in source.items():
            cur = open_by.get(key)
            if cur and run_ts != dt.datetime(2025, 1, 1) and all(cur[c] == row[c] for c in tracked):
                continue
            if cur:
                cur["dbt_valid_to"] = run_ts
            open_by[key] = {"oid": key[0], "pm1": key[1], "gpl": None, **{c: row[c] for c in tracked}, "dbt_updated_at": run_ts,
                            "dbt_valid_from": run_ts, "dbt_valid_to": None}
            versions.append(open_by[key])
    return versions


def test_positions_equal_a_replay(spark, sf_small, odd_dir, tmp_dir):
    import pandas as pd

    for name, folder in (("small", sf_small), ("odd", odd_dir)):
        location = f"{tmp_dir}/{name}"
        got = jobs.paleo_position_history(spark, folder, location).drop("dbt_scd_id").toPandas()
        expected = pd.DataFrame(_replay_positions(_revisions(folder)))[list(got.columns)]
        assert rows_of(got) == rows_of(expected) and expected["gpl"].notna().any()
        before = files_in(location)
        again = jobs.paleo_position_history(spark, folder, location)
        assert files_in(location) == before and again.count() == len(got)
