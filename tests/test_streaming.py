"""Streams resumed from their checkpoint, with rows that land twice, late or without a day."""

from __future__ import annotations

import datetime as dt

from strata.schemas import RAW_SCHEMAS
from strata.streaming.microbatch import microbatch_stream
from strata.streaming.revisions import latest_state, stream_latest_state

SCHEMA = RAW_SCHEMAS["occurrence_revisions"]


def land(spark, folder, rows):
    """Revisions made up for the test: (oid, day of edit, name)."""
    full = [{"oid": oid, "dmd": day and dt.datetime(2024, 1, day), "fetched_at": dt.datetime(2024, 2, 1), "tna": name}
            for oid, day, name in rows]
    spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMA.fields) for r in full], SCHEMA) \
        .write.mode("append").parquet(folder)


def test_latest_state_survives_replays(spark, tmp_dir):
    def run():
        stream_latest_state(spark, f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", buckets=2)
        return {(r.oid, r.tna) for r in latest_state(spark, f"{tmp_dir}/out").collect()}

    land(spark, f"{tmp_dir}/landing", [("o1", 5, "first"), ("o2", 5, "only")])
    assert run() == {("o1", "first"), ("o2", "only")}
    land(spark, f"{tmp_dir}/landing", [("o1", 6, "second"), ("o3", 1, "new")])
    after = {("o1", "second"), ("o2", "only"), ("o3", "new")}
    assert run() == after
    land(spark, f"{tmp_dir}/landing", [("o1", 5, "first"), ("o2", 5, "only")])
    assert run() == after
    assert {(r.oid, r.tna) for r in latest_state(spark, f"{tmp_dir}/out", before=1).collect()} == \
        {("o1", "first"), ("o2", "only")}


def test_late_and_undated_rows_reach_their_slice(spark, tmp_dir):
    def run():
        microbatch_stream(spark, f"{tmp_dir}/landing", SCHEMA, f"{tmp_dir}/out", f"{tmp_dir}/store",
                          f"{tmp_dir}/checkpoint", "dmd", columns=["oid", "dmd"])
        stored = spark.read.parquet(f"{tmp_dir}/out")
        return sorted((r.oid, r.event_day and r.event_day.day) for r in stored.collect())

    land(spark, f"{tmp_dir}/landing", [("o1", 5, "a"), ("o2", 6, "b"), ("o3", None, "c")])
    assert run() == [("o1", 5), ("o2", 6), ("o3", None)]
    land(spark, f"{tmp_dir}/landing", [("o4", 5, "late"), ("o5", None, "undated")])
    assert run() == [("o1", 5), ("o2", 6), ("o3", None), ("o4", 5), ("o5", None)]
