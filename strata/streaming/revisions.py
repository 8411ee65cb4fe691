"""Streaming jobs over the occurrence revision feed: current state, daily edit counts and
editing sessions, each kept current from newly landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import ntz
from strata.operators.dedup import keep_first
from strata.schemas import RAW_SCHEMAS
from strata.streaming.landed import (FILE, ROW, LandedStore, hash_bucket, landed_stream,
                                     rebuild_slices, run_to_completion)

REVISIONS = RAW_SCHEMAS["occurrence_revisions"]
REVISION_COLUMNS = [f.name for f in REVISIONS.fields]
STATE = T.StructType([*REVISIONS.fields, T.StructField("bucket", T.IntegerType()), T.StructField("batch", T.LongType())])


class EventTimeBound:
    """The largest event time of each micro-batch, kept beside the output, and the lateness bound
    they imply: rows older than the largest of earlier batches minus `lateness` are dropped.

    A batch that runs again after a failure sees the same earlier batches, so it admits the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, lateness: dt.timedelta):
        self.spark, self.path, self.lateness = spark, path, lateness

    def admit(self, batch: DataFrame, batch_id: int, event_time: str) -> DataFrame:
        if batch_id == 0:
            return batch
        seen = self.spark.read.schema("high timestamp_ntz, batch long").parquet(self.path)
        high = seen.where(F.col("batch") < batch_id).agg(F.max("high").alias("high")).first()["high"]
        return batch if high is None else batch.where(F.col(event_time) >= ntz(high - self.lateness))

    def advance(self, batch: DataFrame, batch_id: int, event_time: str) -> None:
        batch.agg(F.max(event_time).alias("high")).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def latest_state(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The state table as of its last micro-batch, or as of the last one `before` a given batch.

    Every batch stores new versions of the buckets it touched; a bucket's newest version counts.
    """
    stored = spark.read.schema(STATE).parquet(output)
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    newest = stored.groupBy("bucket").agg(F.max("batch").alias("batch"))
    return stored.join(newest, ["bucket", "batch"], "left_semi").select(*REVISION_COLUMNS, "bucket")


def stream_latest_state(spark: SparkSession, landing_glob: str, output: str, checkpoint: str,
                        buckets: int = 64) -> None:
    """Upsert each landed revision into a state table holding, per oid, the record with the
    greatest dmd, then fetched_at. Late-landing older edits never overwrite newer ones.

    The state is partitioned by a hash bucket of oid. A micro-batch merges its rows into the
    buckets they fall in and stores these as new versions, in a folder of its own, so a failure
    while writing leaves the versions before it whole. `latest_state` reads the result. The
    output belongs to one checkpoint; choose `buckets` so that one of them is a few files.
    """
    stream = landed_stream(spark, landing_glob, REVISIONS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*REVISION_COLUMNS, hash_bucket(F.col("oid"), buckets).alias("bucket"))
        if batch_id > 0:
            touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
            rows = rows.unionByName(latest_state(spark, output, batch_id).where(F.col("bucket").isin(touched)))
        merged = keep_first(rows, ["oid"], ["dmd", "fetched_at"], descending=True)
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    run_to_completion(stream, upsert, checkpoint)


def stream_daily_edit_counts(spark: SparkSession, landing_glob: str, output: str, store: str,
                             checkpoint: str, lateness: dt.timedelta = dt.timedelta(days=61)) -> None:
    """Edits, distinct occurrences and distinct taxa per one-day event-time window of dmd.

    Rows landing more than `lateness` behind the largest event time seen are dropped; every
    window a micro-batch touches is recomputed from all rows landed for it.
    """
    stream = landed_stream(spark, landing_glob, REVISIONS)
    landed = LandedStore(spark, store, ["day"])
    bound = EventTimeBound(spark, f"{output.rstrip('/')}_event_time", lateness)

    def rebuild(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day").agg(
            F.count(F.lit(1)).alias("edits"), F.count_distinct("oid").alias("occurrences"),
            F.count_distinct("tid").alias("taxa"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        admitted = bound.admit(batch, batch_id, "dmd")
        rows = admitted.select("oid", "tid", "dmd", F.to_date("dmd").alias("day"), FILE, ROW)
        rebuild_slices(spark, rows, landed, output, rebuild)
        bound.advance(admitted, batch_id, "dmd")

    run_to_completion(stream, handle, checkpoint)


def daily_windows(table: DataFrame) -> DataFrame:
    """The stored daily counts as [window_start, window_end) rows."""
    start = F.col("day").cast("timestamp_ntz")
    return table.select(start.alias("window_start"),
                        (start + F.expr("INTERVAL 1 DAY")).alias("window_end"),
                        F.col("edits").cast("long"), F.col("occurrences").cast("long"),
                        F.col("taxa").cast("long"))


def sessions(rows: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Editing sessions per oid: a row within `gap` after the previous one joins its session.

    Sessions are first found inside each (oid, calendar day) bucket, so one occurrence's edits
    are spread over as many tasks as it has edit days. Only the first and last session of a
    bucket can continue across midnight; those (at most two per bucket) are then stitched in
    order per oid, and sessions in the middle of a bucket are final as found.
    """
    g = F.make_dt_interval(secs=F.lit(gap.total_seconds()))
    w = Window.partitionBy("oid", "_day").orderBy("dmd")
    prev = F.lag("dmd").over(w)
    local = (rows.select("oid", "dmd").withColumn("_day", F.to_date("dmd"))
             .withColumn("_new", (prev.isNull() | (F.col("dmd") > prev + g)).cast("int")))
    local = local.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    found = local.groupBy("oid", "_day", "_local").agg(
        F.min("dmd").alias("first"), F.max("dmd").alias("last"), F.count(F.lit(1)).alias("edits"))
    found = found.withColumn("_count", F.max("_local").over(Window.partitionBy("oid", "_day")))
    edge = (F.col("_local") == 1) | (F.col("_local") == F.col("_count"))
    middle = found.where(~edge).select("oid", "first", "last", "edits")
    ends = found.where(edge)
    wo = Window.partitionBy("oid").orderBy("first")
    before = F.lag("last").over(wo)
    ends = ends.withColumn("_new", (before.isNull() | (F.col("first") > before + g)).cast("int"))
    ends = ends.withColumn("_session", F.sum("_new").over(wo.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = ends.groupBy("oid", "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("edits").alias("edits"))
    out = middle.unionByName(stitched.select("oid", "first", "last", "edits"))
    return out.select("oid", F.col("first").alias("session_start"), (F.col("last") + g).alias("session_end"),
                      F.col("edits").cast("long").alias("edits"))


def stream_edit_sessions(spark: SparkSession, landing_glob: str, output: str, store: str,
                         checkpoint: str, gap: dt.timedelta = dt.timedelta(minutes=30),
                         lateness: dt.timedelta = dt.timedelta(days=61), buckets: int = 64) -> None:
    """Per-oid editing sessions, recomputed for the oid buckets each micro-batch touches."""
    stream = landed_stream(spark, landing_glob, REVISIONS)
    landed = LandedStore(spark, store, ["bucket"])
    bound = EventTimeBound(spark, f"{output.rstrip('/')}_event_time", lateness)

    def rebuild(rows: DataFrame) -> DataFrame:
        return sessions(rows, gap).withColumn("bucket", hash_bucket(F.col("oid"), buckets))

    def handle(batch: DataFrame, batch_id: int) -> None:
        admitted = bound.admit(batch, batch_id, "dmd")
        rows = admitted.select("oid", "dmd", hash_bucket(F.col("oid"), buckets).alias("bucket"), FILE, ROW)
        rebuild_slices(spark, rows, landed, output, rebuild)
        bound.advance(admitted, batch_id, "dmd")

    run_to_completion(stream, handle, checkpoint)


SESSION_SCHEMA = T.StructType([
    T.StructField("oid", T.StringType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("edits", T.LongType())])
