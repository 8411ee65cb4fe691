"""Time-sliced loads: rebuild whole event-time slices from every landed row.

A slice is rebuilt from all rows landed so far for its event time, so late rows reach their
slice and replaying a file cannot duplicate rows. `microbatch_stream` drives the same rebuild
from newly landed files with Structured Streaming: each micro-batch names the slices it
touches, and those slices are recomputed from the landed rows, stored by slice, and written with
dynamic partition overwrite, so a restart from the checkpoint or a replayed file converges to
the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import ntz
from strata.streaming.landed import (FILE, ROW, LandedStore, landed_stream, rebuild_slices,
                                     run_to_completion)

_UNITS = {"day", "hour", "month", "year"}


def slice_of(event_time: Column, batch_size: str = "day") -> Column:
    """The slice an event falls in: its calendar date for daily slices, else a truncated time."""
    if batch_size not in _UNITS:
        raise ValueError(batch_size)
    if batch_size == "day":
        return F.to_date(event_time)
    return F.date_trunc(batch_size, event_time.cast("timestamp_ntz")).cast("timestamp_ntz")


def microbatch_backfill(target: DataFrame, source: DataFrame, event_time: str, slice_col: str,
                        start: dt.date | dt.datetime, end: dt.date | dt.datetime,
                        batch_size: str = "day") -> DataFrame:
    """Replace every slice in [start, end) with all source rows of that slice.

    The target's slice column must have the batch size's granularity; slices outside the range
    are kept as they are. Running it twice gives the same rows.
    """
    lo, hi = F.lit(start), F.lit(end)
    if batch_size != "day":
        lo, hi = ntz(start), ntz(end)
    in_range = (F.col(slice_col) >= lo) & (F.col(slice_col) < hi)
    fresh = source.withColumn(slice_col, slice_of(F.col(event_time), batch_size)).where(in_range)
    kept = target.where(~F.coalesce(in_range, F.lit(False)))
    return kept.unionByName(fresh.select(*target.columns))


def microbatch_stream(spark: SparkSession, landing: str, schema: T.StructType, output: str,
                      store: str, checkpoint: str, event_time: str, slice_col: str = "event_day",
                      batch_size: str = "day", columns: list[str] | None = None,
                      max_files_per_trigger: int | None = None) -> None:
    """Keep a slice-partitioned Parquet table at `output` current from files landing in `landing`.

    Runs until the files present have been processed (available-now trigger). Each
    micro-batch adds its rows to `store`, partitioned by slice, and rebuilds the slices it
    touched from there, so no micro-batch reads the whole landing folder.
    """
    keep = columns or [f.name for f in schema.fields]
    stream = landed_stream(spark, landing, schema, max_files_per_trigger)
    landed = LandedStore(spark, store, [slice_col])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*keep, slice_of(F.col(event_time), batch_size).alias(slice_col), FILE, ROW)
        rebuild_slices(spark, rows, landed, output, lambda stored: stored.drop(FILE, ROW))

    run_to_completion(stream, handle, checkpoint)
