"""Incremental-load, history and time-slice jobs over the occurrence revision feed.

The revision feed is cut into the batches a daily loader would have seen: the rows landed on
one calendar date of `fetched_at`, applied in date order. History jobs see monthly runs: the
run at the first instant of a month reads the latest record per occurrence among the rows
landed in the month before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import ntz
from strata.operators import history as H
from strata.operators import incremental as W
from strata.operators.dedup import keep_first
from strata.plans.enrich import occurrences_enriched
from strata.plans.models import Models
from strata.plans.staging import rename
from strata.schemas import OCCURRENCE_FIELDS
from strata.session import fresh_path
from strata.sinks.edited_table import EditedTable
from strata.sinks.history import StoredHistory
from strata.sinks.warehouse import Warehouse
from strata.sources.tables import read_raw
from strata.streaming.microbatch import microbatch_backfill as backfill_slices
from strata.streaming.microbatch import slice_of

OCCURRENCE_CODES = [name for name, _ in OCCURRENCE_FIELDS]
SLICE_COLUMNS = ["oid", "dmd", "fetched_at", "cid", "tid", "tna", "eag", "lag", "flg"]
TRACKED = ["tid", "tna", "eag", "lag", "flg"]
FIRST_RUN = dt.date(2024, 2, 1)
FIRST_LANDING_MONTH = dt.date(2024, 1, 1)
LAST_RUN = dt.date(2026, 4, 1)


def landing_date() -> Column:
    """The calendar date a revision landed on."""
    return F.to_date("fetched_at")


def daily_batches(revisions: DataFrame) -> DataFrame:
    """Revision rows projected to the occurrence codes, with their landing date and edit times."""
    return revisions.select(*OCCURRENCE_CODES, "dmd", "fetched_at", landing_date().alias("land_date"))


def incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences with every landed revision appended, day by day."""
    target = read_raw(spark, folder, "occurrences")
    return W.incremental_append(target, daily_batches(read_raw(spark, folder, "occurrence_revisions")))


def incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences upserted with the daily revision batches on the occurrence id."""
    target = read_raw(spark, folder, "occurrences")
    batches = daily_batches(read_raw(spark, folder, "occurrence_revisions"))
    return W.incremental_merge(target, batches, "oid", batch_order=["land_date", "dmd", "fetched_at"])


def merge_feed_with_new_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences by palaeo-model, kept current from a feed that brings new fields.

    The stored table is widened first. Each day's latest row per occurrence and model then updates the
    rows of both, or is inserted; a row without a model matches none, so it is inserted every day.
    """
    warehouse, name = Warehouse(spark), "occurrences_by_model"
    feed = read_raw(spark, folder, "occurrence_revisions")
    target = warehouse.replace_table(read_raw(spark, folder, "occurrences"), name)
    target = warehouse.add_columns(name, [f for f in feed.schema.fields if f.name not in target.columns])
    batches = feed.select(*target.columns, landing_date().alias("land_date"))
    return warehouse.replace_table(W.merge_batches(target, batches, ["oid", "pm1"], "land_date", ["dmd", "fetched_at"]), name)


def incremental_merge_with_predicate(spark: SparkSession, folder: str,
                                     min_early_age: float = 250.0) -> DataFrame:
    """Upserts whose match also needs the target row's early age to be at least `min_early_age`."""
    target = read_raw(spark, folder, "occurrences")
    batches = daily_batches(read_raw(spark, folder, "occurrence_revisions"))
    per_day = keep_first(batches, ["oid", "land_date"], ["dmd", "fetched_at"], descending=True)
    return W.merge_with_predicate(target, per_day.drop("dmd", "fetched_at"), "oid", "land_date",
                                  lambda col: col("eag") >= F.lit(min_early_age))


def incremental_delete_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences with each day's revised ids deleted and the batch inserted."""
    target = read_raw(spark, folder, "occurrences")
    batches = daily_batches(read_raw(spark, folder, "occurrence_revisions"))
    return W.incremental_delete_insert(target, batches, "oid", batch_order="land_date")


def _slices(revisions: DataFrame) -> DataFrame:
    return revisions.select(*SLICE_COLUMNS, slice_of(F.col("dmd")).alias("event_day"))


def overwrite_partitions_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """Daily landings loaded into event-day partitions, each batch replacing its days."""
    rows = _slices(read_raw(spark, folder, "occurrence_revisions")).withColumn("land_date", landing_date())
    empty = rows.select(*SLICE_COLUMNS, "event_day").limit(0)
    return W.overwrite_partitions_dynamic(empty, rows, ["event_day"], batch_order="land_date")


def overwrite_partitions_static(spark: SparkSession, folder: str) -> DataFrame:
    """Two listed months cleared and replaced by a later batch."""
    cut = dt.datetime(2025, 7, 1)
    rows = read_raw(spark, folder, "occurrence_revisions").select(
        *SLICE_COLUMNS, F.date_format("dmd", "yyyy-MM").alias("event_month"))
    target = rows.where(F.col("fetched_at") < ntz(cut))
    batch = rows.where(F.col("fetched_at") >= ntz(cut))
    return W.overwrite_partitions_static(target, batch, "event_month", ["2025-05", "2025-06"])


def incremental_high_watermark(spark: SparkSession, folder: str, full_refresh: bool = False) -> DataFrame:
    """The revision rows a run after the target's latest landing would load."""
    source = read_raw(spark, folder, "occurrence_revisions").select(*SLICE_COLUMNS)
    target = source.where(F.col("fetched_at") < ntz(dt.datetime(2025, 1, 1)))
    return W.incremental_high_watermark(source, target, "fetched_at", full_refresh)


def evolve_schema(spark: SparkSession, folder: str, policy: str = "append_new_columns") -> DataFrame:
    """Load the revision feed into a stored occurrence table whose columns first follow the feed's.

    Returns one row per column of the stored table.
    """
    warehouse = Warehouse(spark)
    target = warehouse.replace_table(read_raw(spark, folder, "occurrences"), "evolving_occurrences")
    batch = read_raw(spark, folder, "occurrence_revisions")
    stored = warehouse.replace_table(W.load_with_schema_change(target, batch, policy), "evolving_occurrences")
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(stored.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def microbatch_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild May 2024's event-day slices from every landed row."""
    source = read_raw(spark, folder, "occurrence_revisions").select(*SLICE_COLUMNS)
    target = _slices(source.where(F.col("fetched_at") < ntz(dt.datetime(2024, 6, 1))))
    return backfill_slices(target, source, "dmd", "event_day", dt.date(2024, 5, 1), dt.date(2024, 6, 1))


def update_occurrence_mart(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The occurrence mart at `location`, brought up to date with the edits landed since its last run.

    A new mart is built from the occurrences first, in the shared folder when there is no location. Each
    calendar month of landings is a run: only the latest record of every occurrence edited in it is
    enriched. Months that the mart knows are skipped.
    """
    mart = EditedTable(spark, location or fresh_path(spark, "occurrence-mart"), "occurrence_id")
    feed, models = read_raw(spark, folder, "occurrence_revisions"), Models(spark, folder)
    if mart.last_run() < 0:
        mart.take(models.mart_occurrences, 0)
    month = F.year("fetched_at") * 12 + F.month("fetched_at") - 1
    landed = feed.withColumn("run", month).where(F.col("run") > mart.last_run())
    runs = sorted(r.run for r in landed.select("run").distinct().collect())
    if runs:
        # Sites and taxa are looked up once for the edits of all new runs, not anew in each.
        latest = rename(keep_first(landed, ["run", "oid"], ["dmd", "fetched_at"]), "occurrences", keep=["dmd", "run"])
        enriched = occurrences_enriched(latest, models.stg_collections, models.stg_taxa, carry=["dmd", "run"])
        path = fresh_path(spark, "enriched-edits")
        enriched.write.partitionBy("run").parquet(path)
        edits = spark.read.schema(enriched.schema).parquet(path)
    for run in runs:
        mart.take(edits.where(F.col("run") == run).drop("run"), run, edited_at="dmd")
    return mart.read()


# history ----------------------------------------------------------------------------------
def run_time(run: Column) -> Column:
    """Timestamp of monthly run number `run` (0 is the first run)."""
    return F.add_months(F.lit(FIRST_RUN), run.cast("int")).cast("timestamp_ntz")


def _months(a: dt.date, b: dt.date) -> int:
    return (b.year - a.year) * 12 + b.month - a.month


def _first_of_month(start: dt.date, months: int) -> dt.date:
    year, month = divmod(start.month - 1 + months, 12)
    return dt.date(start.year + year, month + 1, 1)


def month_count() -> int:
    """Number of monthly runs."""
    return _months(FIRST_RUN, LAST_RUN) + 1


def landing_month(landed: Column) -> Column:
    """Number of the monthly run that first sees a row landed at this time."""
    return (F.year(landed) - FIRST_LANDING_MONTH.year) * 12 + F.month(landed) - FIRST_LANDING_MONTH.month


def monthly_snapshots(revisions: DataFrame) -> DataFrame:
    """Per run and oid, the record with the greatest dmd, then fetched_at, among the rows landed
    in the month before the run."""
    rows = revisions.select("oid", "dmd", "fetched_at", *TRACKED, landing_month(F.col("fetched_at")).alias("run")) \
        .where((F.col("run") >= 0) & (F.col("run") <= _months(FIRST_RUN, LAST_RUN)))
    return keep_first(rows, ["oid", "run"], ["dmd", "fetched_at"], descending=True)


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_snapshots(read_raw(spark, folder, "occurrence_revisions"))


def _published(history: StoredHistory, name: str) -> DataFrame:
    versions = history.read()
    versions.createOrReplaceTempView(name)
    return versions


def keep_history(spark: SparkSession, folder: str, name: str, location: str | None, **options) -> DataFrame:
    """Bring the history at `location` up to date with the monthly runs that it lacks; `name` is its view.

    A new history takes in its first run, then all others. Without a location, a new history is
    made in the shared folder.
    """
    history = StoredHistory(spark, location or fresh_path(spark, "occurrence-history"), "oid", run_time, **options)
    last, since = _months(FIRST_RUN, LAST_RUN), history.last_run()
    if since < last:
        landed = read_raw(spark, folder, "occurrence_revisions").where(
            F.col("fetched_at") >= ntz(_first_of_month(FIRST_LANDING_MONTH, since + 1)))
        runs = monthly_snapshots(landed)
        if since < 0:
            history.take(runs, 0, TRACKED)
        history.take(runs, last, TRACKED)
    return _published(history, name)


def scd2_initial(spark: SparkSession, folder: str) -> DataFrame:
    """First history versions of the occurrences tracked in January 2024."""
    first = _snapshots(spark, folder).where(F.col("run") == 0)
    return Warehouse(spark).replace_table(H.scd2_initial(first, "oid", TRACKED, "dmd"), "occurrence_history_start")


def scd2_timestamp(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Monthly type 2 history of occurrences by modification time."""
    return keep_history(spark, folder, "occurrence_history_by_time", location, updated_at="dmd")


def scd2_check(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Monthly type 2 history of occurrences by comparing tracked columns."""
    return keep_history(spark, folder, "occurrence_history", location)


def scd2_invalidate_deletes(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Monthly history that also closes occurrences missing from a run."""
    return keep_history(spark, folder, "occurrence_history_closed", location, invalidate_deletes=True)


def scd2_tombstones(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Monthly history that records missing occurrences as deletion versions."""
    return keep_history(spark, folder, "occurrence_history_deletions", location, tombstones=True)


def paleo_position_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Monthly history of each occurrence's ancient position under each palaeo-model.

    The plate id is tracked from the run of January 2025 on. Every run is merged into the stored
    history by itself, as a monthly job would; runs that the history knows are skipped.
    """
    history = StoredHistory(spark, location or fresh_path(spark, "position-history"), ["oid", "pm1"], run_time)
    rows = read_raw(spark, folder, "occurrence_revisions").where(F.col("pm1").isNotNull())
    with_plate = _months(FIRST_RUN, dt.date(2025, 1, 1))
    for run in range(history.last_run() + 1, _months(FIRST_RUN, LAST_RUN) + 1):
        start, end = (ntz(_first_of_month(FIRST_LANDING_MONTH, k)) for k in (run, run + 1))
        landed = rows.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))
        tracked = ["pln", "pla", *(["gpl"] if run >= with_plate else [])]
        latest = keep_first(landed.select("oid", "pm1", "dmd", "fetched_at", *tracked), ["oid", "pm1"], ["dmd", "fetched_at"])
        history.take(latest.withColumn("run", F.lit(run)), run, tracked)
    return _published(history, "paleo_positions")
