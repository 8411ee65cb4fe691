"""Type 2 history (slowly changing dimensions) from a sequence of source snapshots.

A history table is fully determined by the snapshots it has seen: for each key, the runs in
which it was present, with its tracked values. So instead of merging run after run, the
history after any number of runs is computed in one pass: the snapshots are partitioned by key
and each key's runs (one row per run, so a group is never larger than the number of runs) are
scanned with window functions to find where versions start and end. The same scan continues a
history: versions left open by earlier runs come first in their key's scan, so only the new runs
are read (`strata.sinks.history` stores histories this way).

Snapshots carry the key (one column or several), an integer run number `run` (0, 1, 2, ...), the tracked columns and,
for the timestamp strategy, the source's update time. `run_time(run)` maps a run number to its
timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import ntz
from strata.operators.incremental import key_columns, same_key

SCD_ID, UPDATED_AT, VALID_FROM, VALID_TO, IS_DELETED = (
    "dbt_scd_id", "dbt_updated_at", "dbt_valid_from", "dbt_valid_to", "dbt_is_deleted")


def version_id(keys: Sequence[Column], updated_at: Column) -> Column:
    """Hex MD5 of the key columns and the update time, pipe-joined, NULL as empty text."""
    return F.md5(F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in [*keys, updated_at]]))


def _finish(df: DataFrame, keys: Sequence[str], tracked: Sequence[str], deleted: bool) -> DataFrame:
    cols = [*keys, *tracked, version_id([F.col(k) for k in keys], F.col(UPDATED_AT)).alias(SCD_ID), UPDATED_AT,
            VALID_FROM, VALID_TO]
    if deleted:
        cols.append(IS_DELETED)
    return df.select(*cols)


def scd2_initial(snapshot: DataFrame, key: str | Sequence[str], tracked: Sequence[str], updated_at: str,
                 valid_to_current=None) -> DataFrame:
    """One open version per source row, valid from its update time."""
    keys = key_columns(key)
    end = ntz(valid_to_current)
    out = snapshot.select(*keys, *tracked, F.col(updated_at).cast("timestamp_ntz").alias(UPDATED_AT),
                          F.col(updated_at).cast("timestamp_ntz").alias(VALID_FROM), end.alias(VALID_TO))
    return _finish(out, keys, tracked, False)


def _seeded(snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str], run: str, extra: dict[str, Column],
            open_versions: DataFrame | None, seed_extra: dict[str, Column]) -> DataFrame:
    """Snapshot rows, preceded by the versions still open from earlier runs as rows of run -1."""
    rows = snapshots.select(*keys, F.col(run).cast("long").alias("_run"), *tracked, *[c.alias(n) for n, c in extra.items()],
                            F.lit(None).cast("timestamp_ntz").alias("_from"))
    if open_versions is None:
        return rows
    known = {c: F.col(c) if c in open_versions.columns else F.lit(None).cast(snapshots.schema[c].dataType) for c in tracked}
    seeds = open_versions.select(*keys, F.lit(-1).cast("long").alias("_run"), *[c.alias(n) for n, c in known.items()],
                                 *[c.alias(n) for n, c in seed_extra.items()], F.col(VALID_FROM).alias("_from"))
    return rows.unionByName(seeds)


def history_by_timestamp(snapshots: DataFrame, key: str | Sequence[str], tracked: Sequence[str], updated_at: str,
                         run: str = "run", open_versions: DataFrame | None = None) -> DataFrame:
    """Timestamp strategy: a version opens when a key's update time is strictly later than the
    open version's; it is valid from that update time until the next version's.

    `open_versions` are those left open by earlier runs. They are part of the result, closed
    where a run closes them, so the result replaces them in the stored history.
    """
    keys = key_columns(key)
    w = Window.partitionBy(*keys).orderBy("_run")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = _seeded(snapshots, keys, tracked, run, {"_ts": F.col(updated_at).cast("timestamp_ntz")},
                   open_versions, {"_ts": F.col(VALID_FROM)})
    starts = rows.withColumn("_latest", F.max("_ts").over(before)).where(F.col("_latest").isNull() | (F.col("_ts") > F.col("_latest")))
    out = starts.select(*keys, *tracked, F.col("_ts").alias(UPDATED_AT), F.col("_ts").alias(VALID_FROM),
                        F.lead("_ts").over(w).alias(VALID_TO))
    return _finish(out, keys, tracked, False)


def history_by_check(snapshots: DataFrame, key: str | Sequence[str], tracked: Sequence[str],
                     run_time: Callable[[Column], Column], last_run: int, run: str = "run",
                     invalidate_deletes: bool = False, tombstones: bool = False,
                     open_versions: DataFrame | None = None) -> DataFrame:
    """Check strategy: a version opens at the run where a key first appears or its tracked
    values change (NULL equal to NULL), and is dated by the run time.

    With `invalidate_deletes`, a key absent from a run has its open version closed at that run
    and reopens on return. With `tombstones`, the closing also opens a deletion version with
    the last values, flagged 'True', which closes when the key returns.

    Runs are numbered from 0 to `last_run`. `open_versions` are those left open by the run
    before run 0. They are part of the result, closed where a run closes them, so the result
    replaces them in the stored history. Tracked columns that they lack are NULL in them, and a
    key's first snapshot then opens a new version whatever its values.
    """
    keys = key_columns(key)
    closes_on_absence = invalidate_deletes or tombstones
    graves = open_versions.where(F.col(IS_DELETED) == "True") if tombstones and open_versions is not None else None
    living = open_versions.where(F.col(IS_DELETED) != "True") if graves is not None else open_versions
    w = Window.partitionBy(*keys).orderBy("_run")
    values = F.struct(*[F.col(c) for c in tracked])
    prev_run = F.lag("_run").over(w)
    changed = prev_run.isNull() | ~values.eqNullSafe(F.lag(values).over(w))
    if closes_on_absence:
        changed = changed | (prev_run != F.col("_run") - 1)
    if open_versions is not None and set(tracked) - set(open_versions.columns):
        changed = changed | (prev_run == -1)
    marked = (_seeded(snapshots, keys, tracked, run, {}, living, {})
              .withColumn("_start", changed)
              .withColumn("_next_run", F.lead("_run").over(w)))
    marked = marked.withColumn(
        "_version", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy(*keys, "_version").agg(
        F.min("_run").alias("_first"), F.max("_run").alias("_last"), F.min("_from").alias("_from"),
        F.max_by(F.col("_next_run"), F.col("_run")).alias("_next_run"),
        *[F.min_by(F.col(c), F.col("_run")).alias(c) for c in tracked])
    start_ts = F.coalesce("_from", run_time(F.col("_first")))
    if closes_on_absence:
        end_ts = F.when(F.col("_last") < F.lit(last_run), run_time(F.col("_last") + 1))
    else:
        end_ts = F.when(F.col("_next_run").isNotNull(), run_time(F.col("_next_run")))
    live = versions.select(*keys, *tracked, start_ts.alias(UPDATED_AT), start_ts.alias(VALID_FROM),
                           end_ts.alias(VALID_TO), F.lit("False").alias(IS_DELETED))
    if not tombstones:
        return _finish(live, keys, tracked, False)
    gone = versions.where((F.col("_last") < F.lit(last_run)) &
                          (F.col("_next_run").isNull() | (F.col("_next_run") > F.col("_last") + 1)))
    dead_from = run_time(F.col("_last") + 1)
    dead = gone.select(*keys, *tracked, dead_from.alias(UPDATED_AT), dead_from.alias(VALID_FROM),
                       F.when(F.col("_next_run").isNotNull(), run_time(F.col("_next_run"))).alias(VALID_TO),
                       F.lit("True").alias(IS_DELETED))
    if graves is not None:
        back = snapshots.groupBy(*[F.col(k).alias(f"_b_{k}") for k in keys]).agg(F.min(run).alias("_back"))
        dead = dead.unionByName(graves.join(back, same_key(graves, back, keys, "_b_", null_safe=True), "left").select(
            *keys, *[graves[c] if c in graves.columns else F.lit(None).cast(snapshots.schema[c].dataType).alias(c) for c in tracked],
            UPDATED_AT, VALID_FROM, F.when(F.col("_back").isNotNull(), run_time(F.col("_back"))).alias(VALID_TO), IS_DELETED))
    return _finish(live.unionByName(dead), keys, tracked, True)


def merge_run(history: DataFrame | None, snapshot: DataFrame, key: str | Sequence[str], tracked: Sequence[str],
              run_ts, strategy: str = "check", updated_at: str | None = None,
              invalidate_deletes: bool = False, tombstones: bool = False) -> DataFrame:
    """Apply one run's snapshot (one row per key) to a history table, as a daily job would.

    Strategies: 'timestamp' (a version opens when `updated_at` is strictly later than the open
    version's start, dated by it) and 'check' (a version opens when the tracked values differ,
    NULL equal to NULL, dated by `run_ts`). With `invalidate_deletes` or `tombstones`, open
    versions of keys absent from the snapshot close at `run_ts`; tombstones also open a
    deletion version with the last values. Applying the runs in order gives the same table as
    `history_by_check` / `history_by_timestamp` over all of them.

    Tracked columns that the history lacks are added to it, NULL in its old versions; the check
    strategy then opens a new version of every key in the snapshot.
    """
    keys, deleted = key_columns(key), tombstones
    run = ntz(run_ts)
    src = snapshot.select(*keys, *tracked, *([updated_at] if updated_at else []))
    if strategy == "timestamp":
        src = src.withColumn("_ts", F.col(updated_at).cast("timestamp_ntz"))
    else:
        src = src.withColumn("_ts", run)
    fresh = src.select(*keys, *tracked, F.col("_ts").alias(UPDATED_AT), F.col("_ts").alias(VALID_FROM),
                       F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
                       *([F.lit("False").alias(IS_DELETED)] if deleted else []))
    if history is None:
        return _finish(fresh, keys, tracked, deleted)
    cols = [*keys, *tracked, UPDATED_AT, VALID_FROM, VALID_TO, *([IS_DELETED] if deleted else [])]
    added = [c for c in tracked if c not in history.columns]
    hist = history.withColumns({c: F.lit(None).cast(snapshot.schema[c].dataType) for c in added}).select(*cols)
    closed = hist.where(F.col(VALID_TO).isNotNull())
    open_ = hist.where(F.col(VALID_TO).isNull())
    o = open_.select(*[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_open"))
    j = fresh.withColumn("_here", F.lit(True)).join(o, same_key(fresh, o, keys, "_o_", null_safe=True), "full_outer")
    has_src, has_open = F.col("_here").isNotNull(), F.col("_open").isNotNull()
    tomb = (F.col(f"_o_{IS_DELETED}") == "True") if deleted else F.lit(False)
    if strategy == "timestamp":
        change = F.col(VALID_FROM) > F.col(f"_o_{VALID_FROM}")
        new_from = F.col(VALID_FROM)
    else:
        same = F.struct(*[F.col(c) for c in tracked]).eqNullSafe(
            F.struct(*[F.col(f"_o_{c}").alias(c) for c in tracked]))
        change = F.lit(True) if added else tomb | ~same
        new_from = run
    opens = has_src & (~has_open | change)
    absent = has_open & ~has_src & ~tomb & F.lit(invalidate_deletes or tombstones)
    close_at = F.when(has_src & has_open & change, new_from).when(absent, run)
    kept_open = j.where(has_open).select(
        *[F.col(f"_o_{c}").alias(c) for c in cols if c != VALID_TO], close_at.alias(VALID_TO))
    kept_open = kept_open.select(*cols)
    inserted = j.where(opens).select(*[F.col(c) for c in cols])
    parts = closed.unionByName(kept_open).unionByName(inserted)
    if tombstones:
        dead = j.where(absent).select(
            *[F.col(f"_o_{c}").alias(c) for c in [*keys, *tracked]],
            run.alias(UPDATED_AT), run.alias(VALID_FROM), F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
            F.lit("True").alias(IS_DELETED))
        parts = parts.unionByName(dead)
    return _finish(parts, keys, tracked, deleted)
