"""Incremental loads as functions from (target, batch) to the new target rows.

Plain Parquet tables cannot be updated in place, so each strategy returns the table's next
state as a DataFrame, and the caller writes it to a fresh location (see `sinks.warehouse`).
Strategies that replay many batches at once take a `batch_order` column: the result equals
applying the batches one after another in that order, computed in one pass with keyed
aggregates and joins instead of one job per batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import ntz
from strata.operators.dedup import keep_first


def incremental_append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every batch row inserted as is (also what a merge without a key does)."""
    return target.unionByName(batch.select(*target.columns))


def key_columns(key: str | Sequence[str]) -> list[str]:
    """The columns of a key given as one name or several."""
    return [key] if isinstance(key, str) else list(key)


def same_key(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str, null_safe: bool = False) -> Column:
    """All key columns of `left` equal to those of `right`, which carry a prefix there."""
    pairs = [(left[k], right[prefix + k]) for k in keys]
    return reduce(and_, [a.eqNullSafe(b) if null_safe else a == b for a, b in pairs])


def incremental_merge(target: DataFrame, batch: DataFrame, key: str | Sequence[str],
                      update_columns: Sequence[str] | None = None,
                      exclude_columns: Sequence[str] | None = None,
                      batch_order: Sequence[str] | None = None,
                      null_safe: bool = False) -> DataFrame:
    """Upsert on `key` (one column or several): matched target rows take the batch values, new
    keys are inserted once.

    `update_columns` limits the updated columns; `exclude_columns` updates all others; giving
    both is an error. With `batch_order`, the batch may hold several rows per key, applied in
    that order (the last one wins; an inserted key keeps its first row's other columns).
    Without it, several batch rows for one key are an error.
    """
    if update_columns is not None and exclude_columns is not None:
        raise ValueError("give update_columns or exclude_columns, not both")
    cols, keys = target.columns, key_columns(key)
    if update_columns is not None:
        updated = [c for c in cols if c in set(update_columns)]
    elif exclude_columns is not None:
        updated = [c for c in cols if c not in set(exclude_columns) and c not in keys]
    else:
        updated = [c for c in cols if c not in keys]
    order = list(batch_order or [])
    if order:
        rows = batch.select(*cols, *[c for c in order if c not in cols])
        last = keep_first(rows, keys, order, descending=True).select(*cols)
        # Only columns left out of the update keep what a key's first row brought.
        first = last if set(updated) | set(keys) == set(cols) else keep_first(rows, keys, order, descending=False).select(*cols)
    else:
        if batch.groupBy(*keys).count().where("count > 1").limit(1).count():
            raise ValueError("several batch rows match one target key")
        last = first = batch.select(*cols)
    b = last.select(*[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_b_hit"))
    joined = target.join(b, same_key(target, b, keys, "_b_", null_safe), "left")
    hit = F.coalesce(F.col("_b_hit"), F.lit(False))
    kept = joined.select(*[
        F.when(hit, F.col(f"_b_{c}")).otherwise(target[c]).alias(c) if c in updated else target[c]
        for c in cols])
    target_keys = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    new_keys = first.join(target_keys, same_key(first, target_keys, keys, "_t_", null_safe), "left_anti")
    if first is last:
        return kept.unionByName(new_keys)
    lb = last.select(*[F.col(c).alias(f"_l_{c}") for c in cols])
    inserted = new_keys.join(lb, same_key(new_keys, lb, keys, "_l_", null_safe=True), "left").select(
        *[F.col(f"_l_{c}").alias(c) if c in updated else new_keys[c].alias(c) for c in cols])
    return kept.unionByName(inserted)


def merge_batches(target: DataFrame, batches: DataFrame, key: Sequence[str], batch: str, latest: Sequence[str]) -> DataFrame:
    """Upserts batch after batch: of each, the row with the greatest `latest` values per key counts.

    It updates all columns of every target row with its key, and is inserted if there is none. A key
    with a NULL equals no other, so such rows are inserted by every batch that brings them.
    """
    rows = keep_first(batches, [*key, batch], latest)
    keyed = reduce(and_, [F.col(k).isNotNull() for k in key])
    merged = incremental_merge(target, rows.where(keyed), key, batch_order=[batch])
    return merged.unionByName(rows.where(~keyed).select(*target.columns))


def incremental_delete_insert(target: DataFrame, batch: DataFrame, key: str,
                              predicate: Column | None = None,
                              batch_order: str | None = None) -> DataFrame:
    """Delete target rows whose key is in the batch (and meet `predicate`), then insert the batch.

    With `batch_order`, each key ends with exactly the batch rows of the last batch holding it.
    """
    rows = batch.select(*target.columns, *([batch_order] if batch_order else []))
    if batch_order:
        last = rows.groupBy(F.col(key).alias("_k")).agg(F.max(batch_order).alias("_last"))
        rows = rows.join(last, (rows[key] == last["_k"]) & (rows[batch_order] == last["_last"]), "left_semi")
    keys = rows.select(key).distinct()
    kept = target.join(keys, key, "left_anti")
    if predicate is not None:
        spared = target.join(keys, key, "left_semi").where(~F.coalesce(predicate, F.lit(False)))
        kept = kept.unionByName(spared)
    return kept.unionByName(rows.select(*target.columns))


def merge_with_predicate(target: DataFrame, batch: DataFrame, key: str, batch_order: str,
                         matches: Callable[[Callable[[str], Column]], Column]) -> DataFrame:
    """Sequential upserts where a target row matches only if `matches` holds for it.

    `batch` holds at most one row per key and batch; `matches(col)` builds the predicate from
    a column getter. Applied batch after batch, every matching row of a key takes the batch
    row's values, and a batch row with no matching row is inserted. Rows that stop matching
    never change again, so at most one group of identical rows per key is still "live", and
    the outcome follows from one ordered scan of each key's batch rows:

    - a batch row updates the live group when the previous batch row of its key matched (or,
      for the first, when some target row of the key matched), and starts a new group
      otherwise;
    - every group ends with the values of its last batch row; target rows that did not match
      at the start are kept as they are.

    This is one window over the batch rows (a key has at most one row per batch) and two joins.
    """
    cols = target.columns

    def live() -> Column:
        return F.coalesce(matches(F.col), F.lit(False))

    touched = batch.select(key).distinct()
    t = target.withColumn("_live", live())
    live0 = t.where("_live").groupBy(key).agg(F.lit(True).alias("_live0"))
    w = Window.partitionBy(key).orderBy(batch_order)
    b = batch.select(*cols, batch_order).withColumn("_live", live()) \
        .join(live0, key, "left")
    before = F.when(F.row_number().over(w) == 1, F.coalesce(F.col("_live0"), F.lit(False))) \
        .otherwise(F.lag("_live").over(w))
    b = b.withColumn("_start", (~before).cast("int"))
    b = b.withColumn("_group", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    finals = keep_first(b.select(*cols, batch_order, "_group"), [key, "_group"], [batch_order],
                        descending=True)
    frozen = t.where(~F.col("_live")).select(*cols)
    idle = t.where("_live").join(touched, key, "left_anti").select(*cols)
    first = finals.where(F.col("_group") == 0).select(*[F.col(c).alias(f"_f_{c}") for c in cols])
    updated = t.where("_live").join(first, t[key] == first[f"_f_{key}"], "inner") \
        .select(*[F.col(f"_f_{c}").alias(c) for c in cols])
    inserted = finals.where(F.col("_group") > 0).select(*cols)
    return frozen.unionByName(idle).unionByName(updated).unionByName(inserted)


def overwrite_partitions_dynamic(target: DataFrame, batch: DataFrame, partition_by: Sequence[str],
                                 batch_order: str | None = None) -> DataFrame:
    """Replace every partition the batch has rows for; NULL-partition rows are appended.

    With `batch_order`, each partition holds the rows of the last batch that delivered it.
    """
    parts = list(partition_by)
    not_null = F.lit(True)
    for p in parts:
        not_null = not_null & F.col(p).isNotNull()
    rows = batch.select(*target.columns, *([batch_order] if batch_order else []))
    if batch_order:
        keyed = rows.where(not_null)
        last = keyed.groupBy(*parts).agg(F.max(batch_order).alias("_last"))
        keyed = keyed.join(last, parts, "inner").where(F.col(batch_order) == F.col("_last"))
        rows = keyed.select(*target.columns).unionByName(rows.where(~not_null).select(*target.columns))
    touched = rows.where(not_null).select(*parts).distinct()
    kept = target.join(touched, parts, "left_anti").select(*target.columns)
    return kept.unionByName(rows.select(*target.columns))


def overwrite_partitions_static(target: DataFrame, batch: DataFrame, partition_col: str,
                                partitions: Sequence, only_listed: bool = False) -> DataFrame:
    """Clear the listed partitions (even those without new rows), then insert the batch."""
    listed = F.col(partition_col).isin(list(partitions))
    kept = target.where(~F.coalesce(listed, F.lit(False)))
    rows = batch.select(*target.columns)
    if only_listed:
        rows = rows.where(F.coalesce(listed, F.lit(False)))
    return kept.unionByName(rows)


def high_watermark(target: DataFrame | None, column: str):
    """The largest value of `column` in the target, or None when there is no target or it is empty."""
    if target is None:
        return None
    return target.agg(F.max(column).alias("m")).first()["m"]


def incremental_high_watermark(source: DataFrame, target: DataFrame | None, column: str,
                               full_refresh: bool = False) -> DataFrame:
    """All source rows on a first or full run, else rows at or after the target's watermark.

    The watermark is a single value, so it is applied as a literal filter that reaches the scan.
    """
    if full_refresh or target is None:
        return source
    mark = high_watermark(target, column)
    if mark is None:
        return source
    return source.where(F.col(column) >= (ntz(mark) if isinstance(mark, dt.datetime) else F.lit(mark)))


POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


def evolve_schema(target_schema: T.StructType, batch_schema: T.StructType,
                  policy: str = "ignore") -> T.StructType:
    """The target's columns after reconciling with the batch under an on-schema-change policy."""
    if policy not in POLICIES:
        policy = "ignore"
    tnames = [f.name for f in target_schema.fields]
    bnames = [f.name for f in batch_schema.fields]
    if policy == "ignore":
        return target_schema
    if policy == "fail":
        if set(tnames) != set(bnames):
            raise ValueError("the batch's columns differ from the target's")
        return target_schema
    added = [f for f in batch_schema.fields if f.name not in set(tnames)]
    if policy == "append_new_columns":
        return T.StructType(list(target_schema.fields) + added)
    btypes = {f.name: f for f in batch_schema.fields}
    kept = [btypes[f.name] for f in target_schema.fields if f.name in btypes]
    return T.StructType(kept + added)


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """`df` projected onto `schema`: missing columns as NULL, others cast to the schema's types."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def load_with_schema_change(target: DataFrame, batch: DataFrame, policy: str = "ignore") -> DataFrame:
    """Evolve the target's columns per `policy`, then append the batch under the new columns."""
    schema = evolve_schema(target.schema, batch.schema, policy)
    return conform_to(target, schema).unionByName(conform_to(batch, schema))
