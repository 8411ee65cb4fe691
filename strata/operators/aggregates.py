"""Grouped aggregates: exact distinct counts, split counts, ordered text lists, any value,
any true, and ordered previews.

All are built from Spark's aggregate functions, so they combine partially on the map side
before the shuffle. Ordered lists with a limit rank rows per group with a filter that Spark
also applies ahead of the shuffle, so a very large group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def richness(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
             names: Sequence[str] | None = None, count_name: str = "n_rows") -> DataFrame:
    """Per group: the row count and exact distinct counts of each column (NULLs not counted).

    Rows are first reduced to one per group and distinct combination of the columns, so the
    multi-column distinct aggregation (which expands each row once per column) sees fewer rows.
    """
    names = list(names or [f"{c}_richness" for c in cols])
    reduced = df.groupBy(*keys, *cols).agg(F.count(F.lit(1)).alias("_n"))
    return reduced.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias(count_name),
        *[F.count_distinct(c).alias(n) for c, n in zip(cols, names)])


def richness_split(df: DataFrame, keys: Sequence[str], col: str, text: str, pattern: str,
                   names: tuple[str, str] = ("matching", "not_matching")) -> DataFrame:
    """Distinct counts of `col` where `text` is LIKE the pattern, and where it is not (NULL text
    counts in neither)."""
    hit = F.col(text).like(pattern)
    return df.groupBy(*keys).agg(
        F.count_distinct(F.when(hit, F.col(col))).alias(names[0]),
        F.count_distinct(F.when(F.col(text).isNotNull() & ~hit, F.col(col))).alias(names[1]))


def listagg(df: DataFrame, keys: Sequence[str], col: str, sep: str = ",",
            order_by: Sequence[Column] | None = None, limit: int | None = None,
            distinct: bool = False, name: str = "listagg") -> DataFrame:
    """Per group: the values of `col` joined with `sep` in order, optionally the first `limit`.

    NULL values are skipped. With `distinct`, repeated values are listed once.
    """
    rows = df.where(F.col(col).isNotNull()).select(*keys, col)
    if distinct:
        rows = rows.distinct()
    order = list(order_by) if order_by else [F.col(col)]
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = rows.withColumn("_rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("_rank") <= limit)
    gathered = ranked.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_rank", col))).alias("_items"))
    return gathered.select(*keys, F.array_join(F.transform("_items", lambda x: x[col]), sep).alias(name))


def agg_any_value(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Any one non-NULL value of `col` per group (NULL only when all are NULL)."""
    return df.groupBy(*keys).agg(F.any_value(col, ignoreNulls=True).alias(name or col))


def agg_bool_or(df: DataFrame, keys: Sequence[str], predicate: Column, name: str = "any") -> DataFrame:
    """True if the predicate holds on some row of the group; NULL when it is NULL on all."""
    return df.groupBy(*keys).agg(F.bool_or(predicate).alias(name))


def ordered_preview(df: DataFrame, order_by: Sequence[Column], limit: int | None = None) -> DataFrame:
    """Rows in a global order, optionally only the first `limit` (taken per partition first)."""
    out = df.orderBy(*order_by)
    return out.limit(limit) if limit is not None else out
