"""Publishing models: views, documented tables, partitioned and contracted tables, refreshes,
delimited-file seeds and profiles of date-sharded tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import quality as Q
from strata.sinks.warehouse import Warehouse

NULL_PARTITION = "__NULL__"
OUTSIDE_PARTITION = "__UNPARTITIONED__"


def publish_view(warehouse: Warehouse, df: DataFrame, name: str, full_refresh: bool = False) -> DataFrame:
    """Create or replace view `name`; a table of that name is replaced only on a full refresh."""
    view = warehouse.replace_view(df, name, full_refresh=full_refresh)
    return view.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("view_name"), F.lit("view").alias("kind"), "row_count")


def publish_table(warehouse: Warehouse, df: DataFrame, name: str,
                  comments: Mapping[str, str]) -> DataFrame:
    """Rebuild table `name` in full with a description on each column; returns the columns."""
    warehouse.replace_table(df, name, comments=dict(comments))
    return describe_columns(warehouse, name)


def describe_columns(warehouse: Warehouse, name: str) -> DataFrame:
    """(position, column_name, data_type, description) of a stored table, in table order."""
    spark = warehouse.spark
    fields = warehouse.read(name).schema.fields
    described = {c.name: c.description for c in spark.catalog.listColumns(warehouse.qualified(name))}
    rows = [(i + 1, f.name, f.dataType.simpleString(), described.get(f.name) or f.metadata.get("comment"))
            for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, description string")


def range_partition_key(value, start: int, end: int, interval: int):
    """The integer-range partition of a value as text: its range start, or a NULL or outside marker."""
    col = F.col(value) if isinstance(value, str) else value
    bucket = (F.floor((col - F.lit(start)) / F.lit(interval)) * F.lit(interval) + F.lit(start)).cast("long")
    return (F.when(col.isNull(), F.lit(NULL_PARTITION))
            .when((col < F.lit(start)) | (col >= F.lit(end)), F.lit(OUTSIDE_PARTITION))
            .otherwise(bucket.cast("string")))


_TIME_FORMATS = {"hour": "yyyyMMddHH", "day": "yyyyMMdd", "month": "yyyyMM", "year": "yyyy"}


def time_partition_key(value, granularity: str = "day"):
    """The time partition of a date or timestamp as text (e.g. '20240131' for a day, '202401'
    for a month), or the NULL marker."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.date_format(col, _TIME_FORMATS[granularity]), F.lit(NULL_PARTITION))


def publish_partitioned(warehouse: Warehouse, df: DataFrame, name: str, range_col: str,
                        start: int = 0, end: int = 0, interval: int = 1,
                        cluster_by: Sequence[str] = (), partition_col: str = "partition_key",
                        granularity: str | None = None, gathered: bool = False) -> DataFrame:
    """Store `df` partitioned on `range_col` and clustered by `cluster_by` inside each partition;
    returns the stored table.

    Partitions are integer ranges [start, end) of width `interval`, or, with `granularity`
    ('hour', 'day', 'month' or 'year'), calendar periods of a date or timestamp column. Rows
    are shuffled once by partition, then sorted by the clustering columns; Spark splits a large
    partition between several tasks, each writing a file of it. Rows that are `gathered` by partition
    already, each partition in a few tasks, aren't shuffled.
    """
    key = (time_partition_key(range_col, granularity) if granularity
           else range_partition_key(range_col, start, end, interval))
    laid_out = df.withColumn(partition_col, key)
    if not gathered:
        laid_out = laid_out.hint("rebalance", partition_col)
    return warehouse.replace_table(laid_out, name, partition_by=[partition_col], sort_within=[partition_col, *cluster_by])


def partition_row_counts(stored: DataFrame, partition_col: str = "partition_key") -> DataFrame:
    return stored.groupBy(F.col(partition_col).cast("string").alias("partition_key")) \
        .agg(F.count(F.lit(1)).alias("row_count"))


def contract_violation(df: DataFrame, contract: T.StructType) -> str | None:
    """The first rule the DataFrame's columns break: column_count, column_name or column_type."""
    fields = df.schema.fields
    if len(fields) != len(contract.fields):
        return "column_count"
    names = {f.name: f for f in fields}
    for c in contract.fields:
        if c.name not in names:
            return "column_name"
    for c in contract.fields:
        if names[c.name].dataType.simpleString() != c.dataType.simpleString():
            return "column_type"
    return None


def publish_with_contract(warehouse: Warehouse, df: DataFrame, name: str, contract: T.StructType,
                          not_null: Sequence[str] = (), unique: Sequence[str] = ()) -> DataFrame:
    """Write `df` in contract column order only if it matches the contract and its constraints.

    Returns one row: accepted, rows_written and the first failed rule (NULL when accepted).
    """
    spark = warehouse.spark
    reason = contract_violation(df, contract)
    ordered = df.select(*[c.name for c in contract.fields]) if reason is None else df
    if reason is None:
        for col in not_null:
            if not Q.check_not_null(ordered, col).isEmpty():
                reason = "not_null"
                break
    if reason is None:
        for col in unique:
            if not Q.check_unique(ordered, col).isEmpty():
                reason = "unique"
                break
    written = 0
    if reason is None:
        written = warehouse.replace_table(ordered, name).count()
    return spark.createDataFrame([(reason is None, written, reason)],
                                 "accepted boolean, rows_written long, reason string")


def refresh_table(warehouse: Warehouse, name: str, build: Callable[[], DataFrame],
                  full_refresh: bool = False) -> DataFrame:
    """Rebuild the stored table when it is missing or on a full refresh; otherwise keep it."""
    if full_refresh or not warehouse.exists(name):
        return warehouse.replace_table(build(), name)
    return warehouse.read(name)


WHOLE_NUMBER = r"^[+-]?\d+$"


def load_csv(warehouse: Warehouse, path: str, name: str,
             column_types: Mapping[str, str] | None = None, delimiter: str = ",") -> DataFrame:
    """Load a delimited file with a header into table `name`, replacing it; a view is refused.

    Types are detected in one pass over the data: a column whose every non-empty value is a
    whole number (within 64 bits) is bigint, any other column string. `column_types` override
    the detection for named columns.
    """
    if warehouse.kind(name) == "view":
        raise ValueError(f"{name} is a view; a seed loads into a table")
    raw = (warehouse.spark.read.option("header", True).option("sep", delimiter)
           .option("multiLine", True).option("quote", '"').option("escape", '"')
           .option("inferSchema", False).csv(path))
    overrides = dict(column_types or {})
    probe = [c for c in raw.columns if c not in overrides]
    bad = raw.agg(*[
        F.count(F.when(F.col(c).isNotNull() & (F.col(c) != "") &
                       (~F.col(c).rlike(WHOLE_NUMBER) | F.col(c).try_cast("long").isNull()),
                       F.lit(1))).alias(c)
        for c in probe]).first() if probe else None
    types = {c: ("bigint" if bad[c] == 0 else "string") for c in probe}
    types.update(overrides)
    typed = raw.select(*[
        F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).cast(types[c]).alias(c)
        for c in raw.columns])
    return warehouse.replace_table(typed, name)


SHARD_NAME = r"([^/]*?)(?<![0-9])([0-9]{8})\.parquet(/|$)"


def shard_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every family of tables named `<prefix><8 digits>.parquet` under `root`.

    One scan over all tables reads no columns, only file metadata: the table name comes from
    each file's path, rows are counted from Parquet footers and sizes from the file sizes.
    """
    files = (spark.read.schema(T.StructType([])).parquet(f"{root.rstrip('/')}/*.parquet")
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_size").alias("size")))
    per_file = files.groupBy("path", "size").agg(F.count(F.lit(1)).alias("rows"))
    named = per_file.select(
        F.regexp_extract("path", SHARD_NAME, 1).alias("table_prefix"),
        F.regexp_extract("path", SHARD_NAME, 2).alias("shard"), "size", "rows") \
        .where(F.col("shard") != "")
    return named.groupBy("table_prefix").agg(
        F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard"),
        F.count_distinct("shard").alias("shard_count"),
        F.sum("rows").cast("long").alias("row_count"), F.sum("size").cast("long").alias("size_bytes"))
