"""Stored tables and views of the warehouse.

Tables are Parquet folders under one root in the shared working folder, registered in the
session catalog under their model names. A full rebuild writes the new rows to a fresh folder
first and only then points the catalog name at it, so a reader never sees a half-written table
(one that changes its columns or is partitioned is registered anew, and missing for a moment);
a table can be rebuilt from rows that were read from its own previous version, and a rerun after
an interruption starts over cleanly. Old folders are left in place for the operator's retention
policy; this module never deletes data it did not write in the same call.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.session import work_dir

#: Keys are text without repeats, often hashes, which Parquet's default codec hardly makes smaller.
CODEC = "zstd"


class Warehouse:
    """Named tables and views in the session catalog, stored under `root`."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.root = (root or f"{work_dir(spark)}/warehouse").rstrip("/")
        self.database = database

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    # catalog lookups -------------------------------------------------------------------
    def kind(self, name: str) -> str | None:
        """'table', 'view' or None when nothing of that name exists."""
        qn = self.qualified(name)
        if not self.spark.catalog.tableExists(qn):
            return "view" if self.database and self.spark.catalog.tableExists(name) \
                and self.spark.catalog.getTable(name).isTemporary else None
        table = self.spark.catalog.getTable(qn)
        if table.isTemporary or (table.tableType or "").upper() == "VIEW":
            return "view"
        return "table"

    def exists(self, name: str) -> bool:
        return self.kind(name) is not None

    def read(self, name: str) -> DataFrame:
        """The rows of a table or view; views belong to the session, not to the database."""
        return self.spark.table(name if self.kind(name) == "view" else self.qualified(name))

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for row in rows:
            if row["col_name"] == "Location":
                return row["data_type"]
        raise KeyError(name)

    # writes ----------------------------------------------------------------------------
    def replace_table(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
                      sort_within: Sequence[str] = (), comments: dict[str, str] | None = None,
                      full_refresh: bool = True) -> DataFrame:
        """Rebuild table `name` in full from `df` and return the stored table.

        A view of the same name is replaced only on a full refresh.
        """
        kind = self.kind(name)
        if kind == "view" and not full_refresh:
            raise ValueError(f"{name} is a view; replacing it with a table needs a full refresh")
        if comments:
            df = df.select(*[
                df[c].alias(c, metadata={"comment": comments[c]}) if c in comments else df[c]
                for c in df.columns
            ])
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = writer_df.write.format("parquet").option("compression", CODEC).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._register(name, path, partition_by, kind, df.schema)
        return self.read(name)

    def split_table(self, df: DataFrame, by: str, tables: dict[str, Sequence[str]]) -> None:
        """Rebuild several tables in full from one pass over `df`.

        Column `by` names the table that a row belongs to; `tables` gives the columns of each. A table
        without rows becomes empty.
        """
        path = f"{self.root}/{'-'.join(tables)}/{uuid.uuid4().hex}"
        df.write.partitionBy(by).parquet(path, compression=CODEC)
        for name, columns in tables.items():
            schema = df.select(*columns).schema
            if self.kind(name) == "view":
                raise ValueError(f"{name} is a view")
            self._register(name, f"{path}/{by}={name}", (), self.kind(name), schema)

    def add_columns(self, name: str, fields: Sequence[T.StructField]) -> DataFrame:
        """Add columns at the end of a table, NULL in its present rows; nothing is rewritten."""
        if fields:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({columns})")
        return self.read(name)

    def _register(self, name: str, path: str, partition_by: Sequence[str], kind: str | None,
                  schema) -> None:
        qn = self.qualified(name)
        if kind == "table" and not partition_by and self._same_layout(name, schema):
            self.spark.sql(f"ALTER TABLE {qn} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(qn)
            return
        if kind == "view":
            if not self.spark.catalog.dropTempView(name):
                self.spark.sql(f"DROP VIEW IF EXISTS {qn}")
        elif kind == "table":
            self.spark.sql(f"DROP TABLE IF EXISTS {qn}")
        if partition_by:
            # Schema and partition columns are discovered from the written folders.
            self.spark.sql(f"CREATE TABLE {qn} USING parquet LOCATION '{path}'")
            self.spark.catalog.recoverPartitions(qn)
        else:
            self.spark.catalog.createTable(qn, path=path, source="parquet", schema=schema)

    def _same_layout(self, name: str, schema) -> bool:
        """Whether the stored table is unpartitioned and has these columns, descriptions included."""
        columns = self.spark.catalog.listColumns(self.qualified(name))
        wanted = [(f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in schema.fields]
        return [(c.name, c.dataType, c.description) for c in columns] == wanted and not any(c.isPartition for c in columns)

    def replace_view(self, df: DataFrame, name: str, full_refresh: bool = False) -> DataFrame:
        """Create or replace view `name`; an existing table is replaced only on a full refresh."""
        kind = self.kind(name)
        if kind == "table":
            if not full_refresh:
                raise ValueError(f"{name} is a table; replacing it with a view needs a full refresh")
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows to an existing table, or create it."""
        if not self.exists(name):
            return self.replace_table(df, name)
        df.write.format("parquet").option("compression", CODEC).mode("append").save(self.location(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.read(name)


DISPOSITIONS = ("append", "replace", "if_empty")


def load_raw(warehouse: Warehouse, df: DataFrame, table: str, disposition: str = "append") -> bool:
    """Load rows into a raw table: append, replace, or write only when the target is missing or
    empty. An empty input changes nothing, even on replace. Returns whether anything was written."""
    if disposition not in DISPOSITIONS:
        raise ValueError(disposition)
    if df.isEmpty():
        return False
    if disposition == "if_empty" and warehouse.exists(table) and not warehouse.read(table).isEmpty():
        return False
    if disposition == "append":
        warehouse.append(df, table)
    else:
        warehouse.replace_table(df, table)
    return True
