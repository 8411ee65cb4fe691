"""Reading the raw tables of the warehouse from a folder of Parquet files.

Each table is read with its declared schema, so a column the files lack reads as NULL, and the
scan reads only the columns a plan uses (column pruning and filter pushdown reach Parquet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Where table `name` lives in a folder of raw tables: `name.parquet`, file or directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))
