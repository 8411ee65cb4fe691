"""Generated series: numbers, period spines and per-row date ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import ntz


def generate_series(spark: SparkSession, n: int) -> DataFrame:
    """`generated_number` from 1 to n."""
    if n <= 0:
        raise ValueError("generate_series needs n >= 1")
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from `start`, `end` excluded."""
    n = (end - start).days
    if n <= 0:
        return spark.createDataFrame([], f"{name} date")
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def expand_date_ranges(start: Column, end: Column | None = None, fmt: str = "yyyyMMdd") -> Column:
    """Every day from `start` to `end` (both included) as formatted text; a reversed range fails."""
    s = F.to_date(start)
    e = s if end is None else F.to_date(end)
    checked = F.when(e < s, F.raise_error(F.lit("date range ends before it starts"))).otherwise(e)
    return F.transform(F.sequence(s, checked), lambda d: F.date_format(d, fmt))


_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_SECONDS = {"week": 604800, "day": 86400, "hour": 3600, "minute": 60, "second": 1}


def date_spine(spark: SparkSession, part: str, start: dt.datetime, end: dt.datetime,
               name: str = "date_period") -> DataFrame:
    """One row per `part` from `start`; the count is the number of `part` boundaries between
    start and end, so `end` itself is excluded. Rows are generated by `spark.range`."""
    if part in _MONTHS:
        months = (end.year - start.year) * 12 + end.month - start.month
        n = months // _MONTHS[part]
        first = ntz(start)
        return spark.range(max(n, 0)).select(
            F.timestamp_add("MONTH", (F.col("id") * _MONTHS[part]).cast("int"), first).alias(name))
    step = _SECONDS[part]
    n = int((end - start).total_seconds() // step)
    first = ntz(start)
    return spark.range(max(n, 0)).select(
        (first + F.make_dt_interval(secs=(F.col("id") * step).cast("decimal(18,6)"))).alias(name))
