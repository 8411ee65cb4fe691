"""Applying user-defined functions to tables.

SQL functions are registered with `CREATE TEMPORARY FUNCTION ... RETURN`, so Spark inlines the
body into the plan and the call stays inside whole-stage code generation. Python functions run
as Arrow-batched pandas UDFs. Aggregates are plain compositions of Spark's aggregate functions,
which keep partial aggregation on the map side.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def define_sql_function(spark: SparkSession, name: str, args: Sequence[tuple[str, str]],
                        returns: str, body: str) -> None:
    """Register a typed scalar SQL function for this session."""
    params = ", ".join(f"{a} {t}" for a, t in args)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def apply_sql_function(df: DataFrame, name: str, call_args: Sequence[str], output: str) -> DataFrame:
    """Add column `output` computed by a registered SQL function."""
    return df.withColumn(output, F.expr(f"{name}({', '.join(call_args)})"))


def bin_start_function(spark: SparkSession, name: str = "bin_start_of") -> str:
    """Register bin_start_of(age, width): the start of the width-wide bin holding the age."""
    define_sql_function(spark, name, [("age", "DOUBLE"), ("width", "BIGINT")], "BIGINT",
                        "CAST(floor(age / width) * width AS BIGINT)")
    return name


def apply_python_function(df: DataFrame, fn: Callable[[pd.Series], pd.Series], returns: str,
                          input_col: str, output: str) -> DataFrame:
    """Add column `output`: a vectorised Python function over one input column."""
    udf = F.pandas_udf(fn, returns)
    return df.withColumn(output, udf(F.col(input_col)))


def normalize_name_value(text: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs made one space, then sentence case."""
    if text is None:
        return None
    s = " ".join(unicodedata.normalize("NFC", text).split())
    return s[:1].upper() + s[1:].lower()


def normalize_name(names: pd.Series) -> pd.Series:
    """Vectorised `normalize_name_value` over a batch of names."""
    return names.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v))
                     else normalize_name_value(v))


def age_span(early: Column, late: Column) -> Column:
    """Aggregate: largest early age minus smallest late age; NULL when either side is empty."""
    return F.max(early) - F.min(late)


def apply_aggregate_function(df: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]) -> DataFrame:
    """Group by `keys` and apply named user aggregates."""
    return df.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggregates.items()])


def python_aggregate(fn: Callable[..., object], returns: str) -> Callable[..., Column]:
    """A user aggregate written in Python over pandas Series (one call per group), for the
    aggregates Spark's built-in functions cannot compose. Spark gathers each group's values
    for the call, so prefer composed aggregates such as `age_span` where possible."""
    return F.pandas_udf(fn, returns)


def age_span_python(early: pd.Series, late: pd.Series) -> float | None:
    """`age_span` as a Python aggregate: largest early minus smallest late, NULLs ignored."""
    if early.dropna().empty or late.dropna().empty:
        return None
    return float(early.max() - late.min())
