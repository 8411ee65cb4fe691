"""Set operations over tables: bag union by name, distinct intersection and difference.

Spark's INTERSECT and EXCEPT compare rows field by field with NULL equal to NULL, and plan as
one shuffle on all columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(dfs: Sequence[DataFrame], source_col: str | None = None,
                 sources: Sequence[str] | None = None) -> DataFrame:
    """Bag union by column name; optionally tag each row with its source's name, first."""
    parts = []
    for i, df in enumerate(dfs):
        if source_col:
            df = df.select(F.lit(sources[i]).alias(source_col), *df.columns)
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b.select(*a.columns))


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b.select(*a.columns))
