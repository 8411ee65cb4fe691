"""Casting a table to a declared schema, strictly or with unconvertible values as NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_types(df: DataFrame, schema: T.StructType, safe: bool = True) -> DataFrame:
    """`df` projected onto `schema`: columns in schema order, missing ones as NULL, each cast to
    its declared type. With `safe`, a value that cannot be converted becomes NULL (arrays are
    converted element by element); otherwise it fails the job, as Spark's ANSI cast does."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if not safe:
            cols.append(c.cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType):
            element = f.dataType.elementType
            cols.append(F.transform(c, lambda x: x.try_cast(element)).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)
