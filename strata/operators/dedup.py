"""Keeping one whole row per key.

`keep_first` is a grouped maximum (or minimum) of a struct whose leading fields are the ordering
columns and whose trailing fields are the rest of the row. Struct comparison is field by field
with NULL below every value, which gives "NULL ranks lowest" and a total, input-order-independent
tie-break on the remaining columns. As an aggregate it combines on the map side before the
shuffle, so a key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
               descending: bool = True) -> DataFrame:
    """One row per `keys`: the row with the greatest (or least) `order_by` values.

    NULL orders below every value in both directions, so with `descending=False` a NULL
    ordering value wins. Ties on `order_by` break on the other columns in column order.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_row")
    pick = F.max if descending else F.min
    out = df.groupBy(*keys).agg(pick(packed).alias("_row"))
    return out.select(*[F.col(c) for c in keys], *[F.col("_row")[c].alias(c) for c in order_by + rest]) \
        .select(*df.columns)
