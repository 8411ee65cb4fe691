"""Array column expressions: typed construction, appending and joining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_construct(items: Sequence[Column], element_type: str = "string") -> Column:
    """An array of the items, typed even when empty; NULL items stay as NULL elements."""
    if not items:
        return F.array().cast(f"array<{element_type}>")
    return F.array(*[c.cast(element_type) for c in items])


def array_append(a: Column, x: Column) -> Column:
    return F.array_append(a, x)


def array_concat(a: Column, b: Column) -> Column:
    return F.concat(a, b)
