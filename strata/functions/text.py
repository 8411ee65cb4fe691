"""Text column expressions with the warehouse's semantics, built from Spark's own functions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_part(s: Column, sep: str, n: int) -> Column:
    """The n-th part (1-based; negative counts from the end) of `s` split on literal `sep`.

    NULL for n = 0 or a part that does not exist.
    """
    if n == 0:
        return F.lit(None).cast("string")
    return F.try_element_at(F.split(s, re.escape(sep), -1), F.lit(n))


def right(s: Column, n: int) -> Column:
    """The last n characters; empty for n = 0."""
    return F.lit("") if n == 0 else F.substring(s, -n, n)


def position(s: Column, sub: str) -> Column:
    """1-based code-point position of `sub` in `s`, 0 when absent."""
    return F.instr(s, sub).cast("long")


def sql_concat(*parts: Column) -> Column:
    """Concatenation that is NULL when any part is NULL."""
    return F.concat(*parts)


def text_hash(s: Column) -> Column:
    """Lowercase hex MD5 of the UTF-8 text of a value."""
    return F.md5(s.cast("string"))


def identified_name_parts(name: Column) -> dict[str, Column]:
    """Words, length, position of 'cf.' and content hash of an identified name."""
    return {
        "first_word": split_part(name, " ", 1),
        "second_word": split_part(name, " ", 2),
        "last_word": split_part(name, " ", -1),
        "name_length": F.char_length(name).cast("long"),
        "cf_position": position(name, "cf."),
        "name_md5": text_hash(name),
    }
