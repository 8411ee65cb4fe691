"""Data tests as DataFrames of offending rows, and verdicts over them.

Every check returns the rows that violate it, so an empty result is a pass. Checks over several
columns scan the table once: cells are unpivoted into (column, value) rows inside one stage
rather than one scan per column. Uniqueness checks are grouped aggregates, which combine on the
map side, so a value repeated on a large share of the rows does not gather in one task.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import ntz


def scoped(df: DataFrame, where: str | Column | None) -> DataFrame:
    """The rows a check applies to."""
    return df if where is None else df.where(where)


def check_unique(df: DataFrame, column: str, where=None) -> DataFrame:
    """(unique_field, n_records) for each non-NULL value on more than one row."""
    return (scoped(df, where).where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str, where=None) -> DataFrame:
    """The whole rows whose column is NULL."""
    return scoped(df, where).where(F.col(column).isNull())


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                        where=None) -> DataFrame:
    """(from_field) for each child row whose non-NULL key is absent from the parent."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    c = scoped(child, where).where(F.col(column).isNotNull()).select(F.col(column).alias("from_field"))
    return c.join(keys.distinct(), c["from_field"] == keys["_parent_key"], "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence, where=None) -> DataFrame:
    """(value_field, n_records) for each non-NULL value outside the accepted list."""
    return (scoped(df, where).where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def out_of_range(column: Column, min_value=None, max_value=None) -> Column:
    """True when a non-NULL value falls outside the inclusive bounds."""
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (column < F.lit(min_value))
    if max_value is not None:
        cond = cond | (column > F.lit(max_value))
    return column.isNotNull() & cond


def check_range(df: DataFrame, column: str, min_value=None, max_value=None, where=None) -> DataFrame:
    return scoped(df, where).where(out_of_range(F.col(column), min_value, max_value))


def failed_tests(tests: Mapping[str, Column]) -> Column:
    """The names of the tests whose condition for failure holds, sorted; a NULL condition passes."""
    return F.array_compact(F.array(*[F.when(tests[name], F.lit(name)) for name in sorted(tests)]))


def check_expression(df: DataFrame, expression: str | Column, where=None) -> DataFrame:
    """Rows where the predicate is false; a NULL predicate passes."""
    expr = F.expr(expression) if isinstance(expression, str) else expression
    return scoped(df, where).where(F.coalesce(~expr, F.lit(False)))


def check_not_null_proportion(df: DataFrame, columns: Sequence[str], at_least: float,
                              where=None) -> DataFrame:
    """Per column: present, total, proportion and whether the share reaches `at_least`."""
    d = scoped(df, where)
    agg = d.agg(F.count(F.lit(1)).alias("_total"),
                *[F.count(F.col(c)).alias(f"_p_{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_p_{i}").alias("present"))
                     for i, c in enumerate(columns)])
    out = agg.select(F.inline(rows), F.col("_total").alias("total"))
    proportion = F.when(F.col("total") > 0, F.col("present") / F.col("total"))
    return out.select(
        "column_name", "present", "total", proportion.cast("double").alias("proportion"),
        ((F.col("total") == 0) | (proportion >= F.lit(at_least))).alias("passed"),
    )


def check_not_null_many(df: DataFrame, columns: Sequence[str], skip: Sequence[str] = (),
                        where=None) -> DataFrame:
    """(column_name) once per NULL cell among the listed columns, in one scan."""
    cols = [c for c in columns if c not in set(skip)]
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (scoped(df, where)
            .select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name")))


def check_unique_many(df: DataFrame, columns: Sequence[str], skip: Sequence[str] = (),
                      where=None) -> DataFrame:
    """(column_name, unique_field, n_records): each column checked on its own, in one pass."""
    cols = [c for c in columns if c not in set(skip)]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("unique_field")) for c in cols])
    return (scoped(df, where).select(F.inline(cells))
            .where(F.col("unique_field").isNotNull())
            .groupBy("column_name", "unique_field")
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


_OPS = {"!=": operator.ne, "<>": operator.ne, "==": operator.eq, "=": operator.eq,
        ">=": operator.ge, "<=": operator.le, ">": operator.gt, "<": operator.lt}


def condition(text: str, value: Column) -> Column:
    """A threshold such as '!= 0' or '>10' applied to a count column."""
    m = re.fullmatch(r"\s*(!=|<>|==|=|>=|<=|>|<)\s*(-?\d+)\s*", text)
    if not m:
        raise ValueError(f"unsupported threshold: {text!r}")
    return _OPS[m.group(1)](value, F.lit(int(m.group(2))))


def check_summary(violations: DataFrame, limit: int | None = None, warn_if: str = "!= 0",
                  error_if: str = "!= 0") -> DataFrame:
    """(failures, should_warn, should_error): one row; a limit caps the rows counted."""
    rows = violations.limit(limit) if limit is not None else violations
    failures = rows.agg(F.count(F.lit(1)).cast("long").alias("failures"))
    return failures.select(
        "failures",
        condition(warn_if, F.col("failures")).alias("should_warn"),
        condition(error_if, F.col("failures")).alias("should_error"),
    )


def check_summary_by_column(violations: DataFrame) -> DataFrame:
    """(column_name, failures) for each column with at least one violation."""
    return violations.groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))


def table_diff(actual: DataFrame, expected: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Multiset difference on the expected columns: (side, *columns, n) for rows whose copies differ.

    Rows are grouped on all columns (NULL groups with NULL), so the comparison is one shuffle.
    """
    cols = list(columns or expected.columns)
    a = actual.select(*cols, F.lit(1).alias("_d"))
    e = expected.select(*cols, F.lit(-1).alias("_d"))
    d = a.unionByName(e).groupBy(*cols).agg(F.sum("_d").alias("_d")).where(F.col("_d") != 0)
    return d.select(
        F.when(F.col("_d") > 0, F.lit("actual")).otherwise(F.lit("expected")).alias("side"),
        *cols, F.abs(F.col("_d")).cast("long").alias("n"))


def source_freshness(df: DataFrame, loaded_at: str, check_time, where=None) -> DataFrame:
    """(max_loaded_at, snapshotted_at, lag_seconds) in one row."""
    snap = ntz(check_time)
    out = scoped(df, where).agg(F.max(F.col(loaded_at).cast("timestamp_ntz")).alias("max_loaded_at"))
    lag = (F.unix_micros(snap.cast("timestamp")) - F.unix_micros(F.col("max_loaded_at").cast("timestamp")))
    return out.select(
        "max_loaded_at", snap.alias("snapshotted_at"),
        (lag / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )
