"""Views of the occurrence revision feed: current state, daily activity and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import revision_calendar_columns
from strata.operators.dedup import keep_first
from strata.operators.generators import day_spine


def latest_occurrence_state(revisions: DataFrame) -> DataFrame:
    """Per oid, the record with the greatest dmd, then the greatest fetched_at."""
    return keep_first(revisions, ["oid"], ["dmd", "fetched_at"], descending=True)


def daily_revision_counts(spark: SparkSession, revisions: DataFrame, start: dt.date,
                          end: dt.date) -> DataFrame:
    """Edits, distinct occurrences and late landings per day of a complete day series."""
    day = F.to_date("dmd")
    late = F.col("fetched_at") > F.col("dmd") + F.expr("INTERVAL 24 HOURS")
    counts = (revisions.where((day >= F.lit(start)) & (day < F.lit(end)))
              .groupBy(day.alias("day"))
              .agg(F.count(F.lit(1)).alias("edits"), F.count_distinct("oid").alias("occurrences"),
                   F.count(F.when(late, F.lit(1))).alias("late_rows")))
    return (day_spine(spark, start, end).join(counts, "day", "left")
            .select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                             for c in ("edits", "occurrences", "late_rows")]))


def revision_calendar(revisions: DataFrame) -> DataFrame:
    cols = revision_calendar_columns(F.col("dmd"), F.col("fetched_at"))
    return revisions.select("oid", "dmd", *[c.alias(n) for n, c in cols.items()])


def occurrence_edit_days(revisions: DataFrame, fmt: str = "yyyyMMdd") -> DataFrame:
    """Each distinct (oid, day) between a record's creation and modification dates.

    The date ranges of an occurrence's records are merged first (an ordered pass per
    occurrence over its distinct start dates), so the expansion into days emits every
    (oid, day) once and needs no shuffle of the expanded rows. A record created after it was
    modified fails the job.
    """
    start, end = F.to_date("dcr"), F.to_date("dmd")
    spans = revisions.where(F.col("dcr").isNotNull()).select(
        "oid", start.alias("s"),
        F.when(end < start, F.raise_error(F.lit("a record is created after it was modified")))
        .otherwise(end).alias("e"))
    # Ranges sharing a start merge trivially; this bounds each occurrence's window by the
    # number of distinct start dates, however many records the occurrence has.
    spans = spans.groupBy("oid", "s").agg(F.max("e").alias("e"))
    w = Window.partitionBy("oid").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    grouped = spans.withColumn("_new", (reach.isNull() | (F.col("s") > reach)).cast("int")) \
        .withColumn("_span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy("oid", "_span").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    return merged.select("oid", F.explode(F.sequence("s", "e")).alias("_d")) \
        .select("oid", F.date_format("_d", fmt).alias("day"))
