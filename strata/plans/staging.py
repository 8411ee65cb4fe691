"""Staging models: readable column names and a load stamp over each raw table.

Staging renames and never casts, trims or filters. Two staged models also deduplicate: taxa keep
the record with the highest reported occurrence count per taxon id, intervals the record in the
lowest time scale id per interval id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first
from strata.schemas import LOADED_AT, STAGE_RENAMES

# A fixed stamp makes repeated builds comparable; pass the real run time in production.
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


def load_stamp(loaded_at: dt.datetime | Column | None) -> Column:
    if loaded_at is None:
        return F.current_timestamp()
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp")
    if isinstance(loaded_at, dt.datetime):
        # Wall-clock time in the session's time zone, whatever the Python process's zone is.
        return F.lit(loaded_at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp")
    return F.lit(loaded_at).cast("timestamp")


def rename(raw: DataFrame, table: str, loaded_at=DEFAULT_LOAD_TIME, keep: Sequence[str] = ()) -> DataFrame:
    """The raw table's listed fields under their staged names, plus the load stamp and the fields in `keep`."""
    cols = [F.col(code).alias(name) for name, code in STAGE_RENAMES[table]]
    return raw.select(*cols, load_stamp(loaded_at).alias(LOADED_AT), *keep)


def stage_occurrences(raw: DataFrame, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    return rename(raw, "occurrences", loaded_at)


def stage_collections(raw: DataFrame, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    return rename(raw, "collections", loaded_at)


def stage_taxa(raw: DataFrame, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """One row per taxon id: the record with the highest reported occurrence count."""
    staged = rename(raw, "taxa", loaded_at)
    return keep_first(staged, ["taxon_id"], ["occurrence_count"], descending=True)


def stage_taxonomic_opinions(raw: DataFrame, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    return rename(raw, "taxonomic_opinions", loaded_at)


def stage_occurrence_opinions(raw: DataFrame, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    return rename(raw, "occurrence_opinions", loaded_at)


def stage_references(raw: DataFrame, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    return rename(raw, "refs", loaded_at)


def stage_intervals(raw: DataFrame, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """One row per interval id: the record in the lowest time scale id (NULL first)."""
    staged = rename(raw, "intervals", loaded_at)
    return keep_first(staged, ["interval_id"], ["timescale_id"], descending=False)


def stage_timescales(raw: DataFrame, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    return rename(raw, "timescales", loaded_at)


STAGERS = {
    "occurrences": stage_occurrences,
    "collections": stage_collections,
    "taxa": stage_taxa,
    "taxonomic_opinions": stage_taxonomic_opinions,
    "occurrence_opinions": stage_occurrence_opinions,
    "refs": stage_references,
    "intervals": stage_intervals,
    "timescales": stage_timescales,
}

# Model name of each staged table.
STAGED_MODEL = {
    "occurrences": "stg_occurrences",
    "collections": "stg_collections",
    "taxa": "stg_taxa",
    "taxonomic_opinions": "stg_taxonomic_opinions",
    "occurrence_opinions": "stg_occurrence_opinions",
    "refs": "stg_references",
    "intervals": "stg_intervals",
    "timescales": "stg_timescales",
}
