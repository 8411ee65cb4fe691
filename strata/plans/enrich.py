"""The intermediate occurrence model: each occurrence with its site and its accepted taxon.

Both lookups are left outer equi-joins on text ids. An occurrence is much wider than its ids, so it moves
between tasks only once, by default to the task of its site. Sites, taxa and other lookups are then sent to
the tasks whose occurrences name them, once to each. So a taxon that many occurrences share doesn't fill a
task, and the number of tasks grows with the occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import LOADED_AT

NULL_TOKEN = "__null__"
#: Occurrences that a task joins, about. Small tables get smaller tasks, but no more than `FEW_TASKS`.
ROWS_PER_TASK, SMALL_TASK, FEW_TASKS = 250_000, 20_000, 24


def join_tasks(rows: int) -> int:
    """The number of tasks that join so many occurrences; two at least, so that plans are alike for all sizes."""
    return max(2, min(FEW_TASKS, rows // SMALL_TASK), rows // ROWS_PER_TASK)


def task_of(tasks: int, *cols: Column) -> Column:
    """One of `tasks` tasks, the same for equal values."""
    return F.pmod(F.xxhash64(*cols), F.lit(tasks)).cast("int")


def task_by_size(tasks: int, group: Column, sizes: Mapping[str, int], *within: Column) -> Column:
    """One of `tasks` tasks, so that all get about as many rows: a large group's tasks follow each other, small groups share one.

    `sizes` has the number of rows of each `group`; rows of a group with equal values `within` stay together.
    """
    ends = dict(zip(sizes, accumulate(sizes.values()), strict=True))
    first, size = (F.create_map(*[F.lit(x) for pair in found.items() for x in pair])[group]
                   for found in ({k: float(ends[k] - n) for k, n in sizes.items()}, sizes))
    share = task_of(1 << 20, *within) / F.lit(float(1 << 20))
    return F.least(F.floor((first + size * share) * F.lit(tasks / sum(sizes.values()))), F.lit(tasks - 1)).cast("int")


def sent_to_tasks(lookup: DataFrame, key: str, needs: DataFrame, wanted: str, tasks: int) -> DataFrame:
    """The rows of `lookup`, once in each task (column `<key>_task`) that names their `key`.

    `needs` has a row for each time that a task (column `_task`) names a key in its column `wanted`.
    """
    named = needs.groupBy(F.col(wanted).alias("_wanted")).agg(F.collect_set("_task").alias("_tasks"))
    sent = lookup.join(named, F.col(key) == F.col("_wanted")).select(*lookup.columns, F.explode("_tasks").alias(f"{key}_task"))
    return sent.repartitionById(tasks, F.col(f"{key}_task")).hint("shuffle_hash")


def surrogate_key(cols: Sequence[str]) -> Column:
    """Hex MD5 key: of the text of one column, or of several joined with '-' (NULL as a token)."""
    if len(cols) == 1:
        return F.md5(F.col(cols[0]).cast("string"))
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def range_midpoint(early: Column, late: Column) -> Column:
    """Mean of both bounds, else the bound present, else NULL."""
    return F.coalesce((early + late) / F.lit(2.0), early, late)


def time_bin_start(value: Column, width: int = 10) -> Column:
    """Start of the `width`-wide bin holding `value`, as a whole number; bins are [start, start+width)."""
    return (F.floor(value / F.lit(float(width))) * F.lit(width)).cast("long")


def fallback(primary: Column, secondary: Column) -> Column:
    return F.coalesce(primary, secondary)


ENRICHED_COLUMNS = [
    "occurrence_surrogate_key", "occurrence_id", "collection_id", "reference_id",
    "identified_name", "taxon_id", "taxon_name", "taxonomic_difference_flag", "taxonomic_rank",
    "phylum", "taxon_class", "taxon_order", "family", "genus", "early_age_ma", "early_interval",
    "late_interval", "latest_age_ma", "interval_id", "midpoint_age_ma", "time_bin_start",
    "first_appearance_early_ma", "first_appearance_late_ma", "last_appearance_early_ma",
    "last_appearance_late_ma", "longitude", "latitude", "paleo_longitude", "paleo_latitude",
    "paleo_model", "geoplate_id", "collection_name", "country_code", "state_province", "county",
    "formation", "strat_group", "strat_member", "environment", "record_flags", LOADED_AT,
]


def occurrences_enriched(occurrences: DataFrame, collections: DataFrame, taxa: DataFrame,
                         bin_width: int = 10, carry: Sequence[str] = (), named_in: DataFrame | None = None,
                         together: Callable[[int], Column] | None = None,
                         publications: DataFrame | None = None) -> DataFrame:
    """Join staged occurrences to staged sites and kept taxa; derive ages, bins and coordinates.

    Columns named in `carry` are passed through after the others: those of the occurrence rows, or
    `known_site`, the site's id if there is such a site. Then come the columns of `publications`, looked up by its
    `r_reference_id`. `named_in` holds all occurrences, and maybe more, where that is cheaper to read twice.
    `together` gives an occurrence's task out of so many, if not that of its site.
    """
    source = occurrences if named_in is None else named_in
    tasks = join_tasks(source.count())
    siteless = F.when(F.col("collection_id").isNull(), F.xxhash64("taxon_id", "early_age_ma", "latest_age_ma"))
    task = together(tasks) if together else task_of(tasks, F.col("collection_id"), siteless)
    needs = source.select(task.alias("_task"), "collection_id", "taxon_id", "reference_id")
    c = collections.select(
        F.col("collection_id").alias("known_site"),
        *[F.col(x).alias(f"c_{x}") for x in (
            "longitude", "latitude", "paleo_longitude", "paleo_latitude", "paleo_model",
            "geoplate_id", "collection_name", "country_code", "state_province", "county",
            "formation", "strat_group", "strat_member", "environment")],
    )
    t = taxa.select(
        F.col("taxon_id").alias("t_taxon_id"),
        *[F.col(x).alias(f"t_{x}") for x in (
            "phylum", "taxon_class", "taxon_order", "family", "genus",
            "first_appearance_early_ma", "first_appearance_late_ma",
            "last_appearance_early_ma", "last_appearance_late_ma")],
    )
    joined = occurrences.withColumn("_task", task).repartitionById(tasks, F.col("_task")).alias("o")
    lookups = [(t, "t_taxon_id", "taxon_id"), (c, "known_site", "collection_id")]
    if publications is not None:
        lookups.append((publications, "r_reference_id", "reference_id"))
    for lookup, key, wanted in lookups:
        joined = joined.join(sent_to_tasks(lookup, key, needs, wanted, tasks),
                             (F.col("o._task") == F.col(f"{key}_task")) & (F.col(f"o.{wanted}") == F.col(key)), "left")
    mid = range_midpoint(F.col("o.early_age_ma"), F.col("o.latest_age_ma"))
    return joined.select(
        surrogate_key(["o.occurrence_id"]).alias("occurrence_surrogate_key"),
        *[F.col(f"o.{x}") for x in (
            "occurrence_id", "collection_id", "reference_id", "identified_name", "taxon_id",
            "taxon_name", "taxonomic_difference_flag", "taxonomic_rank")],
        *[F.col(f"t_{x}").alias(x) for x in ("phylum", "taxon_class", "taxon_order", "family", "genus")],
        *[F.col(f"o.{x}") for x in (
            "early_age_ma", "early_interval", "late_interval", "latest_age_ma", "interval_id")],
        mid.alias("midpoint_age_ma"),
        time_bin_start(mid, bin_width).alias("time_bin_start"),
        *[F.col(f"t_{x}").alias(x) for x in (
            "first_appearance_early_ma", "first_appearance_late_ma",
            "last_appearance_early_ma", "last_appearance_late_ma")],
        *[fallback(F.col(f"o.{x}"), F.col(f"c_{x}")).alias(x) for x in (
            "longitude", "latitude", "paleo_longitude", "paleo_latitude", "paleo_model")],
        fallback(F.col("o.geoplate_id").cast("string"), F.col("c_geoplate_id").cast("string"))
        .alias("geoplate_id"),
        *[F.col(f"c_{x}").alias(x) for x in (
            "collection_name", "country_code", "state_province", "county", "formation",
            "strat_group", "strat_member", "environment")],
        F.col("o.record_flags"),
        F.col(f"o.{LOADED_AT}"),
        *[F.col(x if x == "known_site" else f"o.{x}") for x in carry],
        *[F.col(x) for x in (publications.columns if publications is not None else ()) if x != "r_reference_id"],
    ).sortWithinPartitions("collection_id", "taxon_id")  # columns of a site repeat, and so take little room
