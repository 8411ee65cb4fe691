"""Analysis tables over the enriched occurrences and the staged models.

Every function takes DataFrames and returns a DataFrame. Grouped work is written as aggregates
(which combine on the map side before shuffling), ranges are expanded with `sequence`, and
series of bins or days are generated from a one-row aggregate rather than on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.aggregates import listagg, ordered_preview
from strata.plans.marts import DIVERSITY_COLUMNS, MARINE_PATTERN, environment_class


def genus_of(taxon_name: Column) -> Column:
    """The first part of a name split on a single space (exact text); NULL for a NULL name."""
    return F.split(taxon_name, " ", -1).getItem(0)


def genus_ranges(enriched: DataFrame) -> DataFrame:
    """Oldest and youngest midpoint age per genus, with occurrence and site counts."""
    return (enriched.where(F.col("taxon_name").isNotNull())
            .groupBy(genus_of(F.col("taxon_name")).alias("genus"))
            .agg(F.max("midpoint_age_ma").alias("first_appearance_ma"),
                 F.min("midpoint_age_ma").alias("last_appearance_ma"),
                 F.count(F.lit(1)).alias("n_occurrences"),
                 F.count_distinct("collection_id").alias("n_collections")))


def bin_of(age: Column, width: int) -> Column:
    return (F.floor(age / F.lit(float(width))) * F.lit(width)).cast("long")


def bin_series(bounds: DataFrame, low: str, high: str, width: int, name: str = "bin_start") -> DataFrame:
    """Every multiple of `width` from column `low` to `high` of a one-row DataFrame."""
    return bounds.where(F.col(low).isNotNull()).select(
        F.explode(F.sequence(F.col(low), F.col(high), F.lit(width).cast("long"))).alias(name))


def range_through_richness(ranges: DataFrame, width: int = 10) -> DataFrame:
    """Per bin: genera whose range spans the bin, and genera confined to it; empty bins give 0."""
    dated = ranges.where(F.col("first_appearance_ma").isNotNull() & F.col("last_appearance_ma").isNotNull()) \
        .select(bin_of(F.col("last_appearance_ma"), width).alias("lo"),
                bin_of(F.col("first_appearance_ma"), width).alias("hi"))
    spans = dated.select(F.explode(F.sequence("lo", "hi", F.lit(width).cast("long"))).alias("bin_start"),
                         (F.col("lo") == F.col("hi")).alias("single"))
    counts = spans.groupBy("bin_start").agg(
        F.count(F.lit(1)).alias("range_through"),
        F.count(F.when(F.col("single"), F.lit(1))).alias("singletons"))
    series = bin_series(dated.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")), "lo", "hi", width)
    return (series.join(counts, "bin_start", "left")
            .select("bin_start",
                    F.coalesce("range_through", F.lit(0)).cast("long").alias("range_through"),
                    F.coalesce("singletons", F.lit(0)).cast("long").alias("singletons")))


def diversity_by_group(enriched: DataFrame, group: Column, group_name: str) -> DataFrame:
    """Occurrences and distinct genera per 10 Ma bin and group."""
    binned = enriched.where(F.col("time_bin_start").isNotNull())
    return (binned.groupBy(F.col("time_bin_start").alias("bin_start"), group.alias(group_name))
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct(genus_of(F.col("taxon_name"))).alias("genera")))


def diversity_by_environment(enriched: DataFrame, marine_pattern: str = MARINE_PATTERN) -> DataFrame:
    cls = environment_class(F.col("environment"), marine_pattern)
    label = F.when(cls == 1, "marine").when(cls == 0, "non_marine").otherwise("unknown")
    return diversity_by_group(enriched, label, "env_class").select(
        "bin_start", "env_class", "occurrences", "genera")


def diversity_by_country(enriched: DataFrame) -> DataFrame:
    return diversity_by_group(enriched, F.col("country_code"), "country_code").select(
        "country_code", "bin_start", "occurrences", "genera")


def diversity_with_empty_bins(curve: DataFrame, width: int = 10) -> DataFrame:
    """The curve over every bin from its first to its last, empty bins as zeros, in bin order."""
    bounds = curve.agg(F.min("bin_start").alias("lo"), F.max("bin_start").alias("hi"))
    series = bin_series(bounds, "lo", "hi", width)
    counts = DIVERSITY_COLUMNS[3:]
    return (series.join(curve.select("bin_start", *counts), "bin_start", "left")
            .select("bin_start",
                    (F.col("bin_start") + F.lit(width)).cast("long").alias("bin_end"),
                    (F.col("bin_start").cast("double") + F.lit(width / 2.0)).alias("bin_midpoint"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
            .orderBy("bin_start"))


def taxon_count_audit(taxa: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Reported against loaded occurrence counts per kept taxon."""
    actual = occurrences.where(F.col("taxon_id").isNotNull()).groupBy("taxon_id") \
        .agg(F.count(F.lit(1)).alias("actual"))
    return (taxa.select("taxon_id", F.col("occurrence_count").alias("reported"))
            .join(actual, "taxon_id", "left")
            .select("taxon_id", "reported", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
            .withColumn("difference", F.col("actual") - F.col("reported")))


def collection_age_audit(occurrences: DataFrame, collections: DataFrame) -> DataFrame:
    """Occurrence age ranges reaching outside their site's range (NULL comparisons never flag)."""
    c = collections.select(F.col("collection_id").alias("c_id"),
                           F.col("early_age_ma").alias("collection_early_age_ma"),
                           F.col("latest_age_ma").alias("collection_latest_age_ma"))
    o = occurrences.select("occurrence_id", "collection_id", "early_age_ma", "latest_age_ma")
    joined = o.join(c, o["collection_id"] == c["c_id"], "inner")
    flag = F.coalesce(F.col("early_age_ma") > F.col("collection_early_age_ma"), F.lit(False)) | \
        F.coalesce(F.col("latest_age_ma") < F.col("collection_latest_age_ma"), F.lit(False))
    return joined.where(flag).select("occurrence_id", "collection_id", "early_age_ma", "latest_age_ma",
                                     "collection_early_age_ma", "collection_latest_age_ma")


def interval_age_audit(enriched: DataFrame, geologic_time: DataFrame) -> DataFrame:
    """Midpoint ages outside the span of the interval attached by id (bounds inclusive)."""
    g = geologic_time.select(F.col("interval_id").alias("g_id"),
                             F.col("early_age_ma").alias("interval_early_age_ma"),
                             F.col("latest_age_ma").alias("interval_latest_age_ma"))
    e = enriched.where(F.col("midpoint_age_ma").isNotNull()) \
        .select("occurrence_id", "interval_id", "midpoint_age_ma")
    joined = e.join(g, e["interval_id"] == g["g_id"], "inner")
    mid = F.col("midpoint_age_ma")
    flag = F.coalesce(mid < F.col("interval_latest_age_ma"), F.lit(False)) | \
        F.coalesce(mid > F.col("interval_early_age_ma"), F.lit(False))
    return joined.where(flag).select("occurrence_id", "interval_id", "midpoint_age_ma",
                                     "interval_early_age_ma", "interval_latest_age_ma")


def _citations(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("reference_id").isNotNull()).groupBy("reference_id") \
        .agg(F.count(F.lit(1)).alias(name))


def reference_citation_counts(refs: DataFrame, occurrences: DataFrame, collections: DataFrame,
                              opinions: DataFrame) -> DataFrame:
    """Citations of each publication by occurrences, sites and opinions."""
    out = refs.select("reference_id", "publication_year")
    for df, name in ((occurrences, "occurrences"), (collections, "collections"), (opinions, "opinions")):
        out = out.join(_citations(df, name), "reference_id", "left")
    return out.select("reference_id", "publication_year",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                        for n in ("occurrences", "collections", "opinions")])


def collection_taxon_list(enriched: DataFrame, first: int = 20, sep: str = ", ") -> DataFrame:
    """Per site: its first `first` distinct names in code-point order joined, and the name count.

    Names are made distinct first; the per-site limit is a ranked filter that Spark applies on
    the map side too, so a site with very many names never gathers them all in one task.
    """
    rows = enriched.where(F.col("collection_id").isNotNull())
    names = rows.where(F.col("taxon_name").isNotNull()).select("collection_id", "taxon_name").distinct()
    counts = names.groupBy("collection_id").agg(F.count(F.lit(1)).alias("n_names"))
    top = listagg(names, ["collection_id"], "taxon_name", sep, limit=first, name="names")
    sites = rows.select("collection_id").distinct()
    return (sites.join(top, "collection_id", "left").join(counts, "collection_id", "left")
            .select("collection_id", "names",
                    F.coalesce("n_names", F.lit(0)).cast("long").alias("n_names")))


def formation_any_country(collections: DataFrame) -> DataFrame:
    """One representative non-NULL country per formation, and its site rows (one aggregate)."""
    return (collections.where(F.col("formation").isNotNull()).groupBy("formation")
            .agg(F.any_value("country_code", ignoreNulls=True).alias("country_code"),
                 F.count(F.lit(1)).alias("n_sites")))


def country_marine_flag(collections: DataFrame, marine_pattern: str = MARINE_PATTERN) -> DataFrame:
    """Whether any site of a country is marine (NULL when no site has an environment)."""
    return (collections.where(F.col("country_code").isNotNull()).groupBy("country_code")
            .agg(F.bool_or(F.col("environment").like(marine_pattern)).alias("any_marine"),
                 F.count(F.lit(1)).alias("n_sites")))


def top_collections(enriched: DataFrame, k: int = 100) -> DataFrame:
    """The `k` sites with most occurrences, ranked; the top-k is taken per partition first."""
    counts = (enriched.where(F.col("collection_id").isNotNull()).groupBy("collection_id")
              .agg(F.count(F.lit(1)).alias("occurrences"),
                   F.max("collection_name").alias("collection_name")))
    top = ordered_preview(counts, [F.col("occurrences").desc(), F.col("collection_id").asc()], k)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("collection_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "collection_id",
                      "collection_name", "occurrences").orderBy("rank")


def approx_diversity_through_time(enriched: DataFrame, width: int = 10, log_registers: int = 12,
                                  marine_pattern: str = MARINE_PATTERN) -> DataFrame:
    """The diversity curve with HyperLogLog sketches for the distinct counts.

    The relative standard error is about 1.04 / sqrt(2 ** log_registers), 1.6% by default. All
    sketches are built in one pass and merged after a shuffle of one row per bin and task.
    """

    def distinct(name: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(name, log_registers))

    binned = enriched.where(F.col("time_bin_start").isNotNull())
    cls = environment_class(F.col("environment"), marine_pattern)
    curve = binned.groupBy(F.col("time_bin_start").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("total_occurrences"),
        distinct("genus").alias("genus_richness"),
        distinct("family").alias("family_richness"),
        distinct("taxon_order").alias("order_richness"),
        distinct("taxon_class").alias("class_richness"),
        distinct("phylum").alias("phylum_richness"),
        distinct("taxon_name").alias("species_name_count"),
        distinct(F.when(cls == 1, F.col("genus"))).alias("marine_genus_richness"),
        distinct(F.when(cls == 0, F.col("genus"))).alias("non_marine_genus_richness"),
    )
    return curve.select(
        "bin_start", (F.col("bin_start") + F.lit(width)).cast("long").alias("bin_end"),
        (F.col("bin_start").cast("double") + F.lit(width / 2.0)).alias("bin_midpoint"),
        *DIVERSITY_COLUMNS[3:]).orderBy("bin_start")


def approx_age_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th midpoint-age percentiles per country (rank error 1/accuracy)."""
    dated = enriched.where(F.col("midpoint_age_ma").isNotNull())
    q = F.percentile_approx("midpoint_age_ma", [0.1, 0.5, 0.9], accuracy)
    return (dated.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("country_code", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def rarefied_genus_richness(enriched: DataFrame, draw: int = 100) -> DataFrame:
    """Expected distinct genera in `draw` occurrences drawn without replacement, per bin.

    Per genus the chance of being missed is C(n - n_g, draw) / C(n, draw), evaluated as a
    product of `draw` ratios inside one JVM expression.
    """
    rows = enriched.where(F.col("time_bin_start").isNotNull() & F.col("taxon_name").isNotNull())
    per_genus = rows.groupBy(F.col("time_bin_start").alias("bin_start"),
                             genus_of(F.col("taxon_name")).alias("genus")) \
        .agg(F.count(F.lit(1)).alias("n_g"))
    per_bin = per_genus.groupBy("bin_start").agg(F.sum("n_g").cast("long").alias("n"),
                                                 F.count(F.lit(1)).alias("genera"))
    missed = F.aggregate(
        F.sequence(F.lit(0), F.lit(draw - 1)), F.lit(1.0).cast("double"),
        lambda acc, i: acc * F.greatest(F.col("n") - F.col("n_g") - i, F.lit(0)).cast("double")
        / (F.col("n") - i).cast("double"))
    terms = per_genus.join(per_bin, "bin_start").where(F.col("n") >= draw) \
        .groupBy("bin_start").agg(F.sum(F.lit(1.0) - missed).alias("expected_genera_100"))
    return (per_bin.join(terms, "bin_start", "left")
            .select("bin_start", "n", "genera", "expected_genera_100"))


def plate_diversity(enriched: DataFrame) -> DataFrame:
    """Occurrences, genera and sites per palaeo-plate (with site fallback) and 10 Ma bin."""
    rows = enriched.where(F.col("time_bin_start").isNotNull() & F.col("geoplate_id").isNotNull())
    return rows.groupBy("geoplate_id", F.col("time_bin_start").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(genus_of(F.col("taxon_name"))).alias("genera"),
        F.count_distinct("collection_id").alias("sites"))


def paleolatitude_bands(enriched: DataFrame, band: int = 10) -> DataFrame:
    """Occurrences and genera per band of palaeo-latitude and 10 Ma bin, for latitudinal
    diversity gradients through time."""
    rows = enriched.where(F.col("time_bin_start").isNotNull() & F.col("paleo_latitude").isNotNull())
    return rows.groupBy(bin_of(F.col("paleo_latitude"), band).alias("band_start"),
                        F.col("time_bin_start").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(genus_of(F.col("taxon_name"))).alias("genera"))


def taxon_range_check(taxa: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per kept taxon with dated occurrences: its stated appearance range against the oldest
    and youngest midpoints observed, flagging observations outside the stated range."""
    observed = enriched.where(F.col("taxon_id").isNotNull() & F.col("midpoint_age_ma").isNotNull()) \
        .groupBy("taxon_id").agg(F.max("midpoint_age_ma").alias("observed_oldest_ma"),
                                 F.min("midpoint_age_ma").alias("observed_youngest_ma"),
                                 F.count(F.lit(1)).alias("n_dated"))
    stated = taxa.select("taxon_id", "taxon_name",
                         F.col("first_appearance_early_ma").alias("stated_oldest_ma"),
                         F.col("last_appearance_late_ma").alias("stated_youngest_ma"))
    j = stated.join(observed, "taxon_id", "inner")
    outside = F.coalesce(F.col("observed_oldest_ma") > F.col("stated_oldest_ma"), F.lit(False)) | \
        F.coalesce(F.col("observed_youngest_ma") < F.col("stated_youngest_ma"), F.lit(False))
    return j.select("taxon_id", "taxon_name", "stated_oldest_ma", "stated_youngest_ma",
                    "observed_oldest_ma", "observed_youngest_ma", "n_dated", outside.alias("outside_range"))


def _age_range(raw: DataFrame, *keep: str | Column) -> DataFrame:
    """Rows with both ages, whichever way round they are stored: the columns in `keep`, young, old."""
    return raw.where(F.col("eag").isNotNull() & F.col("lag").isNotNull()).select(
        *keep, F.least("eag", "lag").alias("young"), F.greatest("eag", "lag").alias("old"))


def _age_cell(age: Column) -> Column:
    """Number of the 10 Ma cell of an age; all ages beyond the Earth's share the last cell of their side."""
    return F.floor(F.greatest(F.least(age, F.lit(4600.0)), F.lit(-10.0)) / 10).cast("int")


def match_intervals_by_age(occurrences: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per occurrence and time scale, the shortest interval that holds the occurrence's whole age range.

    Of equally short intervals, the one with the older younger end is taken, then the smallest id.
    Occurrences share few age ranges, so each range is matched once: with the intervals that reach
    into the cell of its younger end. Intervals are a fixed list, spread over at most 462 cells each.
    """
    dated = _age_range(occurrences, F.col("oid").alias("occurrence_id")).distinct()
    spans = _age_range(intervals.where(F.col("tsc").isNotNull()), "tsc", F.col("oid").alias("interval_id")).select(
        "tsc", "interval_id", F.col("young").alias("from"), F.col("old").alias("to"),
        F.explode(F.sequence(_age_cell(F.col("young")), _age_cell(F.col("old")))).alias("cell"))
    best = F.min(F.struct(F.round(F.col("to") - F.col("from"), 6), -F.col("from"), F.col("interval_id").alias("interval_id")))
    matched = (dated.select("young", "old").distinct().withColumn("cell", _age_cell(F.col("young")))
               .join(spans, "cell").where((F.col("from") <= F.col("young")) & (F.col("old") <= F.col("to")))
               .groupBy("young", "old", F.col("tsc").alias("timescale_id")).agg(best.alias("best")))
    return dated.join(matched, ["young", "old"]).select("occurrence_id", "timescale_id", F.col("best.interval_id").alias("interval_id"))
