"""Diversity curves beyond the plain one: as of past dates, under uncertain ages, and as turnover rates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first
from strata.plans.analysis import bin_of, genus_of
from strata.plans.enrich import range_midpoint, time_bin_start


def as_of_periods(occurrences: DataFrame, revisions: DataFrame, period: Column, periods: int) -> DataFrame:
    """Every state of every record with the periods it is in force: bin_start, genus, cid, since, until (excluded).

    `period` numbers the rows of `revisions` by landing time: the first date (from 0) at which each is
    known. A row takes over from then on if its edit is later than all edits known before.
    """
    facts = ["eag", "lag", "tna", "cid"]
    landed = revisions.select("oid", "dmd", "fetched_at", *facts, period.cast("int").alias("since")).where(F.col("since") < periods)
    newest = keep_first(landed, ["oid", "since"], ["dmd", "fetched_at"])
    w = Window.partitionBy("oid").orderBy("since")
    edit = F.struct("dmd", "fetched_at")
    before = F.max(edit).over(w.rowsBetween(Window.unboundedPreceding, -1))
    later = newest.withColumn("_before", before).where(F.col("_before").isNull() | (edit > F.col("_before")))
    edited = later.select(*facts, "since", F.coalesce(F.lead("since").over(w), F.lit(periods)).alias("until"))
    first = newest.groupBy("oid").agg(F.min("since").alias("until"))
    original = keep_first(occurrences.select("oid", *facts), ["oid"], []).join(first, "oid", "left").select(
        *facts, F.lit(0).alias("since"), F.coalesce("until", F.lit(periods)).alias("until"))
    return (edited.unionByName(original).where(F.col("since") < F.col("until"))
            .select(time_bin_start(range_midpoint(F.col("eag"), F.col("lag"))).alias("bin_start"), genus_of(F.col("tna")).alias("genus"),
                    "cid", "since", "until").where(F.col("bin_start").isNotNull()))


def diversity_as_of(states: DataFrame, periods: int, date: Callable[[Column], Column]) -> DataFrame:
    """Records, genera and sites per date and bin, from `as_of_periods` output.

    Only changes are counted: a state adds one where it begins and takes one away where it ends. A
    genus (or site) of a bin changes the count where its first record comes or its last one goes.
    """
    ends = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))))
    changes = (states.select("bin_start", "genus", "cid", ends.alias("e")).select("bin_start", "genus", "cid", "e.*")
               .groupBy("bin_start", "genus", "cid", "at").agg(F.sum("change").alias("change")))

    def presence(name: str, output: str) -> DataFrame:
        own = changes.where(F.col(name).isNotNull()).groupBy("bin_start", name, "at").agg(F.sum("change").alias("change"))
        w = Window.partitionBy("bin_start", name).orderBy("at")
        here = (F.sum("change").over(w) > 0).cast("int")
        steps = own.withColumn("_here", here)
        return steps.select("bin_start", "at", (F.col("_here") - F.coalesce(F.lag("_here").over(w), F.lit(0))).alias(output))

    counts = ["n_occurrences", "n_genera", "n_collections"]
    parts = (changes.select("bin_start", "at", F.col("change").alias("n_occurrences"))
             .unionByName(presence("genus", "n_genera"), allowMissingColumns=True)
             .unionByName(presence("cid", "n_collections"), allowMissingColumns=True)
             .groupBy("bin_start", "at").agg(*[F.sum(c).alias(c) for c in counts]))
    dates = F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("at")
    w = Window.partitionBy("bin_start").orderBy("at")
    return (parts.select("bin_start").distinct().select("bin_start", dates).join(parts, ["bin_start", "at"], "left")
            .select("at", "bin_start", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(c) for c in counts])
            .where(F.col("n_occurrences") > 0).select(date(F.col("at")).alias("as_of"), "bin_start", *counts))


def turnover_rates(occurrences: DataFrame, width: int = 10) -> DataFrame:
    """Per bin: genera that cross it, end, start or stay in it, and origination and extinction per million years."""
    age = range_midpoint(F.col("eag"), F.col("lag"))
    ranges = (occurrences.where(F.col("tna").isNotNull() & age.isNotNull()).groupBy(genus_of(F.col("tna")).alias("genus"))
              .agg(bin_of(F.max(age), width).alias("oldest"), bin_of(F.min(age), width).alias("youngest")))
    spans = ranges.groupBy("oldest", "youngest").agg(F.count("*").alias("genera"))
    within = spans.select("*", F.explode(F.sequence("youngest", "oldest", F.lit(width).cast("long"))).alias("bin_start"))
    older, younger = F.col("oldest") > F.col("bin_start"), F.col("youngest") < F.col("bin_start")
    kinds = {"crossing": older & younger, "ending": older & ~younger, "starting": ~older & younger, "confined": ~older & ~younger}
    series = spans.agg(F.min("youngest").alias("lo"), F.max("oldest").alias("hi")).where("lo IS NOT NULL").select(
        F.explode(F.sequence("lo", "hi", F.lit(width).cast("long"))).alias("bin_start"))
    counts = within.groupBy("bin_start").agg(*[F.sum(F.when(is_kind, F.col("genera"))).alias(name) for name, is_kind in kinds.items()])
    rows = series.join(counts, "bin_start", "left").select("bin_start", *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds])

    def rate(name: str) -> Column:
        return F.when(F.col("crossing") > 0, F.log((F.col("crossing") + F.col(name)) / F.col("crossing")) / width)

    return rows.withColumns({"origination_rate": rate("starting"), "extinction_rate": rate("ending")})


def diversity_age_uncertainty(occurrences: DataFrame, width: int = 10) -> DataFrame:
    """Expected records and genera per bin when a record's age may lie anywhere in its range.

    A range covers its inner bins evenly, so a record adds at most four rows, however wide its range:
    its shares of the first and last bin, and the start and end of the even part. Each genus's rows are
    then summed over its bins.
    """
    one = occurrences.groupBy("oid").agg(F.min(F.struct("eag", "lag", "tna")).alias("r")).select("r.*")
    ages = (one.select(genus_of(F.col("tna")).alias("genus"), F.least("eag", "lag").alias("lo"), F.greatest("eag", "lag").alias("hi"))
            .where(F.col("lo").isNotNull())
            .withColumns({"first": bin_of(F.col("lo"), width), "last": bin_of(F.col("hi"), width), "span": F.col("hi") - F.col("lo")})
            # A range that ends where a bin begins has no part in that bin.
            .withColumn("last", F.when((F.col("span") > 0) & (F.col("last") == F.col("hi")), F.col("last") - width).otherwise(F.col("last"))))
    whole, inner = F.col("first") == F.col("last"), F.col("last") - F.col("first") > width
    even = F.try_divide(F.lit(float(width)), F.col("span"))

    def row(at: Column, share: Column, lasting: int = 0) -> Column:
        """`lasting`: 1 where the share holds for the following bins too, -1 where that ends."""
        certain = F.coalesce(share >= 1, F.lit(False))
        return F.struct(at.cast("long").alias("bin"), share.alias("share"), F.when(certain, 0.0).otherwise(F.log1p(-share)).alias("missed"),
                        certain.cast("int").alias("certain"), F.lit(lasting).alias("lasting"))

    rows = F.array(row(F.col("first"), F.when(whole, 1.0).otherwise(F.try_divide(F.col("first") + width - F.col("lo"), F.col("span")))),
                   row(F.when(~whole, F.col("last")), F.try_divide(F.col("hi") - F.col("last"), F.col("span"))),
                   row(F.when(inner, F.col("first") + width), even, 1), row(F.when(inner, F.col("last")), even, -1))
    parts = ages.select("genus", F.explode(rows).alias("e")).select("genus", "e.*").where(F.col("bin").isNotNull())
    once, lasts = F.col("lasting") == 0, F.col("lasting")
    sums = parts.groupBy("genus", "bin").agg(
        F.sum(F.when(once, F.col("share")).otherwise(0.0)).alias("share"), F.sum(F.when(once, F.col("missed")).otherwise(0.0)).alias("missed"),
        F.sum(F.when(once, F.col("certain")).otherwise(0)).alias("certain"), F.count(F.when(once, 1)).alias("here"),
        F.sum(F.col("share") * lasts).alias("d_share"), F.sum(F.col("missed") * lasts).alias("d_missed"), F.sum(lasts).alias("d_lasting"))
    w = Window.partitionBy("genus").orderBy("bin")
    running = sums.select("genus", "bin", "share", "missed", "certain", "here", *[F.sum(f"d_{c}").over(w).alias(f"r_{c}") for c in ("share", "missed", "lasting")],
                          F.lead("bin").over(w).alias("next"))
    still = F.col("r_lasting") > 0
    filled = running.select("*", F.explode(F.sequence("bin", F.when(still, F.col("next") - width).otherwise(F.col("bin")),
                                                      F.lit(width).cast("long"))).alias("bin_start")).where(still | (F.col("here") > 0))
    own = F.col("bin") == F.col("bin_start")

    def total(name: str) -> Column:
        return F.when(own, F.col(name)).otherwise(0.0) + F.when(still, F.col(f"r_{name}")).otherwise(0.0)

    found = F.when(F.col("genus").isNotNull(), F.when(own & (F.col("certain") > 0), 1.0).otherwise(-F.expm1(total("missed"))))
    return filled.groupBy("bin_start").agg(F.sum(total("share")).alias("expected_occurrences"),
                                           F.coalesce(F.sum(found), F.lit(0.0)).alias("expected_genera"))
