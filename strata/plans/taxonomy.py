"""Occurrences under the taxonomy in force, and taxa for occurrences that lack one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.enrich import range_midpoint

RANKS = {"genus": 5, "family": 9, "order": 13, "class": 17, "phylum": 20}
SPECIES, GENUS = 3, 5
#: Words of an identified name that are remarks, not part of the name.
OPEN_NOMENCLATURE = ("?", "cf.", "aff.", "n.", "sp.")


def higher_taxa(taxa: DataFrame, lineage: DataFrame) -> DataFrame:
    """The first taxon of each rank on every taxon's path to its root: taxon_id, genus_taxon_id, family_taxon_id, ..."""
    ranked = taxa.where(F.col("rnk").isin(list(RANKS.values()))).select(F.col("oid").alias("id"), "rnk").distinct()
    steps = lineage.select("taxon_id", F.posexplode("path").alias("step", "id")).join(ranked, "id")
    return steps.groupBy("taxon_id").agg(*[
        F.min(F.when(F.col("rnk") == code, F.struct("step", "id")))["id"].alias(f"{name}_taxon_id") for name, code in RANKS.items()])


def reclassify_occurrences(occurrences: DataFrame, taxa: DataFrame, lineage: DataFrame, seniors: DataFrame) -> DataFrame:
    """Each occurrence's senior taxon and the taxa above it.

    `seniors` has the senior of every taxon with an opinion in force, NULL where synonyms form a loop.
    What holds for a taxon is worked out once per taxon, so occurrences are joined only once.
    """
    known = lineage.select("taxon_id").unionByName(seniors.select("taxon_id")).distinct()
    senior = seniors.select("taxon_id", "senior_taxon_id", F.lit(True).alias("_ruled"))
    above = higher_taxa(taxa, lineage).withColumnRenamed("taxon_id", "senior_taxon_id")
    placed = (known.join(senior, "taxon_id", "left")
              .select(F.col("taxon_id").alias("_id"), F.when(F.col("_ruled"), F.col("senior_taxon_id")).otherwise(F.col("taxon_id")).alias("senior_taxon_id"))
              .join(above, "senior_taxon_id", "left").withColumn("_known", F.lit(True)))
    rows = occurrences.select(F.col("oid").alias("occurrence_id"), F.col("tid").alias("taxon_id")).distinct()
    return rows.join(placed, rows["taxon_id"] == placed["_id"], "left").select(
        "occurrence_id", "taxon_id", F.when(F.col("_known"), F.col("senior_taxon_id")).otherwise(F.col("taxon_id")).alias("senior_taxon_id"),
        *[f"{name}_taxon_id" for name in RANKS])


def name_words(name: Column) -> Column:
    return F.filter(F.split(F.lower(name), "[ \\t\\r\\n]+"), lambda w: w != "")


def resolve_unlinked_occurrences(occurrences: DataFrame, taxa: DataFrame) -> DataFrame:
    """Taxa for occurrences without a taxon id, by their identified name: its species, else its genus.

    Several taxa may bear a name; then there is a count of candidates, and no taxon id.
    """
    index = (taxa.where(F.col("nam").isNotNull()).select("oid", "rnk", name_words(F.col("nam")).alias("words"))
             .where(((F.col("rnk") == SPECIES) & (F.size("words") == 2)) | ((F.col("rnk") == GENUS) & (F.size("words") == 1)))
             .groupBy(F.array_join("words", " ").alias("name"), "rnk")
             .agg(F.count_distinct("oid").alias("n"), F.min("oid").alias("id")))
    rows = occurrences.where(F.col("tid").isNull() & F.col("idn").isNotNull()).select("oid", "idn").distinct()
    words = F.filter(name_words(F.col("idn")), lambda w: ~w.isin(*OPEN_NOMENCLATURE))
    # Each identified name is looked up once, however many occurrences bear it.
    names = rows.select("idn").distinct().withColumn("words", words).select(
        "idn", F.get("words", F.lit(0)).alias("genus"), F.when(F.size("words") > 1, F.array_join(F.slice("words", 1, 2), " ")).alias("species"))
    for level, code in (("species", SPECIES), ("genus", GENUS)):
        part = index.where(F.col("rnk") == code).select(F.col("name").alias(level), F.col("n").alias(f"{level}_n"), F.col("id").alias(f"{level}_id"))
        names = names.join(part, level, "left")
    level = F.when(F.col("species_n").isNotNull(), "species").when(F.col("genus_n").isNotNull(), "genus").otherwise("none")
    found = names.select(F.col("idn").alias("_idn"), level.alias("match_level"), F.coalesce("species_n", "genus_n", F.lit(0)).alias("candidates"),
                         F.when(F.col("species_n").isNotNull(), F.col("species_id")).otherwise(F.col("genus_id")).alias("_id"))
    return rows.join(found, rows["idn"] == found["_idn"]).select(
        F.col("oid").alias("occurrence_id"), F.col("idn").alias("identified_name"), "match_level", "candidates",
        F.when(F.col("candidates") == 1, F.col("_id")).alias("taxon_id"))


def clade_totals(lineage: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Taxa, occurrences, sites and ages of every taxon together with all that is classified under it.

    Occurrences are summed up per taxon and site before they are counted for the taxa above.
    """
    members = lineage.select(F.col("taxon_id").alias("member"), F.explode("path").alias("taxon_id")).distinct()
    age = range_midpoint(F.col("eag"), F.col("lag"))
    own = (occurrences.where(F.col("tid").isNotNull()).select("oid", F.col("tid").alias("member"), "cid", age.alias("age")).distinct()
           .groupBy("member", "cid").agg(F.count("*").alias("n"), F.max("age").alias("oldest"), F.min("age").alias("youngest")))
    sites = members.join(own, "member").groupBy("taxon_id", "cid").agg(
        F.sum("n").alias("n"), F.max("oldest").alias("oldest"), F.min("youngest").alias("youngest"))
    found = sites.groupBy("taxon_id").agg(F.sum("n").alias("n_occurrences"), F.count("cid").alias("n_collections"),
                                          F.max("oldest").alias("first_appearance_ma"), F.min("youngest").alias("last_appearance_ma"))
    return members.groupBy("taxon_id").agg(F.count("*").alias("n_taxa")).join(found, "taxon_id", "left").select(
        "taxon_id", "n_taxa", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_occurrences", "n_collections")],
        "first_appearance_ma", "last_appearance_ma")


def find_misspelt_names(taxa: DataFrame) -> DataFrame:
    """Pairs of names of a rank that one slip turns into each other: a character added, dropped, replaced or
    swapped with its neighbour.

    Such names become equal when the right character is taken out of one or both, so only names that share
    such a shortened form are compared. There are many more forms than names, which Spark's size estimate
    doesn't see, so the join is told to shuffle them rather than to send them all to every task.
    """
    tidy = F.regexp_replace(F.regexp_replace(F.lower("nam"), "[ \\t\\r\\n]+", " "), "^ | $", "")
    names = (taxa.where(F.col("nam").isNotNull() & F.col("rnk").isNotNull()).select("rnk", tidy.alias("name"), "oid").where("name <> ''")
             .groupBy("rnk", "name").agg(F.count_distinct("oid").alias("taxa")))
    size = F.char_length("name")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda k: F.struct(
        F.concat(F.substring(F.col("name"), F.lit(1), k - 1), F.substring(F.col("name"), k + 1, size)).alias("form"), k.alias("at"),
        F.substring(F.col("name"), k, F.lit(1)).alias("char")))
    whole = F.array(F.struct(F.col("name").alias("form"), F.lit(0).alias("at"), F.lit("").alias("char")))
    forms = names.select("rnk", "name", "taxa", F.inline(F.concat(whole, shorter)))
    a, b = (forms.select("rnk", "form", *[F.col(c).alias(f"{c}_{side}") for c in ("name", "taxa", "at", "char")]) for side in "ab")
    dropped = (F.col("at_a") == 0) | (F.col("at_b") == 0)
    swapped = (F.abs(F.col("at_a") - F.col("at_b")) == 1) & (F.col("char_a") == F.col("char_b"))
    one_slip = dropped | (F.col("at_a") == F.col("at_b")) | swapped
    return (a.hint("merge").join(b, ["rnk", "form"]).where((F.col("name_a") < F.col("name_b")) & one_slip)
            .select(F.col("rnk").alias("rank_code"), "name_a", "name_b", "taxa_a", "taxa_b").distinct())
