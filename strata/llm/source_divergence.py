"""How the sources of a corpus differ in their words, language by language.

Each source's use of every term is compared with that of the other sources of its language and
with the language as a whole. Most terms are missing from most sources, so the distance between
two sources is found from what they would have if they shared no term, plus corrections for the
terms that they do use. The corrections for terms that both use come from a frequent-pattern tree:
each term is a path of the sources that use it, with its count there, and terms with equal starts
share nodes. A node and an ancestor of it are corrected once for all the terms below the node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import fresh_path

SCALE = 1_000_000_000
PRIOR = 5
#: Every ASCII character that isn't a letter parts terms; only A to Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_SLICE = 1 << 20
#: Terms that a task counts before it passes the counts on.
_HELD = 1_000_000


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, about a megabyte of it at a time."""
    begun = b""
    for first in range(0, len(text), _SLICE):
        part = begun + text[first:first + _SLICE].translate(_FOLD)
        end = part.rfind(b" ") + 1 if first + _SLICE < len(text) else len(part)
        begun = part[end:]
        yield part[:end].split()


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences and documents of each term of each (lang, source): lang, source, term, n, docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(batch[name] for name in ("lang", "source", "text"))):
                times, docs = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                own: set[bytes] = set()
                for terms in terms_of(text.as_buffer().to_pybytes()):
                    times.update(terms)
                    own.update(terms)
                docs.update(own)
                if len(times) > _HELD:
                    yield from flushed(counts)
            if sum(len(times) for times, _ in counts.values()) > _HELD:
                yield from flushed(counts)
        yield from flushed(counts)

    return (documents.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def flushed(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """The counts so far as record batches; the dictionary is emptied."""
    for (lang, source), (times, docs) in counts.items():
        terms = list(times)
        yield from pa.table({
            "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
            "term": pa.array(terms, pa.binary()).cast(pa.string()), "n": pa.array([times[t] for t in terms], pa.int64()),
            "docs": pa.array([docs[t] for t in terms], pa.int64())}).to_batches(50_000)
    counts.clear()


def share(n: Column, total: Column, terms: Column) -> Column:
    """A smoothed share of a language's terms in billionths, rounded down and plus one; exact at any size."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (n + PRIOR).cast("decimal(20,0)")
    return F.call_function("div", above, (total + PRIOR * terms).cast("decimal(25,0)")) + 1


def shared_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the tree of each batch of paths; sum its corrections per language and pair of sources.

    Paths come in order, so a node is a run of rows with equal starts, and its multiplicity the sum
    of theirs. Where two sources use a term with shares p and q, and would have p0 and q0 without it,
    their distance is |p - q| and not |p - q0| + |p0 - q| - |p0 - q0|, which the rest of the sum assumes.
    """
    for batch in batches:
        lengths = batch["path"].value_lengths().to_numpy()
        items = batch["path"].flatten()
        number, count, own, none = (items.field(name).to_numpy() for name in ("number", "n", "p", "p0"))
        langs = batch["lang"].dictionary_encode()
        times, lang = batch["terms"].to_numpy(), langs.indices.to_numpy()
        starts = np.cumsum(lengths) - lengths
        first, found = 0, []
        while first < len(lengths):  # so many rows that their table of nodes stays small
            deepest = np.maximum.accumulate(lengths[first:])
            last = first + max(1, int(np.searchsorted(deepest * np.arange(1, len(deepest) + 1), 2_000_000)))
            rows, depth = slice(first, last), int(lengths[first:last].max())
            inside = np.arange(depth) < lengths[rows, None]
            at = np.where(inside, starts[rows, None] + np.arange(depth), 0)
            sources, counts = np.where(inside, number[at], -1), np.where(inside, count[at], -1)
            begins = np.ones(sources.shape, bool)
            begins[1:] = (sources[1:] != sources[:-1]) | (counts[1:] != counts[:-1]) | (lang[rows][1:] != lang[rows][:-1])[:, None]
            begins = np.logical_or.accumulate(begins, axis=1)
            for d in range(1, depth):
                node = np.flatnonzero(begins[:, d])
                terms = np.add.reduceat(times[rows], node)
                node, terms = node[inside[node, d]], terms[inside[node, d]]
                above = at[node, :d]
                p, p0, q, q0 = own[above], none[above], own[at[node, d], None], none[at[node, d], None]
                value = (abs(p - q) - abs(p - q0) - abs(p0 - q) + abs(p0 - q0)) * terms[:, None]
                pair = np.stack([np.broadcast_to(x, value.shape).ravel() for x in (
                    lang[rows][node][:, None], number[above], number[at[node, d]][:, None])])
                pair, where = np.unique(pair, axis=1, return_inverse=True)
                total = np.zeros(pair.shape[1], np.int64)
                np.add.at(total, where.ravel(), value.ravel())
                found.append((pair, total))
            first = last
        if found:
            pair, total = (np.concatenate(x, axis=-1) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(pair[0])), pa.array(pair[1]), pa.array(pair[2]), pa.array(total)],
                ["lang", "a", "b", "value"])


def compare_sources(documents: DataFrame, min_documents: int = 30, top: int = 50, text_col: str = "text",
                    lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms each source uses more than its language.

    Terms are runs of letters and of any characters beyond ASCII, with A to Z lower-cased. A language
    keeps those in at least `min_documents` of its rows. A kept term's share of a source or language is
    floor(10^9 * (count + 5) / (total + 5 * kept terms)) + 1. Columns: lang, source, part, item, value,
    rank. Part `pair` has a row for each other source of the language: the sum of the differences in
    share over all kept terms. Part `term` has the `top` terms that the source uses more than its
    language, with the difference. Ranks go by value, largest first, then by item.

    Null texts, languages and sources count as empty; empty names are groups like any others, and a
    source without kept terms has all its pairs. Every row is a document, repeated ones too.
    """
    spark = documents.sparkSession
    rows = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted, used = fresh_path(spark, "source-terms"), fresh_path(spark, "source-shares")
    (count_terms(rows).groupBy("lang", "term")
     .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("uses"))
     .where(F.col("docs") >= min_documents).drop("docs").write.parquet(counted))
    kept = spark.read.parquet(counted)
    uses = kept.select("lang", "term", "lang_n", F.inline("uses"))

    # One row per source, numbered by the order of the tree: sources that use most come first.
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("lang").orderBy(F.desc("total"), "source")
    sources = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
               .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "kept", "lang_total")])
               .withColumn("number", F.row_number().over(order))
               .withColumn("p0", F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(0)))
    named = fresh_path(spark, "sources")
    sources.write.parquet(named)
    sources = spark.read.parquet(named)
    (uses.join(sources, ["lang", "source"])
     .select("lang", "source", "term", "n", "number", "p0", share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
             share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("q"))
     .write.parquet(used))
    shares = spark.read.parquet(used)

    paths = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "n", "p", "p0"))).alias("path"))
             .groupBy("lang", "path").agg(F.count("*").alias("terms")))
    start = [F.get("path", k) for k in (F.lit(0), F.lit(1))]
    both = paths.repartition("lang", *start).sortWithinPartitions("lang", "path").mapInArrow(shared_corrections, "lang string, a int, b int, value long")

    # What a source's own terms add to its distance from a source that would lack them all.
    other = sources.select("lang", F.col("number").alias("other"), F.col("p0").alias("q0"))
    alone = (shares.groupBy("lang", "number", "p0", "p").agg(F.count("*").alias("terms"))
             .join(other, "lang").where(F.col("number") != F.col("other"))
             .select("lang", F.least("number", "other").alias("a"), F.greatest("number", "other").alias("b"),
                     ((F.abs(F.col("p") - F.col("q0")) - F.abs(F.col("p0") - F.col("q0"))) * F.col("terms")).alias("value")))
    changes = both.unionByName(alone).groupBy("lang", "a", "b").agg(F.sum("value").alias("change"))
    # The report has a row for each source and each other one of its language.
    pairs = (sources.join(sources.select("lang", F.col("source").alias("item"), F.col("number").alias("other"), F.col("p0").alias("q0")), "lang")
             .where(F.col("number") != F.col("other"))
             .withColumns({"a": F.least("number", "other"), "b": F.greatest("number", "other")})
             .join(changes, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.abs(F.col("p0") - F.col("q0")) * F.col("kept") + F.coalesce("change", F.lit(0))).alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.where(F.col("p") > F.col("q"))
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(terms)
