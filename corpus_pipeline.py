"""A text corpus made ready for training, in five stages that each keep or drop whole documents.

`STAGES` names the stages in order. Each takes (spark, docs, sf_dir) and returns a DataFrame; `run`
stores every stage's result in the shared folder and hands it to the next. All stages but the last
return the columns of `documents`. Where rows share a doc_id, the near-duplicate and benchmark
stages keep or drop them together. A null doc_id is matched like any other value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_benchmark_items
from strata.llm.exact_dedup import group_equal_texts, without_white_space
from strata.llm.language_id import UNDETERMINED, language_column
from strata.llm.packing import pack_documents
from strata.llm.queries import read, tokenizer_path
from strata.llm.simhash_dedup import near_duplicates
from strata.session import fresh_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined because they hold no letter.

    A low score is no reason to drop a document: it is mostly a matter of few words. Nor is a
    language that stays unknown because no document is labelled.
    """
    found = docs.select(F.struct("*").alias("doc"), language_column(docs).alias("found"))
    return found.where(~F.col("found.lang").eqNullSafe(UNDETERMINED)).select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal apart from white space; repeated rows count as copies."""
    kept = group_equal_texts(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.sha2(without_white_space(F.col("text")), 256).alias("sha"))
    same = (F.col("sha") == kept["text_sha256"]) & F.col("doc.doc_id").eqNullSafe(kept["kept_id"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["sha"]).select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs, shingle=3, radius=3)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("component_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["component_id"]), "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Items under 32 characters are common phrases, so they only count where they are the whole text.
    """
    found = find_benchmark_items(docs, read(spark, sf_dir, "benchmark"))
    telling = (F.col("item_chars") >= 32) | (F.col("item_chars") == F.col("text_chars"))
    leaks = found.where(telling).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaked"]), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, as sequences of power-of-two length."""
    return pack_documents(docs, tokenizer_path(), longest=4096, end_id=2)


STAGES = [
    ("language", known_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder; returns the packed sequences."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
