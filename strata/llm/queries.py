"""Each operator applied to the tables of a folder: one function (spark, folder) per result.

The functions read whole tables, pass them through one operator and shape its output into compact
rows (ids, counts, checksums) that can be compared and stored.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.centroid_clusters import cluster_vectors, integer_vectors
from strata.llm.chat_format import format_chats
from strata.llm.decontamination import find_benchmark_items
from strata.llm.exact_dedup import group_equal_texts
from strata.llm.language_id import identify_languages
from strata.llm.lm_scoring import score_texts
from strata.llm.packing import pack_documents
from strata.llm.quality_classifier import score_quality
from strata.llm.simhash_dedup import near_duplicates
from strata.llm.source_divergence import compare_sources
from strata.llm.substring_dedup import remove_repeated_words
from strata.llm.suffix_dedup import remove_repeated_bytes
from strata.llm.token_store import read_token_store, write_token_store
from strata.session import fresh_path
from strata.sources.tables import table_path

#: Groups of equal texts, white space aside, in DuckDB's dialect.
EQUAL_TEXTS_SQL = r"""
WITH bare AS (
  SELECT doc_id, length(coalesce(text, '')) AS size,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY bare ORDER BY size DESC, doc_id) AS kept,
       sha256(bare) AS text_sha256
FROM bare
"""


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path() -> str:
    """The tokenizer used for all token ids, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(parts: int, part: int) -> Column:
    """Documents set aside for testing: those whose id's checksum falls in one part of several."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no other one begins with, as one training text."""
    return format_chats(read(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with up to 5 edits per 100 characters."""
    return find_benchmark_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: SimHash over 3-word shingles, linked at 3 differing bits or fewer."""
    return near_duplicates(read(spark, folder, "documents"), shingle=3, radius=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = read(spark, folder, "documents")
    return identify_languages(documents, usable=~held_out(5, 0)).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences of at most 4096 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_path(), longest=4096, end_id=2).drop("ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of 50 words that earlier documents hold are removed."""
    return remove_repeated_words(read(spark, folder, "documents"), window=50).drop("kept_text")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in each document once strings of 100 bytes that stand earlier are removed."""
    return remove_repeated_bytes(read(spark, folder, "documents"), window=100).drop("kept")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model learned from six sevenths of them."""
    documents = read(spark, folder, "documents")
    return score_texts(documents, usable=~held_out(7, 2)).withColumn("held_out", held_out(7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to the bit-packed store and read back."""
    path = fresh_path(spark, "tokens")
    write_token_store(read(spark, folder, "documents"), path, tokenizer_path(), end_id=1)
    return read_token_store(spark, path).drop("ids")


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are equal apart from white space, and which of them stays."""
    return group_equal_texts(read(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words each one favours."""
    return compare_sources(read(spark, folder, "documents"), min_documents=30, top=50)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    found = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), usable=~held_out(3, 1))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 8 clusters, with the checksum of each cluster's centroid."""
    vectors = integer_vectors(read(spark, folder, "embeddings"), width=64, scale=1024)
    first = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(vectors, first, clusters=8, rounds=10).withColumn(
        "centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
