"""Exact duplicates of texts, found by content hash and confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text_arrays import WHITE_SPACE


def without_white_space(text: Column) -> Column:
    """The text with ASCII white space deleted; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE.decode(), "")


def group_equal_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal apart from white space; one row per document.

    Columns: doc_id, keep_id (the document that stays: most characters in its original text, then
    the smallest id), group_size, kept, text_sha256 (of the text without white space).

    Texts are grouped by their 128-bit hash and by their bytes, so two texts that merely share a
    hash form two groups. Copies are combined before the shuffle, which keeps a text repeated
    millions of times cheap, and the join back to the documents can be split by Spark when one
    group is large. Null and empty texts form one group. A null id sorts before all others. Rows
    that repeat both id and text all carry the same decision. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("original"))
    bare = without_white_space(F.col("original"))
    groups = (rows.select("doc_id", bare.alias("bare"), F.coalesce(F.char_length("original"), F.lit(0)).alias("size"))
              .groupBy(F.md5("bare").alias("content_hash"), "bare")
              .agg(F.min(F.struct(-F.col("size"), F.col("doc_id"))).alias("best"), F.count("*").alias("group_size"))
              .select("content_hash", F.sha2("bare", 256).alias("text_sha256"),
                      F.col("best.doc_id").alias("keep_id"), "group_size"))
    members = rows.select("doc_id", F.md5(bare).alias("content_hash"), F.sha2(bare, 256).alias("text_sha256"))
    return members.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
