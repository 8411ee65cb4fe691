"""The corpus pipeline on a small folder of tables, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus import documents, odd_texts, words
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark, tmp_dir):
    rng = random.Random(8)
    item, clean = " ".join(words(rng, 40)), [(100 + k, " ".join(words(rng, 60))) for k in range(20)]
    texts = [*clean, (1, clean[0][1].replace(" ", "  ")), (200, f"{clean[1][1]} {item}"), (201, "123 456"), (202, None),
             clean[2], (203, " ".join([*words(rng, 3000), "eins"]))]
    texts.append((204, texts[-1][1].replace("eins", "zwei")))
    docs = documents(spark, texts).withColumn("lang", F.lit("de"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, tmp_dir)
        assert left.columns == docs.columns
    ids = sorted(r["doc_id"] for r in left.collect())
    assert ids == [1, *range(101, 120), 203]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, tmp_dir).collect()} == set(ids)


def test_stages_accept_odd_and_no_rows(spark, tmp_dir):
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    for texts in (odd_texts(), []):
        documents(spark, texts).withColumn("lang", F.lit(None).cast("string")).write.mode("overwrite").parquet(
            f"{tmp_dir}/documents.parquet")
        kept = {r["doc_id"] for r in corpus_pipeline.run(spark, tmp_dir).collect()}
        assert bool(kept) == bool(texts)  # texts stay though no language is known
        assert not kept & {2, 3, 4, 7} and {5, 6, 11} <= kept | {k for k in (5, 6, 11) if not texts}
