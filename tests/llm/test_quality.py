"""Quality scores: accuracy on texts that weren't learned from, and odd input."""

from __future__ import annotations

import os

from corpus import documents, odd_texts
from pyspark.sql import functions as F
from strata.llm.quality_classifier import score_quality


def test_held_out_texts_are_told_apart(spark, sf_mid):
    texts, labels = (spark.read.parquet(os.path.join(sf_mid, f"{name}.parquet")) for name in ("documents", "labels"))
    learned = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    found = score_quality(texts, labels, learned).join(texts.where(~learned).select("doc_id"), "doc_id").join(labels, "doc_id").toPandas()
    assert found["score"].between(0, 1).all()
    ranks, good = found["score"].rank(), found["quality"] == 1
    above = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert above > 0.9  # share of pairs of a good and a bad text that are in order
    assert ((found["score"] >= 0.5) == good).mean() > 0.97


def test_odd_texts_and_labels(spark):
    texts = odd_texts()
    schema = "doc_id long, quality int, text string"
    both = spark.createDataFrame([(1, 1, "x"), (6, 0, "x"), (2, 0, "x"), (14, 1, "x"), (14, 0, "x"), (11, 7, "x"), (9, None, "x"), (None, 1, "x")], schema)
    for labels in (both, both.where("quality = 1"), both.limit(0)):
        rows = score_quality(documents(spark, texts), labels).collect()
        assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
        scores = {r["doc_id"]: r["score"] for r in rows}
        assert scores[2] == scores[3]
    assert set(scores.values()) == {0.5}
    assert score_quality(documents(spark, []), both).count() == 0
