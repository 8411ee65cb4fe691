"""Small documents for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sol", "ver", "da", "é", "ß"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """A documents table with columns that clash with names the operators use."""
    rows = [(i, text, "xx", "made up", i, "extra") for i, text in texts]
    return spark.createDataFrame(
        rows, "doc_id long, text string, spans string, sequence_id string, place long, score string")


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, very long, repeated and overlapping texts, with a null id and a repeated row."""
    rng = random.Random(3)
    passage, other = words(rng, 70), words(rng, 60)
    long = words(rng, 3000)
    return [
        (1, " ".join(passage)), (2, None), (3, ""), (4, " \t\n "), (5, "Kurz"),
        (6, " ".join(words(rng, 20) + passage + words(rng, 20))), (7, "\n".join(passage)), (8, " ".join(passage[:55] + other)),
        (9, "la " * 200), (10, "la " * 130 + "ende"), (11, " ".join(long)), (12, " ".join(long[500:900] + passage[5:])),
        (13, " ".join(other + other)), (None, " ".join(passage[3:] + ["null"])), (14, "doppelt " * 3), (14, "doppelt " * 3),
        (15, " ".join(long[:1500] + ["anders"] + long[1500:])), (-16, " ".join(words(rng, 12) + other[2:])),
    ]
