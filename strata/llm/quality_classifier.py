"""Text quality from compressed sizes.

Two zstandard dictionaries are trained, one on good and one on bad labelled texts. A text that
resembles the good ones compresses better with theirs. The difference between its two compressed
sizes, as a share of its length, is turned into the probability of a good text by a logistic curve
fitted to labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 112_640
#: Texts are compressed in pieces of this size, so that the dictionary counts as much at their end as at their start.
PIECE = 512
LEVEL = 3
#: Texts of about this many bytes or fewer are judged by a curve of their own: they give hardly any evidence.
SHORT = 64
RIDGE = 0.01


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def pieces(text: bytes) -> Iterator[bytes]:
    return (text[k:k + PIECE] for k in range(0, len(text), PIECE))


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for texts like the samples; too few to train on serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass
class SizeClassifier:
    """Dictionaries of bad and good texts, and the curve from size differences to scores."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = [zstandard.ZstdCompressionDict(d) for d in self.dictionaries]
        for dictionary in made:
            if len(dictionary):
                dictionary.precompute_compress(level=LEVEL)
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=d if len(d) else None, write_content_size=False,
                                         write_dict_id=False) for d in made]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def evidence(self, text: bytes) -> tuple[float, float, float]:
        """Bytes that the good dictionary saves over the bad one per byte of text, how short the text is, and 1."""
        bad, good = (sum(len(c.compress(piece)) for piece in pieces(text)) for c in self.compressors)
        return (bad - good) / max(1, len(text)), SHORT / (SHORT + len(text)), 1.0

    def score(self, text: bytes) -> float:
        return float(logistic(np.dot(self.weights, self.evidence(text))))

    def calibrate(self, evidence: np.ndarray, good: np.ndarray) -> None:
        """Fit the curve by Newton's method. Targets keep off 0 and 1, so that few texts give no certainty."""
        target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
        scale = np.where(evidence.std(axis=0) > 0, evidence.std(axis=0), 1)
        inputs, weights = evidence / scale, np.zeros(3)
        for _ in range(50):
            p = logistic(inputs @ weights)
            bend = inputs.T @ (inputs * (p * (1 - p))[:, None]) + np.eye(3) * RIDGE
            weights += np.clip(np.linalg.solve(bend, inputs.T @ (target - p) - RIDGE * weights), -2, 2)
        self.weights = tuple(float(w) for w in weights / scale)


def dictionaries_of(texts: list[tuple[bytes, int]]) -> SizeClassifier:
    """Dictionaries of the bad and of the good texts, without a curve."""
    bad, good = ([p for text, own in texts if own == label for p in pieces(text)] for label in (0, 1))
    return SizeClassifier((train_dictionary(bad), train_dictionary(good)))


def train_classifier(texts: list[bytes], labels: list[int]) -> SizeClassifier:
    """Learn from labelled texts (1 good, 0 bad).

    The curve is fitted to differences that each half of the texts has under dictionaries of the
    other half; the dictionaries of the result are then made from both.
    """
    labelled = sorted(zip(texts, labels), key=lambda x: x[1])
    halves, evidence, known = (labelled[::2], labelled[1::2]), [], []
    for own, other in (halves, halves[::-1]):
        trial = dictionaries_of(other)
        evidence += [trial.evidence(text) for text, _ in own]
        known += [label for _, label in own]
    classifier = dictionaries_of(labelled)
    if known:
        classifier.calibrate(np.array(evidence), np.array(known, bool))
    return classifier


def labelled_sample(documents: DataFrame, labels: DataFrame, usable: Column, rows: int, stretch: int,
                    id_col: str, text_col: str, label_col: str) -> DataFrame:
    """(text, label) of at most `rows` labelled texts of each label, picked by a hash of their id.

    Of a text longer than `stretch` characters, one stretch of that length at a hashed place is taken.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("picked"), F.col(label_col).cast("int").alias("label"))
    marks = marks.where(F.col("picked").isNotNull())
    chosen = None
    for label in (0, 1):
        part = marks.where(F.col("label") == label).distinct().join(
            documents.where(usable & F.col(text_col).isNotNull()).select(F.col(id_col).alias("picked")).distinct(), "picked", "left_semi")
        part = part.orderBy(F.xxhash64("picked"), "picked").limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    room = F.greatest(F.char_length(text_col) - stretch, F.lit(0)) + 1
    place = F.pmod(F.xxhash64(id_col, F.lit("stretch")), room) + 1
    texts = documents.select(F.col(id_col).alias("picked"), F.substr(F.col(text_col), place.cast("int"), F.lit(stretch)).alias("text"))
    # At most `rows` ids of each label: small enough to send everywhere.
    return texts.join(F.broadcast(chosen), "picked").groupBy("picked", "label").agg(F.min("text").alias("text"))


def score_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = 2000, stretch: int = 8192,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every text for quality: doc_id and score, from 0 to 1; higher means more like the texts labelled 1.

    `labels` holds ids and labels; those of documents where `usable` holds (default: all) are learned
    from, at most `rows` of each label and at most `stretch` characters of each. Whole texts are scored,
    by nothing but their bytes. Null and empty texts get the score of a text without evidence. If only
    one label occurs, or none, scores stay near the share of that label, or at 0.5. Labels other than 0
    and 1 are ignored; an id with both counts for both. Each row gives one row, repeated rows too.
    """
    usable = F.lit(True) if usable is None else usable
    sample = labelled_sample(documents, labels, usable, rows, stretch, id_col, text_col, label_col).toPandas()
    sample = sample.sort_values(["text", "label"], ignore_index=True)
    classifier = train_classifier([t.encode() for t in sample["text"]], list(sample["label"]))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([classifier.score(t.as_buffer().to_pybytes()) for t in texts], pa.float64())

    return documents.select(F.col(id_col).alias("doc_id"), score(F.coalesce(F.col(text_col), F.lit(""))).alias("score"))
