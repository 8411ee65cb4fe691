"""Language identification with a small convolutional network over bytes.

The network reads windows of a fixed number of bytes: each byte becomes a short vector, filters of
several widths slide over them, each filter's largest response in the window is kept, and a
softmax turns these into one probability per language. It is trained with numpy on a bounded
sample of labelled texts; scoring runs over every window of every text inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text_arrays import text_slices

WINDOW = 512
WIDTHS = (2, 3, 4)
FILTERS = 16
BYTE_DIM = 8
UNDETERMINED = "und"


@dataclass
class ByteNet:
    """Weights of the network and the languages it tells apart."""

    languages: list[str]
    bytes_in: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    out: np.ndarray
    out_offsets: np.ndarray

    @classmethod
    def start(cls, languages: list[str], rng: np.random.Generator) -> ByteNet:
        def made(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        features = FILTERS * len(WIDTHS)
        return cls(languages, rng.standard_normal((256, BYTE_DIM)).astype(np.float32) * np.float32(0.5),
                   [made(w * BYTE_DIM, FILTERS) for w in WIDTHS], np.zeros(features, np.float32),
                   made(features, len(languages)), np.zeros(len(languages), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.bytes_in, *self.filters, self.offsets, self.out, self.out_offsets]

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response per window, and where in the window it was."""
        vectors = self.bytes_in[windows].reshape(len(windows), -1)
        best, where = [], []
        for width, weights in zip(WIDTHS, self.filters):
            places = windows.shape[1] - width + 1
            patches = np.lib.stride_tricks.sliding_window_view(vectors, width * BYTE_DIM, axis=1)[:, ::BYTE_DIM]
            scores = (patches.reshape(-1, width * BYTE_DIM) @ weights).reshape(len(windows), places, FILTERS)
            top = scores.max(axis=1)
            best.append(top)
            where.append((scores, top))
        return np.concatenate(best, axis=1), where

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of each language for each window (rows of `WINDOW` bytes)."""
        best, _ = self.responses(windows)
        scores = np.maximum(best + self.offsets, 0) @ self.out + self.out_offsets
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy; only the place of a filter's maximum receives one."""
        n = len(windows)
        best, parts = self.responses(windows)
        hidden = np.maximum(best + self.offsets, 0)
        scores = hidden @ self.out + self.out_offsets
        wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[np.arange(n), labels] -= 1
        wrong /= n
        back = (wrong @ self.out.T) * (hidden > 0)
        to_bytes, to_filters = np.zeros_like(self.bytes_in), []
        for k, (width, (responses, _)) in enumerate(zip(WIDTHS, parts)):
            at = responses.argmax(axis=1)
            codes = windows[np.arange(n)[:, None, None], at[:, :, None] + np.arange(width)]
            pull = back[:, k * FILTERS:(k + 1) * FILTERS]
            patches = self.bytes_in[codes].reshape(n, FILTERS, -1)
            to_filters.append(np.einsum("nf,nfd->df", pull, patches))
            spread = (pull[:, :, None] * self.filters[k].T[None]).reshape(-1, BYTE_DIM)
            np.add.at(to_bytes, codes.reshape(-1), spread)
        return [to_bytes, *to_filters, back.sum(axis=0), hidden.T @ wrong, wrong.sum(axis=0)]


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts of a slice as windows of `WINDOW` bytes, the last of each padded with zeros.

    Returns (windows, row of each, bytes in each). An empty text has one window of zeros.
    """
    sizes = np.diff(bounds)
    counts = np.maximum(1, -(-sizes // WINDOW))
    rows = np.repeat(np.arange(len(sizes)), counts)
    offsets = (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    held = np.minimum(WINDOW, sizes[rows] - offsets)
    at = (bounds[:-1][rows] + offsets)[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.uint8(0))
    inside = np.arange(WINDOW) < held[:, None]
    return np.where(inside, padded[np.where(inside, at, 0)], 0).astype(np.uint8), rows, held


def train_language_net(texts: list[str], languages: list[str], steps: int = 400, batch: int = 64,
                       rate: float = 0.01, seed: int = 7) -> ByteNet:
    """Fit the network to labelled texts with Adam; the same input gives the same network."""
    known = sorted(set(languages))
    rng = np.random.default_rng(seed)
    net = ByteNet.start(known, rng)
    raw = [t.encode() for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    windows, rows, held = cut_windows(np.frombuffer(b"".join(raw), np.uint8), bounds)
    labels = np.searchsorted(known, languages)[rows]
    # Every language is drawn equally often, however rare it is in the sample.
    draw = (held > 0) / np.bincount(labels, minlength=len(known))[labels]
    if not draw.any():
        return net
    draw = draw / draw.sum()
    means = [np.zeros_like(w) for w in net.weights()]
    squares = [np.zeros_like(w) for w in net.weights()]
    for step in range(1, steps + 1):
        picked = rng.choice(len(windows), batch, p=draw)
        pace = rate * (1 - step / (steps + 1))
        for w, g, m, s in zip(net.weights(), net.gradients(windows[picked], labels[picked]), means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return net


def labelled_sample(documents: DataFrame, usable: Column, per_language: int, stretch: int, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """At most `per_language` labelled texts of each language: (text, lang).

    Rows are picked by a hash of their id. Of each text, one stretch of `stretch` characters at a
    hashed place is taken, so training sees all parts of long texts. A language with many texts is
    thinned out by hash before its texts are put in order, and rows that share an id and language
    count as one. The join is a broadcast of at most `per_language` ids per language.
    """
    labelled = (documents.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
                .select(F.col(id_col).alias("picked_id"), F.col(label_col).alias("lang")).distinct())
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    likely = F.pmod(F.xxhash64("picked_id"), F.lit(1 << 40)) < F.lit((1 << 40) * 2.0 * per_language) / F.col("size")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("picked_id", F.lit("order")), "picked_id")
    picked = (labelled.join(sizes, "lang").where(likely).select("picked_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
              .select("picked_id", "lang"))
    texts = documents.where(usable).select(F.col(id_col).alias("picked_id"), F.col(label_col).alias("lang"), F.col(text_col).alias("text"))
    room = F.greatest(F.char_length("text") - stretch, F.lit(0)) + 1
    part = F.substr("text", (F.pmod(F.xxhash64("picked_id", F.lit("stretch")), room) + 1).cast("int"), F.lit(stretch))
    return (texts.join(F.broadcast(picked), ["picked_id", "lang"]).groupBy("picked_id", "lang").agg(F.min(part).alias("text"))
            .select("text", "lang"))


def predict(net: ByteNet | None, texts: pa.Array, readable: pa.Array) -> pa.Array:
    """A struct (lang, score) for each text of an Arrow column; unreadable texts are undetermined.

    Without a network, readable texts have no language: null.
    """
    scores = np.zeros(len(texts))
    chosen = np.flatnonzero(np.asarray(readable.to_numpy(zero_copy_only=False), bool))
    names: list[str | None] = [UNDETERMINED] * len(texts)
    for row in chosen:
        names[row] = None
    if net is not None and len(chosen):
        for first, last, data, bounds in text_slices(texts.take(pa.array(chosen)), 1_000_000):
            total = np.zeros((last - first, len(net.languages)))
            windows, rows, held = cut_windows(data, bounds)
            for k in range(0, len(windows), 64):
                part = slice(k, k + 64)
                np.add.at(total, rows[part], net.log_probabilities(windows[part]) * held[part, None])
            total /= np.maximum(np.diff(bounds), 1)[:, None]
            total = np.exp(total - total.max(axis=1, keepdims=True))
            total /= total.sum(axis=1, keepdims=True)
            for row, best, value in zip(chosen[first:last], total.argmax(axis=1), total.max(axis=1)):
                names[row], scores[row] = net.languages[best], value
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))], ["lang", "score"])


def language_column(documents: DataFrame, usable: Column | None = None, per_language: int = 1500, stretch: int = WINDOW,
                    id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> Column:
    """Train on a sample of `documents` and return the prediction for `text_col`: a struct (lang, score)."""
    usable = F.lit(True) if usable is None else usable
    sample = labelled_sample(documents, usable, per_language, stretch, id_col, text_col, label_col).toPandas()
    sample = sample.sort_values(["lang", "text"], ignore_index=True)
    net = train_language_net(list(sample["text"]), list(sample["lang"])) if len(sample) else None

    @F.arrow_udf("struct<lang: string, score: double>")
    def prediction(texts: pa.Array, readable: pa.Array) -> pa.Array:
        return predict(net, texts, readable)

    return prediction(F.coalesce(F.col(text_col), F.lit("")),
                      F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))


def identify_languages(documents: DataFrame, usable: Column | None = None, per_language: int = 1500, stretch: int = WINDOW,
                       id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """Predict the language of every text: doc_id, lang_pred, score (0 to 1).

    The network learns from at most `per_language` rows of each language among those where
    `usable` holds (default: all labelled rows), and of each from `stretch` characters. It predicts
    from the text alone. Log-probabilities are averaged over all windows of a text, weighted by
    their bytes. Null texts and texts without a letter are `und` with score 0. When nothing is
    labelled, all others have a null language and score 0. Each input row gives one row, repeated
    rows too. Other columns are ignored.
    """
    found = language_column(documents, usable, per_language, stretch, id_col, text_col, label_col)
    return (documents.select(F.col(id_col).alias("doc_id"), found.alias("found"))
            .select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
