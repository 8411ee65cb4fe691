"""How likely texts are under a log-bilinear language model learned from the corpus itself.

The model predicts each token from the two before it. The 2015 most frequent words and the end of a text
have a vector each; all other words share one with words of the same ending, and are told apart by their
counts in the whole training corpus, which Spark collects in a table and joins. The vectors of the two
tokens before are weighted and added up to a prediction, whose product with a token's vector scores that token.
The scores of both positions add up. So training needs only to know how often each pair of classes occurs,
which Spark counts over the whole training corpus, and one matrix product gives the sum over all vectors for
every pair of tokens. Each task gets normalised probabilities at the cost of three look-ups a token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text_arrays import BYTE_VALUES, find_words, text_slices, word_hashes
from strata.session import fresh_path

#: Vectors: one for the end and each frequent word, then those that words of an ending share.
OWN_CLASSES = 2016
CLASSES = 2048
END = 0
#: Token counts sent to every task: at most this many, the most frequent ones. Others are joined.
CARRIED = 1 << 18
DIMENSIONS = 32
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def tokens_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The tokens of an Arrow column's texts, about a megabyte at a time: lower-case words, then one end.

    Yields (first row, token hashes, classes of their endings, bounds of each text's tokens).
    """
    for row, _, data, bounds in text_slices(column, 1_000_000):
        data = _LOWER[data]
        starts, ends, firsts = find_words(data, bounds)
        size = len(starts) + len(bounds) - 1
        tokens, endings = np.full(size, END, np.int64), np.zeros(size, np.int16)
        limits = firsts + np.arange(len(firsts))
        words = np.ones(size, bool)
        words[limits[1:] - 1] = False
        tokens[words] = word_hashes(data, starts, ends).view(np.int64)
        last = BYTE_VALUES[data[ends - 1]] + np.uint64(3) * BYTE_VALUES[data[np.maximum(ends - 2, starts)]]
        endings[words] = OWN_CLASSES + ((last >> np.uint64(32)) % np.uint64(CLASSES - OWN_CLASSES)).astype(np.int16)
        yield row, tokens, endings, limits


def count_tokens(texts: DataFrame) -> DataFrame:
    """Counts over all texts: token, ending (its shared class), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part[1:3] for part in tokens_of(batch["text"])]
            if found:
                tokens, first, n = np.unique(np.concatenate([t for t, _ in found]), return_index=True, return_counts=True)
                endings = np.concatenate([e for _, e in found])[first]
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(endings), pa.array(n)], ["token", "ending", "n"])

    return (texts.mapInArrow(count, "token long, ending short, n long")
            .groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """What every task knows of the counts: the most frequent tokens, and totals."""

    tokens: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    total: int
    distinct: int
    weights: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        # Tokens are taken by size class, so that tasks send no candidates of their own to the driver.
        size = F.floor(F.log2("n") * 16)
        sizes = counts.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
        fitting = sizes["size"][sizes["count"].cumsum() <= CARRIED]
        # The end is always among them, because a token with a class of its own must not be joined.
        top = counts.where((F.col("token") == END) | (size >= (int(fitting.min()) if len(fitting) else 1 << 20)))
        top = top.select("token", "ending", "n").toPandas().sort_values(["n", "token"], ascending=[False, True])
        sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("tokens")).toPandas()
        own = top[top["token"] != END].head(OWN_CLASSES - 1)
        # How often each class occurs: in a shared one, every token counts once more, and unseen ones once.
        weights = np.full(CLASSES, 1e-6)
        weights[OWN_CLASSES:] = 1
        own_n = np.append(top["n"][top["token"] == END].sum(), own["n"])
        weights[:len(own_n)] = own_n + 1
        everything = sums[sums["ending"] >= OWN_CLASSES]
        weights[everything["ending"]] += everything["n"] + everything["tokens"]
        np.subtract.at(weights, own["ending"].to_numpy(), own["n"].to_numpy() + 1)
        top = top.sort_values("token")
        return cls(top["token"].to_numpy(np.int64), top["n"].to_numpy(np.int64), np.append(END, own["token"]).astype(np.int64),
                   int(sums["n"].sum()), int(sums["tokens"].sum()), weights)

    def classes(self, tokens: np.ndarray, endings: np.ndarray) -> np.ndarray:
        order = np.argsort(self.own)
        place = np.minimum(np.searchsorted(self.own[order], tokens), len(order) - 1)
        return np.where(self.own[order][place] == tokens, order[place], endings)


def contexts(classes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The classes of the two tokens before each token, as one number; ends stand before a text."""
    one, two = np.append(END, classes[:-1]), np.append([END, END], classes[:-2])[:len(classes)]
    two[limits[:-1]] = END
    return one.astype(np.int64) * CLASSES + two


def pairs_of(context: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The three pairs in each step (a class and the two before it): near and class, far and class, near and far.

    They are numbered as places of an array with one table for each kind of pair.
    """
    near, far = np.divmod(context, CLASSES)
    return np.concatenate([near * CLASSES + classes, (CLASSES + far) * CLASSES + classes, 2 * CLASSES ** 2 + context])


def count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Counts of the pairs in every step of all texts: pair, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(3 * CLASSES ** 2, np.int64)
        for batch in batches:
            for _, tokens, endings, limits in tokens_of(batch["text"]):
                classes = vocabulary.classes(tokens, endings)
                np.add.at(counts, pairs_of(contexts(classes, limits), classes), 1)
        pairs = np.flatnonzero(counts)
        for start in range(0, len(pairs), 1 << 18):
            part = pairs[start:start + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["pair", "n"])

    return texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Scores of a class after a token (`near`) and after the one before that (`far`): products with `after`."""

    near: np.ndarray
    far: np.ndarray
    after: np.ndarray
    bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by (near, class) and by (far, class), and the log of their sum by (near, far)."""
        one, two = self.near @ self.after.T + self.bias, self.far @ self.after.T
        top_one, top_two = one.max(axis=1, keepdims=True), two.max(axis=1, keepdims=True)
        return one, two, np.log(np.exp(one - top_one) @ np.exp(two - top_two).T) + top_one + top_two.T


def log_probabilities(tables: tuple[np.ndarray, np.ndarray, np.ndarray], context: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """log10 probability of each class in its context."""
    near, far = np.divmod(context, CLASSES)
    one, two, total = tables
    return (one[near, classes] + two[far, classes] - total[near, far]).astype(np.float64) / np.log(10)


def fit(counts: np.ndarray, weights: np.ndarray, updates: int = 40, rate: float = 0.2, seed: int = 11) -> Model:
    """Fit the log-bilinear model to all steps whose pairs were counted; `weights` says how often each class occurs.

    The scores of both positions add up, so the likelihood of a corpus depends on nothing but these counts.
    Each update follows its exact gradient. Vectors are held near zero as if drawn from a normal distribution,
    which matters only for rare classes. Both tokens before share one set of vectors, weighted by position.
    """
    rng = np.random.default_rng(seed)
    before, after = (rng.standard_normal((2, CLASSES, DIMENSIONS)) * 0.1).astype(np.float32)
    maps = np.repeat(np.array([[1], [0.5]], np.float32), DIMENSIONS, axis=1)
    bias = np.log(weights / weights.sum()).astype(np.float32)
    params = [before, after, maps, bias]
    means, squares = [np.zeros_like(w) for w in params], [np.zeros_like(w) for w in params]
    near, far = (np.flatnonzero(counts[2].any(axis=k)) for k in (1, 0))  # classes that stand before others
    after_near, after_far, both = (x.astype(np.float32) for x in (counts[0][near], counts[1][far], counts[2][np.ix_(near, far)]))
    for update in range(1, updates + 1 if len(near) else 1):
        one, two = (before[near] * maps[0]) @ after.T + bias, (before[far] * maps[1]) @ after.T
        one, two = (np.exp(x - x.max(axis=1, keepdims=True)) for x in (one, two))
        share = both / (one @ two.T)
        # Expected less counted pairs
        one, two = one * (share @ two) - after_near, two * (share.T @ one) - after_far
        back_one, back_two = one @ after, two @ after
        pulls = [before.copy(), after + one.T @ (before[near] * maps[0]) + two.T @ (before[far] * maps[1]),
                 np.stack([(before[near] * back_one).sum(axis=0), (before[far] * back_two).sum(axis=0)]), one.sum(axis=0)]
        pulls[0][near] += back_one * maps[0]
        pulls[0][far] += back_two * maps[1]
        pace = rate * (1 - update / (updates + 1))
        for w, g, m, v in zip(params, pulls, means, squares):
            m += 0.1 * (g - m)
            v += 0.01 * (g ** 2 - v)
            w -= pace * (m / (1 - 0.9 ** update)) / (np.sqrt(v / (1 - 0.99 ** update)) + 1e-6)
    return Model(before * maps[0], before * maps[1], after, bias)


def train(steps: np.ndarray, weights: np.ndarray, updates: int = 40) -> Model:
    """Fit the model to steps held in memory, each as context * CLASSES + class."""
    counts = np.bincount(pairs_of(*np.divmod(steps, CLASSES)), minlength=3 * CLASSES ** 2)
    return fit(counts.reshape(3, CLASSES, CLASSES), weights, updates)


def learn(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """The model of all steps of some texts. One task fits it, to counts that are no more for larger corpora."""

    def fit_all(pairs: pa.Table) -> pa.Table:
        counts = np.zeros(3 * CLASSES ** 2, np.int64)
        counts[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
        model = fit(counts.reshape(3, CLASSES, CLASSES), vocabulary.weights)
        columns = [pa.array(list(x)) for x in (model.near, model.far, model.after)]
        return pa.Table.from_arrays([pa.array(np.arange(CLASSES)), *columns, pa.array(model.bias)], ["class", "near", "far", "after", "bias"])

    vectors = count_pairs(texts, vocabulary).groupBy().applyInArrow(
        fit_all, "class long, near array<float>, far array<float>, after array<float>, bias float").toPandas().sort_values("class")
    if vectors.empty:
        return train(np.empty(0, np.int64), vocabulary.weights)
    return Model(*(np.stack(vectors[c]) for c in ("near", "far", "after")), vectors["bias"].to_numpy())


def score_texts(documents: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every text with a model learned from the documents where `usable` holds (default: all).

    Columns: doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability under add-one smoothed token counts) and score (under the log-bilinear model). Tokens
    are lower-case words and one end per text, so null and empty texts have one token. Unseen tokens
    share one place among their class. Each row gives one row, repeated rows and null ids too.
    Without training texts the words of every ending are about equally likely. Other columns are ignored.
    """
    usable = F.lit(True) if usable is None else usable
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    training = documents.where(usable).select(text)
    path = fresh_path(documents.sparkSession, "token-counts")
    count_tokens(training).write.parquet(path)
    counts = documents.sparkSession.read.parquet(path)
    vocabulary = Vocabulary.of(counts)
    model = learn(training, vocabulary)
    rest = np.log10(vocabulary.weights)
    names = ["doc_id", "row", "token", "whole", "n_tokens", "n_known", "base", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.tables()
        for batch in batches:
            rows = batch["row"].to_numpy()
            for first, tokens, endings, limits in tokens_of(batch["text"]):
                classes = vocabulary.classes(tokens, endings)
                logs = log_probabilities(tables, contexts(classes, limits), classes)
                shared = classes >= OWN_CLASSES
                logs[shared] -= rest[classes[shared]]
                known = np.zeros(len(tokens), bool)
                base = np.zeros(len(tokens))
                if len(vocabulary.tokens):
                    place = np.minimum(np.searchsorted(vocabulary.tokens, tokens), len(vocabulary.tokens) - 1)
                    known = vocabulary.tokens[place] == tokens
                    base = np.where(known, np.log10(vocabulary.counts + 1)[place], 0)
                logs[shared] += base[shared]
                sums = [np.add.reduceat(x, limits[:-1]) for x in (known.astype(np.int64), base, logs)]
                here = rows[first:first + len(limits) - 1]
                other = np.flatnonzero(~known)  # counts that are not carried are joined
                own = here[np.searchsorted(limits, other, "right") - 1]
                blank = np.zeros(len(other))
                ids = pa.array(np.append(np.arange(first, first + len(here)), blank), pa.int64(),
                               mask=np.arange(len(here) + len(other)) >= len(here))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(ids)] + [pa.array(np.concatenate(x)) for x in (
                    (here, own), (here, tokens[other]), (np.ones(len(here), bool), blank.astype(bool)),
                    (np.diff(limits), blank.astype(np.int64)), (sums[0], blank.astype(np.int64)),
                    (sums[1], blank), (sums[2], blank))], names)

    rows = documents.select(F.col(id_col).alias("doc_id"), text, F.monotonically_increasing_id().alias("row"))
    parts = rows.mapInArrow(
        score, f"doc_id {dict(rows.dtypes)['doc_id']}, row long, token long, whole boolean, n_tokens long, n_known long, base double, score double")
    found = counts.select("token", F.lit(False).alias("whole"), "n")
    more = F.log10(F.coalesce("n", F.lit(0)) + 1)
    sums = parts.join(found, ["token", "whole"], "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.col("n").isNotNull().cast("long")).alias("n_known"),
        F.sum(F.col("base") + more).alias("base"), F.sum(F.col("score") + more).alias("score"))
    every = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * every).alias("base_score"), "score")
