"""Removing passages that other documents already hold, word by word, by recompression."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.recompression import landmark_of_windows
from strata.llm.repeats import (
    STRETCHES,
    covered,
    keyed_texts,
    mark_stretches,
    original_id,
    settle_within_task,
    spans_by_text,
    stored,
)
from strata.llm.text_arrays import find_words, stretch_hashes, text_slices, word_hashes


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], list(columns))


def find_stretches(texts: DataFrame, window: int) -> DataFrame:
    """Stretches of windows that share a landmark of recompression, for every text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["order_id"].to_numpy(), batch["text_key"].to_numpy()
            found = []
            for row, _, data, bounds in text_slices(batch["text"], 1_000_000):
                starts, ends, firsts = find_words(data, bounds)
                words = word_hashes(data, starts, ends)
                landmark, at = landmark_of_windows(words, window)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
                here = owner[:len(at)]
                new = np.append(True, (landmark[1:] != landmark[:-1]) | (at[1:] != at[:-1]) | (here[1:] != here[:-1])
                                )[:len(at)]
                whole = here == owner[window - 1:]  # windows within one text
                new |= np.append(True, whole[1:] != whole[:-1])[:len(at)]
                place = np.flatnonzero(new)
                n = np.diff(np.append(place, len(at)))
                place, n = place[whole[place]], n[whole[place]]
                doc = here[place]
                found.append({
                    "landmark": landmark[place].view(np.int64),
                    "stretch": stretch_hashes(words, place, place + n + window - 1).view(np.int64),
                    "order_id": ids[row + doc], "text_key": keys[row + doc], "place": place - firsts[doc], "n_windows": n})
            if found:
                yield _batch(settle_within_task({k: np.concatenate([f[k] for f in found]) for k in found[0]}, False))

    return texts.select("order_id", "text_key", "text").mapInArrow(parse, STRETCHES)


def compare_windows(unclear: DataFrame, window: int) -> DataFrame:
    """The windows of unclear stretches that a document with a smaller id also holds.

    Windows are compared one by one through 128-bit hashes of their words.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, spans = batch["order_id"].to_numpy(), batch["text_key"].to_numpy(), batch["spans"].to_pylist()
            found = []
            for row, _, data, bounds in text_slices(batch["text"], 1_000_000):
                starts, ends, firsts = find_words(data, bounds)
                words = word_hashes(data, starts, ends)
                place = np.concatenate([np.arange(s["place"], s["place"] + s["n_windows"]) + first
                                        for first, own in zip(firsts[:-1], spans[row:]) for s in own])
                doc = np.searchsorted(firsts, place, "right") - 1
                found.append({
                    "landmark": stretch_hashes(words, place, place + window).view(np.int64),
                    "stretch": stretch_hashes(words, place, place + window, 1).view(np.int64),
                    "order_id": ids[row + doc], "text_key": keys[row + doc], "place": place - firsts[doc],
                    "n_windows": np.ones(len(place), np.int64)})
            if found:
                yield _batch(settle_within_task({k: np.concatenate([f[k] for f in found]) for k in found[0]}, False))

    return mark_stretches(unclear.mapInArrow(hashes, STRETCHES), same_document=False).where("repeated")


def remove_repeated_words(documents: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of words that a document with a smaller id also holds.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (the other words, joined by single
    spaces), one row per document. Windows are `window` consecutive words and are judged on the
    texts as they came in, so passages with more than one earlier copy, and overlapping ones, are
    removed whole. Null and empty texts have no words. Texts shorter than a window stay as they
    are, apart from white space. Repeats within one document stay. A null id counts as the
    smallest; rows that repeat an id don't count as earlier copies of each other. Other columns are
    ignored.
    """
    texts = keyed_texts(documents, id_col, text_col)
    marked = mark_stretches(find_stretches(texts, window), same_document=False)
    key = ["order_id", "text_key"]
    marked = stored(marked.where("repeated or unclear").select(*key, "place", "n_windows", "repeated", "unclear"))
    unclear = texts.join(spans_by_text(marked.where("unclear")), key)
    sure = marked.where("repeated").select(*key, "place", "n_windows")
    single = compare_windows(unclear.select(*key, "text", "spans"), window).select(*key, "place", "n_windows")
    judged = texts.join(spans_by_text(sure.unionByName(single)), key, "left").select(
        original_id(documents, id_col), "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                words = text.as_py().encode().split()
                gone = covered(spans.as_py(), window, len(words))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, out in zip(words, gone.tolist()) if not out] if gone.any() else words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                 pa.array([k.decode() for k in kept], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return judged.mapInArrow(cut, f"doc_id {dict(judged.dtypes)['doc_id']}, n_words long, n_removed long, "
                                  "kept_sha256 string, kept_text string")
