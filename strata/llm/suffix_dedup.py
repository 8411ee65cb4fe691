"""Removing byte strings that stand earlier in a corpus, with sorted suffixes of the places in doubt."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.repeats import (
    STRETCHES,
    covered,
    keyed_texts,
    mark_stretches,
    original_id,
    settle_within_task,
    stored,
)
from strata.llm.suffix_collection import group_equal_windows
from strata.llm.text_arrays import BYTE_VALUES, stretch_hashes, text_slices

GRAM = 40
COLLECTION_BYTES = 700_000
PIECES = "landmark long, order_id long, text_key long, place long, n_windows long, piece binary"


def landmark_places(data: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of bytes, the place of its string of `gram` bytes with the smallest hash; and all hashes."""
    at = np.arange(len(data) - gram + 1)
    hashes = stretch_hashes(BYTE_VALUES[data], at, at + gram)
    least = hashes & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    width, size = window - gram + 1, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    places = len(data) - window + 1
    least = np.minimum(least[:places], least[width - size:][:places])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def find_stretches(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Stretches of windows that share a landmark, for every text of at least a window."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["order_id"].to_numpy(), batch["text_key"].to_numpy()
            found = []
            for row, _, data, bounds in text_slices(batch["text"], 1_000_000):
                if len(data) < window:
                    continue
                at, hashes = landmark_places(data, window, gram)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                here, whole = owner[:len(at)], owner[:len(at)] == owner[window - 1:]
                new = np.append(True, (at[1:] != at[:-1]) | (here[1:] != here[:-1]) | (whole[1:] != whole[:-1]))
                place = np.flatnonzero(new)
                n = np.diff(np.append(place, len(at)))
                place, n = place[whole[place]], n[whole[place]]
                doc = here[place]
                found.append({
                    "landmark": hashes[at[place]].view(np.int64),
                    "stretch": stretch_hashes(BYTE_VALUES[data], place, place + n + window - 1).view(np.int64),
                    "order_id": ids[row + doc], "text_key": keys[row + doc], "place": place - bounds[doc], "n_windows": n})
            if found:
                columns = settle_within_task({k: np.concatenate([f[k] for f in found]) for k in found[0]}, True)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], list(columns))

    return texts.select("order_id", "text_key", "text").mapInArrow(parse, STRETCHES)


def cut_pieces(unclear: DataFrame, window: int) -> DataFrame:
    """The bytes of every unclear stretch of the texts, one row each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for order_id, key, text, spans in zip(*(batch[c].to_pylist() for c in ("order_id", "text_key")),
                                                  batch["text"], batch["spans"]):
                raw = text.as_py().encode()
                for s in spans.as_py():
                    rows.append((s["landmark"], order_id, key, s["place"], s["n_windows"],
                                 raw[s["place"]:s["place"] + s["n_windows"] + window - 1]))
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["landmark", "order_id", "text_key", "place", "n_windows", "piece"])

    return unclear.mapInArrow(cut, PIECES)


def later_windows(columns: dict[str, np.ndarray], data: np.ndarray, window: int) -> pa.RecordBatch:
    """The windows of a collection of pieces that also stand earlier, as (order_id, text_key, place, n_windows)."""
    counts = columns["n_windows"]
    bounds = np.append(0, np.cumsum(counts + window - 1))
    group = group_equal_windows(data, bounds, window)
    piece = np.repeat(np.arange(len(counts)), counts)
    place = columns["place"][piece] + np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    ids = columns["order_id"][piece]
    order = np.lexsort((place, ids, group))
    first = np.append(True, group[order][1:] != group[order][:-1])
    head = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
    later = np.zeros(len(order), bool)
    later[order] = (ids[order] != ids[head]) | (place[order] != place[head])
    starts = np.flatnonzero(later & np.append(True, ~later[:-1] | (piece[1:] != piece[:-1])))
    ends = np.flatnonzero(later & np.append(~later[1:] | (piece[1:] != piece[:-1]), True)) + 1
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[starts]), pa.array(columns["text_key"][piece[starts]]), pa.array(place[starts]),
         pa.array(ends - starts)], ["order_id", "text_key", "place", "n_windows"])


def compare_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Sort the suffixes of pieces that share landmarks, and return the windows that also stand earlier.

    Pieces arrive ordered by landmark and are taken a few megabytes at a time, never parting those of
    one landmark. A very common landmark makes a large collection, whose suffixes lie in files.
    """
    names = ["order_id", "text_key", "place", "n_windows"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in chain(batches, [None]):
            if batch is not None:
                landmarks = batch["landmark"].to_numpy()
                if size > COLLECTION_BYTES:
                    same = int(np.searchsorted(landmarks != held[-1]["landmark"][-1].as_py(), True))
                    held.append(batch.slice(0, same))
                    batch = batch.slice(same)
                    if not len(batch):
                        continue
                else:
                    held.append(batch)
                    size += batch["piece"].nbytes
                    continue
            if held:
                table = pa.Table.from_batches(held).combine_chunks()
                data = np.frombuffer(b"".join(table["piece"].to_pylist()), np.uint8)
                yield later_windows({n: table[n].to_numpy() for n in names}, data, window)
            held, size = ([batch], batch["piece"].nbytes) if batch is not None else ([], 0)

    ordered = pieces.repartition("landmark").sortWithinPartitions("landmark")
    return ordered.mapInArrow(compare, "order_id long, text_key long, place long, n_windows long")


def remove_repeated_bytes(documents: DataFrame, window: int = 100, gram: int = GRAM, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of `window` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or in the same document at a smaller place, where
    overlaps count. Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256
    and kept (the other bytes, which may part a character), one row per document. Strings are judged
    on the texts as they came in and never cross documents. Null texts count as empty; texts shorter
    than a string stay whole. A null id counts as the smallest. Other columns are ignored.

    Equal stretches of text are recognised by hashes. What remains are stretches that agree only in
    part, as at the edges of a copied passage; their sorted suffixes tell which strings are repeated.
    """
    texts = keyed_texts(documents, id_col, text_col)
    marked = mark_stretches(find_stretches(texts, window, gram), same_document=True)
    key = ["order_id", "text_key"]
    marked = stored(marked.where("repeated or unclear")
                    .select("landmark", *key, "place", "n_windows", "repeated", "unclear"))
    doubtful = marked.where("unclear").groupBy(*key).agg(
        F.collect_list(F.struct("landmark", "place", "n_windows")).alias("spans"))
    unclear = texts.join(doubtful, key).select(*key, "text", "spans")
    later = compare_pieces(cut_pieces(unclear, window), window)
    spans = (marked.where("repeated").select(*key, "place", "n_windows").unionByName(later)
             .groupBy(*key).agg(F.collect_list(F.struct("place", "n_windows")).alias("spans")))
    judged = texts.join(spans, key, "left").select(original_id(documents, id_col), "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, own in zip(batch["text"], batch["spans"]):
                raw = np.frombuffer(text.as_py().encode(), np.uint8)
                gone = covered(own.as_py(), window, len(raw))
                sizes.append(len(raw))
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum()))
                kept.append(raw[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return judged.mapInArrow(cut, f"doc_id {dict(judged.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, "
                                  "kept_sha256 string, kept binary")
