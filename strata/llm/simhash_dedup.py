"""Near-duplicate texts by SimHash: fingerprints within a few bits of each other are linked.

Comparing fingerprints is exact and done in tiles: numpy takes the exclusive or of whole tiles and
counts the bits. Fingerprints are first spread over tiles that share one of `radius + 1` bands of
bits. Two fingerprints within the radius agree in at least one band, so none is missed, and work
stays near the size of the input instead of its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components
from strata.llm.text_arrays import text_slices
from strata.session import fresh_path

SEED = 42
TILE = 16_384


def fingerprint(text: bytes, shingle: int = 3, chunk: int = 100_000) -> int:
    """The 64-bit SimHash of a UTF-8 text over shingles of lower-case words.

    A bit is 1 if it is set in more than half of the shingles' hashes, repeats included. A text
    with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, total, chunk):
        part = words[k:k + chunk + shingle - 1]
        parts = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the fingerprint of every text, as a signed long."""
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, bounds in text_slices(batch["text"]):
                raw, cuts = data.tobytes(), bounds.tolist()
                found += [fingerprint(raw[a:b], shingle) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return rows.mapInArrow(read, f"doc_id {dict(rows.dtypes)['doc_id']}, fingerprint long")


def link_group(prints: np.ndarray, radius: int) -> list[np.ndarray]:
    """Links that join the fingerprints of a group whose chains of steps within the radius connect.

    Fingerprints are ordered by their number of ones. Those reached but not yet compared are taken
    in tiles and compared with the stretch of unreached ones whose number of ones lies within the
    radius; all others are skipped. Each fingerprint reached gives one link, not one per pair.
    """
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    left, ones, links = prints[order], ones[order].astype(np.int16), []
    while len(left) > 1:
        root, front, front_ones = left[0], left[:1], ones[:1]
        left, ones = left[1:], ones[1:]
        while len(front) and len(left):
            reached = np.zeros(len(left), bool)
            for k in range(0, len(front), 64):
                tile, held = front[k:k + 64], front_ones[k:k + 64]
                low, high = np.searchsorted(ones, [held.min() - radius, held.max() + radius + 1])
                if low < high:
                    near = np.bitwise_count(tile[:, None] ^ left[None, low:high]) <= radius
                    reached[low:high] |= near.any(axis=0)
            front, front_ones = left[reached], ones[reached]
            left, ones = left[~reached], ones[~reached]
            if len(front):
                links.append(np.stack([np.full(len(front), root), front]))
    return links


def near_links(prints: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links (a, b) between distinct fingerprints whose components are those of all pairs within `radius` bits.

    A band shared by more than `tile` fingerprints is split into tiles, and each pair of its tiles
    is compared on its own, so no task receives a whole large band.
    """
    bands = radius + 1
    cuts = [64 * k // bands for k in range(bands + 1)]
    keys = [F.struct(F.lit(k).alias("band"),
                     F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("value"))
            for k, (low, high) in enumerate(zip(cuts, cuts[1:]))]
    spread = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    large = spread.groupBy("band", "value").count().where(F.col("count") > tile).select(
        "band", "value", F.ceil(F.col("count") / tile).alias("tiles"))
    own, other = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")), F.col("other")
    groups = (spread.join(large, ["band", "value"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
              .select(F.xxhash64("band", "value", F.least(own, other), F.greatest(own, other)).alias("group"),
                      "fingerprint"))
    # Groups are told apart by a hash; were two to share it, they would only be compared in vain.
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = groups.repartition(partitions, "group").sortWithinPartitions("group")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.append(keys, batch["group"].to_numpy())
                prints = np.append(prints, batch["fingerprint"].to_numpy().view(np.uint64))
            if not len(keys):
                continue
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            ends = np.append(starts[1:], len(keys))
            if batch is not None:  # the last group may go on in the next batch
                starts, ends, kept = starts[:-1], ends[:-1], starts[-1]
            else:
                kept = len(keys)
            links = []
            small = (ends - starts) <= 8
            step = 1
            firsts = np.repeat(starts[small], ends[small] - starts[small])
            at = firsts + np.arange(len(firsts)) - np.searchsorted(firsts, firsts)
            until = np.repeat(ends[small], ends[small] - starts[small])
            while len(at := at[(inside := at + step < until)]):
                until = until[inside]
                near = np.bitwise_count(prints[at] ^ prints[at + step]) <= radius
                links.append(np.stack([prints[at[near]], prints[at[near] + step]]))
                step += 1
            for a, b in zip(starts[~small].tolist(), ends[~small].tolist()):
                links += link_group(np.unique(prints[a:b]), radius)
            keys, prints = keys[kept:], prints[kept:]
            if links:
                a, b = np.concatenate(links, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return grouped.mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group near-duplicate texts; one row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most `radius` bits are linked, and component_id is the
    smallest doc_id that links reach from a document. Null texts, empty texts and texts of white
    space have fingerprint zero and are linked like any other. Equal fingerprints are compared once
    for all their documents. Rows that repeat an id give a row each; a null id never becomes a
    component_id unless all ids of its component are null. Other columns are ignored.
    """
    spark = documents.sparkSession
    path = fresh_path(spark, "fingerprints")
    fingerprints(documents, shingle, id_col, text_col).write.parquet(path)
    prints = spark.read.parquet(path)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = connected_components(near_links(first.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    named = first.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
