"""A compact file format for token ids: fixed-width bit packing in blocks.

Every id takes just the bits the vocabulary needs, so any id's place in a block follows from its
number. Blocks are rows of a Parquet table that Spark writes and reads, wherever the shared folder
lives. A block holds whole documents with the place of each, so one document, or any stretch of
it, is read without unpacking the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tokens import text_encoder

LANES = 64


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below `vocabulary`."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into `bits` bits each; 64 ids fill `bits` 64-bit words."""
    rows = -(-len(ids) // LANES)
    padded = np.zeros(rows * LANES, np.uint64)
    padded[:len(ids)] = ids
    lanes = np.ascontiguousarray(padded.reshape(rows, LANES).T)
    words = np.zeros((bits, rows), np.uint64)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).astype("<u8").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """`count` ids from number `start` on, reading only the words that hold them."""
    first, last = start // LANES, -(-(start + count) // LANES)
    words = np.frombuffer(packed, "<u8", (last - first) * bits, first * bits * 8).reshape(-1, bits).T
    words = np.ascontiguousarray(words)
    lanes = np.empty((LANES, last - first), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        value = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            value |= words[word + 1] << np.uint64(64 - shift)
        lanes[lane] = value & mask
    return lanes.T.reshape(-1)[start - first * LANES:start - first * LANES + count]


def write_token_store(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                      block_ids: int = 1 << 18, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize texts and write their ids to `path`, ascending by id of the document.

    Each block holds whole documents of about `block_ids` ids in all; a longer document makes a
    block of its own. `end_id` closes each document; null texts count as empty. Null ids come
    first; rows with equal ids are ordered by a hash of the text.
    """
    closing = np.array([end_id], "<u4").tobytes()
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"),
                            F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        bits, before, docs, held, parts = bits_for(max(encoder.vocabulary, end_id + 1)), 0, [], [], []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([before], pa.int64()), pa.array([bits], pa.int32()), pa.array([len(ids)], pa.int64()),
                 pa.array([docs], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.int64())),
                 pa.array([pack_ids(ids, bits)], pa.binary())],
                ["before", "bits", "n_ids", "doc_ids", "doc_tokens", "packed"])

        for batch in batches:
            for doc, encoded in zip(batch["doc_id"], encoder.encode_column(batch["text"])):
                raw = encoded + closing
                if docs and sum(held) + len(raw) // 4 > block_ids:
                    yield close()
                    before, docs, held, parts = before + sum(held), [], [], []
                docs.append(doc.as_py())
                held.append(len(raw) // 4)
                parts.append(raw)
        if docs:
            yield close()

    # Ranges are set from a sample of the sort key, which therefore holds no text.
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    (ordered.mapInArrow(pack, "before long, bits int, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
                              "packed binary")
     .withColumn("shard", F.spark_partition_id()).write.parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Unpack a token store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, ids."""
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch[name][row] for name in ("bits", "start", "doc_ids", "doc_tokens", "packed")}
                counts = np.array(one["doc_tokens"].as_py())
                inside = np.cumsum(counts) - counts
                ids = unpack_ids(one["packed"].as_py(), one["bits"].as_py(), 0, int(counts.sum())).astype("<u4")
                raw = memoryview(ids.tobytes())
                crcs = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(inside.tolist(), counts.tolist())]
                ends = pa.array(np.append(inside, counts.sum()).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [one["doc_ids"].values, pa.array(inside + one["start"].as_py()), pa.array(counts),
                     pa.array(crcs, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(ids.view("<i4")))],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    # Two numbers per written partition: small enough to send to every task, so no block is moved.
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("before"))
    return placed.select("bits", "start", "doc_ids", "doc_tokens", "packed").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")
