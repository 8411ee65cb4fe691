"""Training sequences without padding: documents cut into pieces whose lengths are powers of two."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tokens import text_encoder


def piece_lengths(n: int, longest: int) -> list[int]:
    """Cut `n` tokens into pieces: as many of `longest` (a power of two) as fit, then n's binary digits."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(documents: DataFrame, tokenizer_path: str, longest: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize texts and cut them into sequences of power-of-two length; one row per sequence.

    Columns: doc_id, start (the document's ids before the piece), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset (always 0), ids.

    Every sequence holds one piece of one document, so attention never crosses documents and no
    padding is needed: batches are drawn from one length bucket at a time (`write_buckets`).
    `end_id` closes each document, so a null or empty text is one sequence of one token. Each input
    row is packed by itself, repeated rows and null ids too. Other columns are ignored.

    `sequence_id` is unique, and stays the same when a lost task runs again.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")
    closing = np.array([end_id], "<u4").tobytes()
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                taken, starts, lengths, crcs, totals, ids = [], [], [], [], [], []
                for row, encoded in enumerate(encoder.encode_column(part["text"])):
                    raw = encoded + closing
                    start = 0
                    for length in piece_lengths(len(raw) // 4, longest):
                        piece = raw[4 * start:4 * (start + length)]
                        taken.append(row)
                        starts.append(start)
                        lengths.append(length)
                        crcs.append(zlib.crc32(piece))
                        totals.append(len(raw) // 4)
                        ids.append(piece)
                        start += length
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(taken, pa.int64())), *(pa.array(x, pa.int64()) for x in (
                        starts, lengths, crcs, totals)), pa.ListArray.from_arrays(ends, flat)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    pieces = rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                  "ids array<int>")
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                         "ids")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per length, for training one length at a time."""
    sequences.write.partitionBy("length").parquet(path)
