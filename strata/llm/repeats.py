"""Spark steps shared by operators that look for passages repeated anywhere in a corpus.

Passages are windows of a fixed length. Each window has a landmark, a feature that the window alone
determines, so equal windows have equal landmarks at equal places. Neighbouring windows mostly share
a landmark; together they make a stretch. Stretches are what moves between tasks: about one row for
a dozen words, whatever the number of copies, because each task settles copies of its own first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text_arrays import mix
from strata.session import fresh_path

LOWEST_ID = -(1 << 63)
STRETCHES = ("landmark long, stretch long, order_id long, text_key long, place long, n_windows long, settled boolean")
SPANS = "array<struct<place: bigint, n_windows: bigint>>"


def keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """order_id (the id, null as the lowest), text_key and text: rows that repeat an id keep apart by their text.

    All steps read the same three columns, so that Spark moves the texts once for all of them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST_ID)).alias("order_id"),
                            F.xxhash64(text).alias("text_key"), text.alias("text"))


def original_id(documents: DataFrame, id_col: str) -> Column:
    """The id of a keyed text as it was in `documents`."""
    return F.when(F.col("order_id") != LOWEST_ID, F.col("order_id")).cast(documents.schema[id_col].dataType).alias("doc_id")


def settle_within_task(columns: dict[str, np.ndarray], same_document: bool) -> dict[str, np.ndarray]:
    """Mark stretches of a task that repeat an earlier one of the same task as settled.

    An earlier copy has a smaller id or, if `same_document`, the same id and a smaller place. Settled
    stretches need no comparing with other tasks; those that touch are joined into one row.
    """
    order = np.lexsort((columns["place"], columns["order_id"], columns["stretch"], columns["landmark"]))
    columns = {name: values[order] for name, values in columns.items()}
    first = np.append(True, (columns["landmark"][1:] != columns["landmark"][:-1])
                      | (columns["stretch"][1:] != columns["stretch"][:-1]))
    head = np.flatnonzero(first)[np.cumsum(first) - 1] if len(first) and len(order) else np.empty(0, np.int64)
    settled = columns["order_id"][:len(head)] > columns["order_id"][head]
    if same_document:
        settled |= (columns["order_id"] == columns["order_id"][head]) & (columns["place"] > columns["place"][head])
    rest = {name: values[~settled] for name, values in columns.items()}
    done = {name: values[settled] for name, values in columns.items()}
    order = np.lexsort((done["place"], done["text_key"], done["order_id"]))
    done = {name: values[order] for name, values in done.items()}
    apart = np.append(True, (done["order_id"][1:] != done["order_id"][:-1]) | (done["text_key"][1:] != done["text_key"][:-1])
                      | (done["place"][1:] != done["place"][:-1] + done["n_windows"][:-1]))[:len(order)]
    heads = np.flatnonzero(apart)
    joined = {name: values[heads] for name, values in done.items()}
    if len(heads):
        joined["n_windows"] = np.add.reduceat(done["n_windows"], heads)
    # Settled rows are spread evenly instead of following the landmark of a common passage.
    joined["landmark"] = mix((joined["order_id"] ^ joined["text_key"]).view(np.uint64)
                             + joined["place"].view(np.uint64)).view(np.int64)
    out = {name: np.concatenate([rest[name], joined[name]]) for name in columns}
    out["settled"] = np.arange(len(out["place"])) >= len(rest["place"])
    return out


def mark_stretches(stretches: DataFrame, same_document: bool) -> DataFrame:
    """Add `repeated` (all windows of the stretch stand earlier too) and `unclear` to stretches.

    A stretch is unclear if its landmark also stands in a different stretch, so that some of its
    windows may be repeated and others not. Of equal stretches only the earliest can be unclear.
    """
    mine = F.struct("order_id", "place") if same_document else F.col("order_id")
    here, equal = Window.partitionBy("landmark"), Window.partitionBy("landmark", "stretch")
    return (stretches.withColumn("varied", F.min("stretch").over(here) != F.max("stretch").over(here))
            .withColumn("repeated", F.col("settled") | (mine > F.min(mine).over(equal)))
            .withColumn("unclear", ~F.col("repeated") & F.col("varied")))


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read from there, so that their source is read once."""
    path = fresh_path(rows.sparkSession, "stretches")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def spans_by_text(rows: DataFrame) -> DataFrame:
    """The spans (place, n_windows) of each text as one array; a text has no more of them than windows."""
    return rows.groupBy("order_id", "text_key").agg(F.collect_list(F.struct("place", "n_windows")).alias("spans"))


def covered(spans: list[dict[str, int]] | None, window: int, size: int) -> np.ndarray:
    """Which of `size` units of a text are covered by the windows of its spans."""
    change = np.zeros(size + 1, np.int32)
    if spans:
        place = np.array([s["place"] for s in spans])
        ends = place + np.array([s["n_windows"] for s in spans]) + window - 1
        np.add.at(change, place, 1)
        np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0
