"""Chat transcripts for training: logged snapshots collapsed to whole conversations, then rendered.

Chat services often log a conversation again after every turn, so a log holds each conversation
many times, as ever longer prefixes. Training on all of them would repeat the early turns. Only
conversations that are no prefix of another are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame) -> DataFrame:
    """Each distinct turn once, with its place in its conversation and the rolling prefix hashes."""
    rows = conversations.select(
        F.col("conv_id").alias("conv_id"), F.col("turn").alias("turn"),
        F.coalesce(F.col("role"), F.lit("unknown")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "first", "second")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("first"),
                        F.xxhash64(F.lit("second"), "role", "text").alias("second"))
            .distinct()
            .withColumn("place", F.row_number().over(order))
            .withColumn("prefix_a", F.bit_xor(F.xxhash64("place", "first", "second")).over(so_far))
            .withColumn("prefix_b", F.bit_xor(F.xxhash64("second", "place", "first")).over(so_far))
            .withColumn("n_turns", F.count("*").over(Window.partitionBy("conv_id"))))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that no other one begins with: conv_id, n_turns, n_copies.

    The hash of a prefix combines the hashes of its turns, each salted with its place, so it rolls
    along the turns and equal prefixes get equal hashes (128 bits). An anti join removes every
    conversation whose full hash is a shorter prefix of another. Of equal conversations the one
    with the smallest conv_id stays; n_copies counts them.
    """
    turns = _turns(conversations)
    key = ["prefix_a", "prefix_b", "place"]
    whole = (turns.where(F.col("place") == F.col("n_turns")).groupBy(*key)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    shorter = turns.where(F.col("place") < F.col("n_turns")).select(*key).distinct()
    return whole.join(shorter, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_copies")


def _content(text: Column) -> Column:
    """Text that cannot be mistaken for the markers between turns."""
    return F.replace(F.replace(text, F.lit(TURN_START), F.lit("<| im_start |>")),
                     F.lit(TURN_END), F.lit("<| im_end |>"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """One training text per maximal conversation: conv_id, n_turns, n_copies, text.

    Turns are rendered in order as `<|im_start|>role`, a line break, the content and `<|im_end|>`.
    Markers inside a turn's content are spaced out. Turns are ordered by turn number, ties by role
    and a hash of the content; rows that repeat exactly count once. A null role reads `unknown`, a null text is
    an empty turn. Turns without a conv_id belong to no conversation and are left out. No
    conversations give no rows. Other columns are ignored.
    """
    rows = conversations.where(F.col("conv_id").isNotNull())
    kept = maximal_conversations(rows)
    role, text = F.coalesce(F.col("role"), F.lit("unknown")), F.coalesce(F.col("text"), F.lit(""))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("first"),
                    text.alias("text"))
    rendered = F.transform(F.array_sort(F.collect_set("one")), lambda x: F.concat(
        F.lit(TURN_START), x["role"], F.lit("\n"), _content(x["text"]), F.lit(TURN_END), F.lit("\n")))
    chats = (rows.join(kept.select("conv_id"), "conv_id", "left_semi").select("conv_id", turn.alias("one"))
             .groupBy("conv_id").agg(F.array_join(rendered, "").alias("text")))
    return kept.join(chats, "conv_id").select("conv_id", "n_turns", "n_copies", "text")
