"""Logged conversations to training texts, each conversation once and in its longest form.

Chat services often log a conversation after every turn, so that one conversation appears many
times, each log a prefix of the next. A running hash over the turns gives every prefix of every
conversation a fingerprint. A conversation whose last fingerprint is that of a shorter prefix of
another one has been continued there and is dropped; of equal conversations the smallest id stays.
Only ids, places and fingerprints are compared; texts are read for the conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.session import materialize


def _said() -> tuple[Column, Column]:
    """Role and text as they are rendered. A sign that could open or end a turn is broken up."""
    return tuple(F.replace(F.coalesce(F.col(c), F.lit(other)), F.lit("<|"), F.lit("< |"))
                 for c, other in (("role", "unknown"), ("text", "")))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The ids of the conversations that no other one repeats or continues.

    Gives ``conv_id``, ``n_turns`` and ``n_logged``, the number of logs of exactly this conversation.
    Turns logged twice in one conversation count once; turns that share a number follow by hash; a
    null turn number comes first. Turns with a null ``conv_id`` belong to no known conversation and are
    left out, so they neither repeat nor continue one.
    """
    role, text = _said()
    hashed = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.xxhash64(role, text).alias("a"),
                          F.xxhash64(F.lit(7), text, role).alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = materialize(
        hashed.withColumn("n", F.row_number().over(order))
        .select("conv_id", "n", F.bit_xor(F.xxhash64("n", "a")).over(so_far).alias("a"),
                F.bit_xor(F.xxhash64("n", "b")).over(so_far).alias("b"),
                F.lead("n").over(order).isNull().alias("whole")), "chat_prefixes")
    state = ["n", "a", "b"]
    whole = prefixes.where("whole").groupBy(*state).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    continued = prefixes.where("NOT whole").select(*state).distinct()
    return whole.join(continued, state, "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_logged")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One training text for each conversation of :func:`longest_conversations`.

    Every turn is written between start and end signs, under its role. A null role is rendered as
    ``unknown`` and a null text as an empty one. Turns with a null ``conv_id`` are left out, other columns
    are ignored, and an empty table gives an empty result. One conversation is one row, so it must fit into the memory of a task.
    """
    role, text = _said()
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(7), text, role).alias("b"),
                    role.alias("role"), text.alias("text"))
    spoken = F.transform(F.array_distinct(F.array_sort(F.collect_list(turn))),
                         lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n")))
    kept = longest_conversations(turns)
    return (turns.select("conv_id", "turn", "role", "text").join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_logged")
            .agg(F.array_join(spoken, "").alias("text")))


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged conversations in their longest form, as training texts."""
    return render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
