"""Chat transcripts: logged snapshots collapsed to whole conversations, then rendered.

Chat logs often store a conversation again after every turn, so most logged
conversations are the beginning of a longer one. Each turn gets a hash of its
place, role and text, and the rolling exclusive or of these hashes identifies
every beginning of a conversation. Conversations whose last rolling hash is an
inner one of another conversation are removed by an anti-join. Of equal
conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.common import stored, table

TURN_FORMAT = "<|%s|>\n%s\n"


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, n_turns, h1, h2)``: the rolling hashes after every turn.

    Exact repeats of a turn count once. Turns are ordered by ``turn``, then
    role and text, and numbered from 1. Turns without a ``conv_id`` belong to
    no conversation and are left out.
    """
    turns = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    # Null and empty texts differ: a null leaves its hash input out, so its absence is hashed too.
    parts = [F.col("place"), F.col("role"), F.col("text"), F.col("role").isNull(), F.col("text").isNull()]
    rolling = order.rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id", "place", F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"),
        F.bit_xor(F.xxhash64(*parts)).over(rolling).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(1), *parts)).over(rolling).alias("h2"))


def whole_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, n_turns)`` of the conversations that are no beginning or repeat of another."""
    prefixes = stored(turn_prefixes(conversations), "chat")
    key = ["place", "h1", "h2"]
    ends = prefixes.where(F.col("place") == F.col("n_turns")).groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.where(F.col("place") < F.col("n_turns")).select(*key).distinct()
    return ends.join(inner, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def rendered(turns: Column, turn_format: str = TURN_FORMAT) -> Column:
    """One text from an array of turns in order, null roles and texts as empty."""
    return F.array_join(F.transform(turns, lambda t: F.format_string(
        turn_format, F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit("")))), "")


def format_chats(conversations: DataFrame, turn_format: str = TURN_FORMAT) -> DataFrame:
    """``(conv_id, n_turns, text)`` of every whole conversation, rendered turn by turn.

    A conversation is one row of the result, so its turns are gathered in one
    row. Columns other than ``conv_id``, ``turn``, ``role`` and ``text`` are
    ignored, and an empty table gives an empty result.
    """
    whole = stored(whole_conversations(conversations), "chat")
    turns = conversations.select("conv_id", "turn", "role", "text").distinct().join(whole, "conv_id")
    return (turns.groupBy("conv_id", "n_turns")
            .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", "n_turns", rendered(F.col("turns"), turn_format).alias("text")))


def chat_format_job(spark: SparkSession, root: str) -> DataFrame:
    """Every whole conversation of the log as one rendered text."""
    return format_chats(table(spark, root, "conversations"))
