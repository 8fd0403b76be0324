"""Render logged conversations for chat training, each dialogue once.

A chat log often stores a snapshot after every turn, so most conversations are the
beginning of a longer one.  Each prefix of a conversation gets a rolling hash of its
turns; a conversation whose own hash is a prefix of a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railstar.llm.corpus import read_corpus_table, staged


def _turn_hashes() -> list[Column]:
    """Two 31-bit hashes of a turn and its place, so that sums stay far from overflow."""
    content = [F.col("place"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    whole = F.xxhash64(*content)
    other = F.xxhash64(F.lit("second"), *content)
    return [F.shiftrightunsigned(whole, 33), F.shiftrightunsigned(other, 33)]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and hash every prefix.

    Adds ``place`` (from 1) and ``prefix``.  Exact repeats of a turn
    count once.  The window runs over small columns only; texts are hashed before.
    """
    by_turn = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(),
        F.col("text").asc_nulls_last())
    numbered = turns.distinct().withColumn("place", F.row_number().over(by_turn))
    first, second = _turn_hashes()
    hashed = numbered.withColumn("first", first).withColumn("second", second)
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return hashed.withColumn("prefix", F.struct(F.sum("first").over(so_far).alias("a"),
                                                F.sum("second").over(so_far).alias("b"))
                             ).drop("first", "second")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns of the conversations that no longer one begins with.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; further columns are
    ignored.  Of equal conversations the one with the smallest id stays.  Rows without a
    ``conv_id`` belong to no conversation and are left out; a null role or text counts as
    empty when turns are compared, and a null turn number comes last.  An empty table gives no rows.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
    prefixes = staged(turn_prefixes(turns), "turns")
    lengths = prefixes.groupBy("conv_id").agg(F.max("place").alias("place"))
    ends = prefixes.select("conv_id", "place", "prefix").join(lengths, ["conv_id", "place"])
    inner = prefixes.select("conv_id", "place", "prefix").join(
        lengths, ["conv_id", "place"], "left_anti").select("place", "prefix").distinct()
    kept = (ends.groupBy("place", "prefix").agg(F.min("conv_id").alias("conv_id"))
            .join(inner, ["place", "prefix"], "left_anti").select("conv_id"))
    return prefixes.drop("prefix").join(kept, "conv_id")


def render_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): each maximal conversation in a chat template.

    A turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break; a missing role is ``user``.
    """
    turn = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"),
                    F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    return (maximal_conversations(turns).groupBy("conv_id")
            .agg(F.count(F.lit(1)).alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("place", turn.alias("turn")))).alias("turns"))
            .select("conv_id", "n_turns", F.array_join("turns.turn", "").alias("text")))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations, collapsed and rendered."""
    return render_chats(read_corpus_table(spark, folder, "conversations"))
