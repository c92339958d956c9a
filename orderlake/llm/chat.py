"""Conversations as training text, in Spark expressions only.

``<|turn|>role<|says|>text<|end|>`` frames what one speaker says; neighbouring
turns of one role share a frame, with ``<|next|>`` between their texts.  A
control string inside a text gets a backslash after its first character, and
one that already has backslashes there gets one more, so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, SAYS, NEXT, END = "<|turn|>", "<|says|>", "<|next|>", "<|end|>"
# Starts of this template's marks, and marks of common others that a tokenizer may read as control tokens.
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted``, and ``segments``.

    segments are the pieces of formatted with a flag ``loss``: true for the
    texts of the role to learn from, false for marks and all else.  Turns are
    ordered by number, then role and text, so repeated rows all stay; null
    numbers come first.  Null roles and texts are empty.  Rows without a
    conversation id form one conversation.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    said = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.coalesce(F.col(turn_col).cast("long"), F.lit(-1 << 63)).alias("turn"),
            escape(empty(role_col)).alias("role"), escape(empty(text_col)).alias("text")))).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        opening = F.concat(F.lit(TURN), turn["role"], F.lit(SAYS))
        mark = F.when(i == 0, opening).when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), opening))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(turn["text"].alias("text"), (turn["role"] == learn_from).alias("loss")))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    framed = said.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), last).alias("segments"))
    return framed.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation."""
    cut = lambda text, mark: F.split(text, mark.replace("|", r"\|"))
    frames = F.filter(cut(formatted, END), lambda frame: frame != "")

    def turns(frame: Column) -> Column:
        head = cut(frame, SAYS)
        role = unescape(F.substring(head[0], len(TURN) + 1, 1 << 30))
        return F.transform(cut(head[1], NEXT), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(frames, turns))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what is read back from its text."""
    read = (format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("learnt", F.array_join(F.transform(
                F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
