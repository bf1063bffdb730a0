"""Formatting conversations as training text with a loss mask, and reading them back.

A conversation becomes one string of marked turns. Adjacent turns of one role
share a header. Only assistant texts lie under the loss mask, which is a list
of character ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Put one backslash more between each ``<`` and ``|``, so that no marker can occur in the text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: its ``formatted`` text and the ``loss`` ranges as (start, length) in code points.

    Turns are ordered by number, null first, then by role and text; repeated
    rows are repeated turns. Null roles and texts are empty. Rows without a
    conversation id form one conversation. All turns of a conversation are
    held together, since they make up one text.
    """
    role = F.regexp_replace(escape(F.coalesce(role_col, F.lit(""))), "\n", "<|n|>")
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"),
                    escape(F.coalesce(text_col, F.lit(""))).alias("text"))
    chats = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def same_role(at: Column) -> Column:
        return F.coalesce(F.get("turns", at)["role"] == F.get("turns", at - 1)["role"], F.lit(False))

    def pieces(turn: Column, at: Column) -> Column:
        head = F.when(same_role(at), NEXT).otherwise(
            F.concat(F.when(at > 0, END + "\n").otherwise(""), F.lit(START), turn["role"], F.lit("\n")))
        return F.struct(head.alias("head"), turn["text"].alias("text"), (turn["role"] == LOSS_ROLE).alias("loss"))

    def measure(state: Column, piece: Column) -> Column:
        start = state["stop"] + F.length(piece["head"])
        span = F.struct(start.alias("start"), F.length(piece["text"]).alias("length"))
        return F.struct((start + F.length(piece["text"])).alias("stop"),
                        F.when(piece["loss"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    chats = chats.withColumn("pieces", F.transform("turns", pieces))
    nothing = F.struct(F.lit(0).alias("stop"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("loss"))
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"])), "")
    return chats.select(F.col("conv").alias(conv_col), F.concat(joined, F.lit(END + "\n")).alias("formatted"),
                        F.aggregate("pieces", nothing, measure)["loss"].alias("loss"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Add the ``turns`` of ``formatted`` as (role, text), and ``loss_text``: all text under the mask, joined."""
    blocks = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit("<|n|>"), F.lit("\n")))
        texts = F.substring(block, F.locate("\n", block) + 1, F.length(block))
        texts = F.split(F.regexp_replace(texts, r"<\|im_end\|>\n\z", ""), r"<\|im_next\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    loss = F.transform("loss", lambda span: unescape(F.substring("formatted", span["start"] + 1, span["length"])))
    return chats.withColumns({"turns": F.flatten(F.transform(blocks, turns)), "loss_text": F.array_join(loss, "")})


def digest(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per formatted conversation: turns, characters under the loss mask and in total, with digests of what was read back."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(chats).select(
        conv_col, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
