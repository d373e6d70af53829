"""Conversations as training text with a loss mask, by Spark expressions only.

Each run of turns of one role stands under one header; further turns of the run
follow a separator. Control strings inside texts are escaped reversibly, so that
the output can be read back exactly:

    <|im_start|>user
    first text<|im_next|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.expressions import let

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
#: The escape sign and the control strings of common templates, each written as sign and number.
SIGN = "␛"
ESCAPED = {SIGN: "0", "<|": "1", "<s>": "2", "</s>": "3", "[INST]": "4", "[/INST]": "5", "<<SYS>>": "6",
           "<</SYS>>": "7"}


def escape(text: Column) -> Column:
    """``text`` without control strings; the sign itself is escaped first."""
    for string, number in ESCAPED.items():
        text = F.replace(text, F.lit(string), F.lit(SIGN + number))
    return text


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    for string, number in reversed(ESCAPED.items()):
        text = F.replace(text, F.lit(SIGN + number), F.lit(string))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into consecutive parts; ``in_loss`` marks those that a
    model is trained to write, which are exactly the assistant texts. Rows are
    ordered by turn, equal turns by role and text. A null text or role is an empty one,
    repeated rows are turns of their own, rows without conv_id form one
    conversation, further columns are ignored and an empty table gives no rows.
    Line ends in a role become spaces.
    """
    role = escape(F.translate(F.coalesce("role", F.lit("")), "\n", " "))
    turn = F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.collect_list(turn).alias("turns"))

    def parts(t: Column) -> Column:
        def of(x: Column, i: Column) -> Column:
            same = F.coalesce(F.get(t, i - 1)["role"] == x["role"], F.lit(False))
            begin = F.when(same, NEXT).otherwise(
                F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), x["role"], F.lit("\n")))
            return F.array(F.struct(begin.alias("text"), F.lit(False).alias("in_loss")),
                           F.struct(x["text"].alias("text"), (x["role"] == "assistant").alias("in_loss")))
        closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")))
        return F.concat(F.flatten(F.transform(t, of)), closing)

    return (collected.select("conv_id", let(F.array_sort("turns"), parts).alias("segments"))
            .select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, in order."""
    def block(b: Column) -> Column:
        role = F.substring_index(b, "\n", 1)
        body = F.substring(b, F.length(role) + 2, F.length(b) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|im_next\|>"),
                           lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), block))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``turns`` formatted and read back: sizes and digests of each conversation's
    turns and of all text under its loss mask."""
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: s["text"]), ""))
        .alias("loss"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
        "formatted_chars")
