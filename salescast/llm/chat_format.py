"""Training examples from conversations, in built-in Spark expressions only.

Every assistant turn becomes an example of its own: all turns before it are the context and only
its reply is trainable. A conversation that doesn't end with a reply gets one more row, with
nothing trainable, so that the last row of every conversation holds all of its turns.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Strings that a tokenizer could
take for control tokens are broken up inside roles and texts by a backslash after their first
character, and backslashes are doubled; ``unescape`` restores the text exactly.

Defined cases: a NULL text or role is empty; turns are ordered by number (NULL first), then role
and text, so repeated turn numbers have one order; a repeated row is a turn of its own. The
conversation is the unit of training text, so one task handles all of its turns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings with a meaning to this template or to the tokenizers of common chat models.
CONTROL_STRINGS = (
    START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>",
    "<</SYS>>",
)
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Text without control strings; see ``unescape``."""
    controls = "|".join(re.escape(c) for c in CONTROL_STRINGS)
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"(?=(?:{controls}))(.)", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Examples from rows (conv_id, turn, role, text).

    Columns: ``conv_id``; ``example``, from 0; ``formatted``, the whole text; ``loss_start`` and
    ``loss_chars``, the characters of it that are trainable; ``whole``, true for the last row of
    a conversation.
    """
    parts = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(parts)).alias("turns"))
    written = conversations.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == ASSISTANT).alias("reply"))).alias("turns"))
    # Where examples end: at each reply, and at the last turn.
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: F.element_at("turns", i)["reply"] | (i == F.size("turns")))
    examples = written.select("conv_id", "turns", F.posexplode(ends).alias("example", "n_turns"))
    last = F.element_at("turns", F.col("n_turns"))
    context = F.array_join(F.transform(
        F.slice("turns", 1, F.col("n_turns") - 1),
        lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return examples.select(
        "conv_id", F.col("example").cast("long").alias("example"),
        context.alias("context"), last.alias("last"),
        (F.col("n_turns") == F.size("turns")).alias("whole"),
    ).select(
        "conv_id", "example",
        F.concat("context", "last.head", "last.body", F.lit(END)).alias("formatted"),
        (F.char_length("context") + F.char_length("last.head")).cast("long").alias("loss_start"),
        F.when(F.col("last.reply"), F.char_length("last.body")).otherwise(0)
        .cast("long").alias("loss_chars"),
        "whole")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    written = F.split(formatted, re.escape(END), -1)
    turns = F.slice(written, 1, F.size(written) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(
            F.substr(t, F.lit(len(START) + 1)), SEPARATOR, 1)).alias("role"),
        unescape(F.substr(
            t, F.instr(t, SEPARATOR) + len(SEPARATOR))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples say when read back: turns, trainable text and size."""
    trainable = unescape(F.substr(
        F.col("formatted"), (F.col("loss_start") + 1).cast("int"), F.col("loss_chars").cast("int")))
    read_back = examples.select(
        "conv_id", "example", trainable.alias("trainable"),
        F.char_length("formatted").cast("long").alias("chars"),
        F.when(F.col("whole"), read_turns(F.col("formatted"))).alias("turns"))
    by_conversation = read_back.groupBy("conv_id").agg(
        F.max("turns").alias("turns"),
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("example", "trainable"))),
            lambda x: x["trainable"]), "").alias("trainable"),
        F.sum("chars").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return by_conversation.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trainable").cast("long").alias("loss_chars"),
        F.sha2("trainable", 256).alias("loss_sha256"),
        "formatted_chars")
