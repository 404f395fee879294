"""Rule-based quality filter for documents, in built-in Spark expressions only.

A document first has to pass two base checks: at least 20 words, and at most 30 % of its words
inside runs of eight words that occur twice or more in it. Then a table of thresholds on length,
symbol, stop-word and line ratios decides. The table is data: ``compile_rules`` turns it into the
columns of one projection, so rules can be changed without touching any other code.

Defined cases: a NULL text is an empty text; an empty text has no words and fails. Rows with a
NULL or repeated id are judged like any other. Other columns of the input are left alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.rows import read

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as on by this was be "
    "le la les de des et que un une est pour dans "
    "der die das und den von zu mit ist ein eine sich "
    "el los las y en del por con es se su para"
).split()


class Rule(NamedTuple):
    """A ratio of the document's counts, and the range in which it must lie."""

    name: str
    ratio: str
    least: float
    most: float


# Counts that a ratio can use: n_words, word_chars, n_symbols, n_exclamations, n_stop_words,
# n_lines (lines with a word) and n_dup_lines.
THRESHOLDS = (
    Rule("mean_word_length", "word_chars / n_words", 2.5, 12.0),
    Rule("symbols_per_word", "n_symbols / n_words", 0.0, 0.1),
    Rule("exclamations_per_word", "n_exclamations / n_words", 0.0, 0.2),
    Rule("stop_word_share", "n_stop_words / n_words", 0.04, 1.0),
    Rule("duplicate_line_share", "n_dup_lines / n_lines", 0.0, 0.5),
)


def repeated_words(hashes: Column) -> dict[str, Column]:
    """Steps, each a column that the next one reads, from word hashes to ``n_repeat_words``.

    Windows are compared by 64-bit hash. Only a document with some window twice pays for the
    sort that finds which windows repeat; the words they cover are then counted once each.
    """
    size = REPEAT_WINDOW
    windows = F.when(
        F.size(hashes) >= size,
        F.transform(F.sequence(F.lit(0), F.size(hashes) - size),
                    lambda i: F.xxhash64(*[hashes[i + k] for k in range(size)])),
    ).otherwise(F.array().cast("array<bigint>"))
    window = F.col("windows")
    ordered = F.when(
        F.size(F.array_distinct(window)) < F.size(window),
        F.sort_array(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    by_hash = F.col("by_hash")
    starts = F.sort_array(F.transform(
        F.filter(by_hash, lambda x, i: F.coalesce(F.get(by_hash, i - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(by_hash, i + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["i"]))
    start = F.col("starts")
    covered = F.aggregate(
        F.transform(start, lambda at, i: F.least(
            F.lit(size), F.coalesce(F.get(start, i + 1) - at, F.lit(size)))),
        F.lit(0), lambda total, n: total + n)
    return {"windows": windows, "by_hash": ordered, "starts": starts,
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")}


def text_counts(documents: DataFrame) -> DataFrame:
    """``row`` (the document's own columns) with the counts that the rules are made of."""
    text, words, lines = F.col("text"), F.col("words"), F.col("lines")
    stop_words = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_stop_words": F.size(stop_words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
    }
    names = ["row", *counts]
    out = documents.select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"),
    ).select(
        "row", "text",
        F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD_CHARACTER)).alias("lines"),
    ).select(
        "row", *[c.cast("long").alias(k) for k, c in counts.items()],
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    last = "hashes"
    for name, step in repeated_words(F.col("hashes")).items():
        out = out.select(*names, step.alias(name))
        last = name
    return out.select(*names, last)


def compile_rules(rules: Sequence[Rule] = THRESHOLDS) -> dict[str, Column]:
    """One column per rule: whether the document keeps it. A ratio over nothing counts as 0."""
    return {
        rule.name: F.coalesce(
            F.expr(f"try_divide({', '.join(rule.ratio.split(' / '))})"), F.lit(0.0)
        ).between(rule.least, rule.most)
        for rule in rules
    }


def judge(documents: DataFrame, rules: Sequence[Rule] = THRESHOLDS) -> DataFrame:
    """``row``, the counts, ``base_failed``, ``broken_rules`` (names) and ``kept``."""
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    broken = F.array_compact(F.array(
        *[F.when(~holds, F.lit(name)) for name, holds in compile_rules(rules).items()]))
    return text_counts(documents).select(
        "*", base_failed.alias("base_failed"), broken.alias("broken_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its counts, whether it fails the base checks, and whether it is kept."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return judge(documents).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules")
