"""Fill-in-the-middle examples: a document's lines cut in three, with the middle moved to the end.

A language model trained on such texts learns to complete a gap from what stands on both sides of
it. Where a document is cut, and in which order its parts follow each other, is drawn from a hash of
its id, so a rerun gives the same examples. Whole batches of documents are cut at once with Arrow's
compute functions: lines lie in one flat array, each with its document and its place in it.

Defined cases: a NULL text is empty; an empty text, and one that holds a marker already, stays as it
is. A NULL id counts as an empty one. Documents with equal ids are cut at the same draws.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salescast.llm.rows import as_bytes, block_ends, read

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Markers of the parts. Each opens with a character that isn't in the rest of a marker, so cut text
# beside one can't form another.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Draws(NamedTuple):
    """How documents are cut: the seed, and shares in percent."""

    seed: int = 7
    cut: int = 100  # documents that are cut at all
    suffix_first: int = 50  # of these, the ones that begin with their suffix


RESULTS = [
    StructField("n_lines", LongType()), StructField("form", StringType()),
    StructField("output", StringType()), StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()),
]


def drawn(doc_id: Column, seed: int, number: int) -> Column:
    """The draw with this number (from 0 to 7) of a document: 32 bits of a hash of its id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    digits = F.substring(F.sha2(name, 256), 8 * number + 1, 8)
    return F.conv(digits, 16, 10).cast("long")


class Lines(NamedTuple):
    """The lines of many texts one after another, each with its text and its place in it."""

    values: pa.Array
    text: np.ndarray
    place: np.ndarray
    counts: np.ndarray

    def joined(self, wanted: np.ndarray) -> pa.Array:
        """The wanted lines of each text as one string."""
        ends = np.cumsum(np.bincount(self.text[wanted], minlength=len(self.counts)))
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], ends)), pa.int32()), self.values.filter(pa.array(wanted)))
        return pc.binary_join(lists, "")


def lines_of(texts: pa.Array) -> Lines:
    """Texts cut after each line break. An empty text has no lines."""
    pieces = pc.split_pattern(texts, "\n")
    flat = pc.list_flatten(pieces)
    text = pc.list_parent_indices(pieces).to_numpy()
    sizes = pc.list_value_length(pieces).to_numpy()
    place = np.arange(len(flat)) - (np.cumsum(sizes) - sizes)[text]
    last = place == sizes[text] - 1
    ends = pc.if_else(pa.array(last), "", "\n")
    # After a final line break there is no further line.
    real = ~last | pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    values = pc.binary_join_element_wise(flat, ends, "").filter(pa.array(real))
    return Lines(values, text[real], place[real], np.bincount(text[real], minlength=len(texts)))


def cut_texts(texts: pa.Array, draws: list[np.ndarray], shares: Draws) -> list[pa.Array]:
    """The result columns for texts with four draws each."""
    lines = lines_of(texts)
    cuts = [draw % (lines.counts + 1) for draw in draws[:2]]
    begin, end = np.minimum(*cuts)[lines.text], np.maximum(*cuts)[lines.text]
    prefix = lines.joined(lines.place < begin)
    middle = lines.joined((lines.place >= begin) & (lines.place < end))
    suffix = lines.joined(lines.place >= end)

    whole = (lines.counts == 0) | (draws[2] % 100 >= shares.cut)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        whole |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
    whole = pa.array(whole)
    turned = pa.array(draws[3] % 100 < shares.suffix_first)
    output = pc.if_else(
        turned,
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""))
    nothing = pa.scalar(None, pa.int64())
    return [
        pa.array(lines.counts, pa.int64()),
        pc.if_else(whole, "plain", pc.if_else(turned, "spm", "psm")),
        pc.if_else(whole, texts, output),
        *[pc.if_else(whole, nothing, pc.utf8_length(part).cast(pa.int64()))
          for part in (prefix, middle)]]


def fill_in_middle(documents: DataFrame, shares: Draws = Draws()) -> DataFrame:
    """``row`` (the document's own columns), its ``n_lines``, ``form`` and ``output``.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain (the text as it
    was). ``prefix_chars`` and ``middle_chars`` are the sizes of these parts, NULL if plain.
    """
    packed = documents.select(
        F.struct("*").alias("row"), F.col("text"),
        *[drawn(F.col("doc_id"), shares.seed, i).alias(f"draw_{i}") for i in range(4)])
    schema = StructType([packed.schema["row"], *RESULTS])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(1)).cast(pa.string())
            start = 0
            for end in block_ends(texts):
                part = batch.slice(start, end - start)
                draws = [part.column(i).to_numpy() for i in range(2, 6)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *cut_texts(texts.slice(start, end - start), draws, shares)],
                    names)
                start = end

    return packed.mapInArrow(run, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The document's text, put together again from an example and its form."""
    def between(opening: str, closing: str | None) -> Column:
        rest = F.split_part(output, F.lit(opening), F.lit(2))
        return rest if closing is None else F.split_part(rest, F.lit(closing), F.lit(1))

    return (
        F.when(form == "psm", F.concat(
            between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(
            between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
        .otherwise(output))


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how it was cut, and digests of the example and of the text restored from it."""
    examples = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return examples.select(
        "row.doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
