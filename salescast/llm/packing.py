"""Best-fit packing: documents as token ids, laid out in training sequences of a fixed size.

How documents are laid out depends only on how long they are. So the plan is made from a histogram,
which has at most one entry per length whatever the size of the corpus: lengths are placed from the
longest to the shortest, many at a time, into the sequences with the least room that is enough. Each
document then takes a planned slot: its rank among those of its length says which.

A document's ids are followed by an end mark. Only documents longer than a sequence are cut; all of
their pieces but the first fill a sequence of their own.

Ranks are counted without bringing the documents of a length together: every task numbers its own,
and the counts of the tasks before it are added.

Defined cases: a NULL text is empty and takes one token, the end mark. Repeated rows are packed like
any others. Names of special tokens inside a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import sys
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StructField, StructType,
)

from salescast.llm.rows import as_bytes, block_ends, read, stored
from salescast.operators.sizing import broadcast_if_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 2048
END_MARK = 0
ID_BYTES = 4
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# Words whose ids a task remembers, about 100 MB.
KNOWN_WORDS = 500_000

# How this kind of tokenizer splits texts into words before it looks for tokens in them.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_RUN = re.compile(r"[ \n]\s|\s[ \n]")


class WordEncoder:
    """Token ids of texts, from the remembered ids of their words.

    A byte-level tokenizer starts a new word at a line break or a space between other characters. So
    texts are cut there, and each different word is encoded once: all new ones in one go, parted by
    line breaks. Texts with runs of white space, or some at an end, are encoded as they are.
    """

    def __init__(self, ranks: bytes):
        from tiktoken import Encoding

        pairs = (line.split() for line in ranks.splitlines())
        self.encoding = Encoding(
            "words", pat_str=WORDS, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.line_break = self.ids("\n")
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        found = self.encoding.encode_to_numpy(text, disallowed_special=())
        return found.astype("<u4").tobytes()

    def learn(self, known: dict[str, bytes], words: set[str], before: str) -> None:
        """Add the ids of new ``words``, each of which stands after ``before``."""
        new = [word for word in words if word not in known]
        if not new:
            return
        ids = self.ids("".join(["\n" + before + word for word in new]))
        breaks = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.line_break, "<u4"))
        ends = [*(breaks[1:] * ID_BYTES).tolist(), len(ids)]
        starts = ((breaks + 1) * ID_BYTES).tolist()
        known.update(zip(new, [ids[a:b] for a, b in zip(starts, ends)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.first) + len(self.later) > KNOWN_WORDS:
            self.first, self.later = {}, {}
        cut = [None if not text or text[0].isspace() or text[-1].isspace() or SPACE_RUN.search(text)
               else [line.split(" ") for line in text.split("\n")] for text in texts]
        lines = [line for own in cut if own for line in own]
        self.learn(self.first, {line[0] for line in lines}, "")
        self.learn(self.later, set().union(*(line[1:] for line in lines)), " ")
        first, later = self.first, self.later.__getitem__
        return [self.ids(text) if own is None else self.line_break.join(
            [first[line[0]] + b"".join(map(later, line[1:])) for line in own])
            for text, own in zip(texts, cut, strict=True)]


def token_pieces(documents: DataFrame, ranks: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents: their ids, and their place among those of their length in a task.

    Columns: ``row`` (the document's own columns but ``text``), ``piece``, ``start`` (tokens before
    it), ``length``, ``ids`` (little-endian 32-bit numbers), ``task`` and ``place``.
    """
    model = documents.sparkSession.sparkContext.broadcast(ranks)
    others = [documents[f"`{c}`"] for c in documents.columns if c != "text"]
    packed = documents.select(F.struct(*others).alias("row"), "text")
    schema = StructType([
        packed.schema["row"], StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", BinaryType()),
        StructField("task", IntegerType()), StructField("place", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = WordEncoder(model.value), TaskContext.get().partitionId()
        placed = [0] * (size + 1)
        mark = struct.pack("<I", END_MARK)
        for batch in batches:
            texts = as_bytes(batch.column(1))
            begin = 0
            for end in block_ends(texts):
                found = encoder.encode(
                    texts.slice(begin, end - begin).cast(pa.string()).to_pylist())
                pieces = []
                for row, own in enumerate(found, begin):
                    own += mark
                    count = len(own) // ID_BYTES
                    cuts = [0, *range(count % size or size, count + 1, size)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        pieces.append((row, piece, a, b - a, own[a * ID_BYTES:b * ID_BYTES],
                                       task, placed[b - a]))
                        placed[b - a] += 1
                rows, *columns = zip(*pieces)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)),
                     *[pa.array(x, t) for x, t in zip(columns, [
                         pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()])]],
                    schema.fieldNames())
                begin = end

    return packed.mapInArrow(run, schema)


class Slots(NamedTuple):
    """Where the pieces of one length go whose ranks lie between ``first_rank`` and ``end_rank``.

    They fill consecutive sequences, ``per_sequence`` of them in each, from ``offset`` on.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Slots]:
    """Best-fit layout of ``counts`` (number of pieces by length), longest first.

    Sequences with equal contents are handled as one range of numbers. A length splits at most one
    range and at least halves the room of every other that it uses, so the plan has a bounded size.
    """
    plan: list[Slots] = []
    open_ranges: list[tuple[int, int, int]] = []  # (room, first sequence, number), in this order
    used = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(open_ranges, (length,))
            if at == len(open_ranges):
                number = -(-left // (size // length))
                insort(open_ranges, (size, used, number))
                used += number
            room, first, number = open_ranges.pop(at)
            each = room // length
            full = min(number, left // each)
            shares = [(full, each)]
            if full < number and left % each and left < each * number:
                shares.append((1, left % each))
            for sequences, share in shares:
                taken = sequences * share
                if taken:
                    plan.append(Slots(length, rank, rank + taken, first, share, size - room))
                    if room > share * length:
                        insort(open_ranges, (room - share * length, first, sequences))
                    rank, left = rank + taken, left - taken
                    first, number = first + sequences, number - sequences
            if number:
                insort(open_ranges, (room, first, number))
    return plan


def pack_documents(documents: DataFrame, ranks: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents (see ``token_pieces``) with ``sequence_id`` and ``offset``.

    ``ranks`` is a byte-level vocabulary as ``read_ranks`` gives it.
    """
    pieces = stored(token_pieces(documents, ranks, size), "token-pieces")
    in_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in
              in_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    before = in_task.select(
        "task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(broadcast_if_small(before), ["task", "length"]).withColumn(
        "rank", F.col("before") + F.col("place"))
    plan = documents.sparkSession.createDataFrame(
        plan_sequences(counts, size),
        "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, "
        "first_offset long")
    within = F.col("rank") - F.col("first_rank")
    # The plan depends on the histogram alone: a few thousand rows for any number of documents.
    return ranked.join(F.broadcast(plan), "length").where(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))).select(
        "row", "piece", "start", "length", "ids",
        (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + within % F.col("per_sequence") * F.col("length")).alias("offset"))


def default_tokenizer() -> str:
    """The tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_ranks(path: str) -> bytes:
    """A vocabulary file: on each line a token in base64 and its id, which is its rank in merging."""
    with open(path, "rb") as file:
        return file.read()


def packing_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per piece of a document: its size, a checksum of its ids, and its place in a sequence."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    packed = pack_documents(documents, read_ranks(tokenizer or default_tokenizer()))
    return packed.select(
        "row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset")
