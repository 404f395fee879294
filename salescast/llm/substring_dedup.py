"""Exact removal of repeated text: bytes covered by a long string that also starts earlier.

Every string of 100 bytes that also occurs earlier in the corpus (in a document with a smaller id,
or before in the same one) is removed, wherever it lies. The corpus never has to meet in one place:

1. Each 100-byte window picks an anchor, the 24-byte string in it with the smallest hash. Equal
   windows pick equal anchors, so only texts around equal anchors need to be compared. Neighbouring
   windows with one anchor form a passage.
2. Passages are brought together by anchor. Of passages that are equal as a whole all but the first
   are repeats. That settles copies, and leaves the edges of copied text: first passages whose
   anchor also stands in another text.
3. The bytes of those are indexed with a logarithmic family of suffix arrays
   (``suffix_index``), which finds the windows they share.
4. Each document gets its repeated windows back and drops the bytes they cover.

An anchor around which very many different texts stand (the end of a popular passage) is compared
window by window, spread over all tasks.

Defined cases: a NULL text is empty and loses nothing, like any text under 100 bytes. Documents
without id come after all others (whose ids are under 2^62), ordered by a hash of their text, and so
are documents that share an id; if the text is equal too they are one document and get the same
result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, StructField, StructType,
)

from salescast.llm.rows import (
    BLOCK_BYTES, as_bytes, block_ends, joined_bytes, merged_spans, read, stored,
)
from salescast.llm.suffix_index import SuffixFamily

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEPTH = 100
ANCHOR = 24
# Different texts around one anchor from which on they are compared window by window. One task
# holds the texts of an anchor up to there: about 10 MB.
CROWDED = 50_000
# Documents without id are numbered from here on.
UNNAMED = 1 << 62
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)

PASSAGES = "anchor long, content long, doc long, tie long, at int, windows int"


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position."""
    data = np.ascontiguousarray(data)
    count = len(data) - ANCHOR + 1
    mixed = np.zeros(count, np.uint64)
    for k, factor in zip(range(0, ANCHOR, 8), MIX):
        mixed ^= np.ndarray((count,), "<u8", data, k, (1,))
        mixed *= np.uint64(factor)
        mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(MIX[3])
    mixed ^= mixed >> np.uint64(29)
    return mixed


def smallest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = MIX[0]
    inverse = pow(base, -1, 1 << 64)
    out = []
    for factor in (base, inverse):
        steps = np.full(count, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def passages(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, first window, number of windows, anchor hash, content hash) of all passages.

    ``data`` holds texts one after another, ``offsets`` their starts and the end. Long stretches
    are worked through in blocks; a passage cut there counts as two.
    """
    up, down = powers(min(len(data), BLOCK_BYTES + DEPTH) + 1)
    for begin in range(0, len(data) - DEPTH + 1, BLOCK_BYTES):
        part = data[begin:begin + BLOCK_BYTES + DEPTH - 1]
        count = len(part) - DEPTH + 1
        at = np.arange(begin, begin + count)
        text = np.searchsorted(offsets, at, "right") - 1
        whole = at + DEPTH <= offsets[text + 1]
        hashes = anchor_hashes(part)
        places = np.arange(len(hashes), dtype=np.uint64)
        ranked = (hashes & ~np.uint64((1 << 24) - 1)) | places
        chosen = smallest_in_window(ranked, DEPTH - ANCHOR + 1) & np.uint64((1 << 24) - 1)
        cut = np.ones(count, bool)
        cut[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(cut)
        length = np.diff(np.append(first, count))
        first, length = first[whole[first]], length[whole[first]]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)])))
        content = (sums[first + length + DEPTH - ANCHOR] - sums[first]) * down[first]
        yield (text[first], first + begin - offsets[text[first]], length,
               hashes[chosen[first].astype(np.int64)], content)


def identified(documents: DataFrame) -> DataFrame:
    """``row`` with the document's place in the order of the corpus: ``doc``, then ``tie``.

    Different texts without id differ in two hashes of 126 bits together.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64(F.lit(0), "text"), 2) + F.lit(UNNAMED)
    return documents.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc"),
        F.xxhash64("text").alias("tie"),
        F.coalesce("text", F.lit("")).alias("text"))


def find_passages(texts: DataFrame) -> DataFrame:
    """Passages of all texts. A later one of equal passages close by has a NULL content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = as_bytes(batch.column(2))
            start = 0
            for end in block_ends(text):
                docs = batch.column(0).slice(start, end - start).to_numpy()
                ties = batch.column(1).slice(start, end - start).to_numpy()
                for row, at, length, anchor, content in passages(
                        *joined_bytes(text.slice(start, end - start))):
                    doc, tie = docs[row], ties[row]
                    order = np.lexsort((at, tie, doc, anchor, content))
                    same = np.zeros(len(order), bool)
                    same[1:] = ((content[order][1:] == content[order][:-1])
                                & (anchor[order][1:] == anchor[order][:-1]))
                    # A repeated row of one document stands at the same place: that's no repeat.
                    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
                    repeated = np.zeros(len(order), bool)
                    repeated[order] = same & ~((doc[first] == doc[order])
                                               & (tie[first] == tie[order])
                                               & (at[first] == at[order]))
                    # Repeats need no partner any more and are spread by document.
                    anchor = np.where(repeated, doc.astype(np.uint64), anchor)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64), mask=repeated),
                        pa.array(doc), pa.array(tie),
                        pa.array(at.astype(np.int32)), pa.array(length.astype(np.int32)),
                    ], ["anchor", "content", "doc", "tie", "at", "windows"])
                start = end

    return texts.select("doc", "tie", "text").mapInArrow(run, PASSAGES)


def settle_passages(found: DataFrame) -> DataFrame:
    """Passages that are repeats (``rivals`` 0), and first ones that others may share text with.

    ``rivals`` is the number of different texts around the passage's anchor, counted up to one
    more than ``CROWDED``. The passages of an anchor stream by in order, equal ones together, so
    no more than ``CROWDED`` of them are ever held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        counted = 0  # texts of the held anchor that were handed on, the held one among them
        for batch in chain(batches, [None]):
            columns = [] if batch is None else [
                batch.column(i).fill_null(0).to_numpy(zero_copy_only=False) for i in range(6)
            ] + [batch.column(1).is_null().to_numpy(zero_copy_only=False)]
            if held is not None:
                columns = [np.concatenate(x) for x in zip(held, columns)] if columns else held
            if not columns or not len(columns[0]):
                continue
            anchor, content, doc, tie, at, windows, settled = columns
            rows = np.arange(len(anchor))
            opens = np.concatenate(([True], anchor[1:] != anchor[:-1]))
            new = opens | np.concatenate(([True], content[1:] != content[:-1])) | settled
            new[1:] |= settled[:-1]
            first = np.maximum.accumulate(np.where(new, rows, 0))
            # A repeated row of one document stands at the same place: that's no repeat.
            repeat = settled | ~new & (
                (doc != doc[first]) | (tie != tie[first]) | (at != at[first]))
            new &= ~settled
            group = np.cumsum(opens) - 1
            texts = np.bincount(group, new).astype(np.int64)
            handed_on = np.zeros(len(rows), bool)
            if counted:
                texts[0] += counted - 1
                handed_on[0] = True
            unfinished = (group == group[-1]) & (batch is not None)
            crowded = texts[-1] > CROWDED
            ready = new & ~handed_on & (texts[group] > 1) & (~unfinished | crowded)
            keep = np.flatnonzero(unfinished & new)
            counted = int(texts[-1]) if crowded and len(keep) else 0
            held = [x[keep[-1:] if crowded else keep] for x in columns] if len(keep) else None
            out = np.flatnonzero(repeat | ready)
            rivals = np.where(repeat, 0, np.minimum(texts[group], CROWDED + 1))[out]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[out]) for x in (doc, tie, at, windows, anchor)]
                + [pa.array(rivals.astype(np.int32))],
                ["doc", "tie", "at", "windows", "anchor", "rivals"])

    return (found.repartition("anchor")
            .sortWithinPartitions("anchor", "content", "doc", "tie", "at")
            .mapInArrow(run, "doc long, tie long, at int, windows int, anchor long, rivals int"))


def edge_texts(texts: DataFrame, settled: DataFrame) -> DataFrame:
    """The bytes of the passages that have rivals, to be brought together by ``bucket``."""
    wanted = settled.where("rivals > 0").groupBy("doc", "tie").agg(
        F.collect_list(F.struct("at", "windows", "anchor", "rivals")).alias("wanted"))
    pieces = texts.select("doc", "tie", F.col("text").cast("binary").alias("text")).join(
        wanted, ["doc", "tie"]).select("doc", "tie", "text", F.explode("wanted").alias("w"))
    piece = F.substring("text", F.col("w.at") + 1, F.col("w.windows") + DEPTH - 1)
    crowded = F.col("w.rivals") > CROWDED
    cut = pieces.select(
        "doc", "tie", F.col("w.at").alias("at"), F.col("w.anchor").alias("anchor"),
        crowded.alias("crowded"), piece.alias("piece"))
    together = cut.where(~F.col("crowded")).select(
        F.col("anchor").alias("bucket"), "doc", "tie", "at", "piece")
    alone = cut.where("crowded").select(
        "doc", "tie", "at", "piece",
        F.explode(F.sequence(F.lit(0), F.octet_length("piece") - DEPTH)).alias("k"),
    ).select("doc", "tie", (F.col("at") + F.col("k")).alias("at"),
             F.substring("piece", F.col("k") + 1, F.lit(DEPTH)).alias("piece"))
    return together.union(alone.select(F.xxhash64("piece").alias("bucket"), "doc", "tie", "at", "piece"))


def shared_windows(pieces: DataFrame) -> DataFrame:
    """The windows of the pieces that occur in an earlier piece: (doc, tie, at, windows)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixFamily(DEPTH)
        for batch in batches:
            data, offsets = joined_bytes(batch.column(3))
            count = np.diff(offsets) - DEPTH + 1
            row = np.repeat(np.arange(len(count)), count)
            within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            seen = family.add(data.copy(), offsets[row] + within)
            begins = np.flatnonzero(seen & np.concatenate(
                ([True], ~seen[:-1] | (row[1:] != row[:-1]))))
            ends = np.flatnonzero(seen & np.concatenate(
                (~seen[1:] | (row[1:] != row[:-1]), [True])))
            at = batch.column(2).to_numpy()[row[begins]] + within[begins]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row[begins])),
                batch.column(1).take(pa.array(row[begins])),
                pa.array(at.astype(np.int32)),
                pa.array((ends - begins + 1).astype(np.int32)),
            ], ["doc", "tie", "at", "windows"])

    return (pieces.dropDuplicates(["bucket", "doc", "tie", "at"]).repartition("bucket")
            .sortWithinPartitions("doc", "tie", "at")
            .select("doc", "tie", "at", "piece")
            .mapInArrow(run, "doc long, tie long, at int, windows int"))


def remove_repeated_text(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``row`` (the document's own columns), the ``spans`` of bytes removed ([first, end) pairs)
    and the bytes ``kept``.

    A repeated string can begin or end inside a character. With ``whole_characters`` such a
    character is removed as a whole, so that what is kept is valid text.
    """
    texts = identified(documents.select("doc_id", "text"))
    settled = stored(settle_passages(find_passages(texts)), "repeated-passages")
    shared = shared_windows(edge_texts(texts, settled))
    repeats = settled.where("rivals = 0").select("doc", "tie", "at", "windows").union(shared)
    by_document = repeats.groupBy("doc", "tie").agg(
        F.collect_list("at").alias("at"), F.collect_list("windows").alias("windows"))
    joined = identified(documents).join(by_document, ["doc", "tie"], "left").select(
        "row", "at", "windows")
    schema = StructType([
        joined.schema["row"], StructField("spans", ArrayType(ArrayType(IntegerType()))),
        StructField("kept", BinaryType())])
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, at, windows in zip(
                    as_bytes(batch.column(0).field(place)).to_pylist(),
                    batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                own = merged_spans([
                    (a, a + n + DEPTH - 1) for a, n in zip(at or (), windows or (), strict=True)])
                if whole_characters:
                    own = merged_spans([whole(text, a, b) for a, b in own])
                ends = [0, *(b for _, b in own)]
                starts = [*(a for a, _ in own), len(text)]
                spans.append(own)
                kept.append(b"".join(text[a:b] for a, b in zip(ends, starts, strict=True)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                pa.array(kept, pa.binary())], ["row", "spans", "kept"])

    return joined.mapInArrow(run, schema)


def whole(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span widened to the borders of UTF-8 characters."""
    while start > 0 and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many are repeated in how many runs, and a digest of the rest."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return remove_repeated_text(documents).select(
        "row.doc_id", size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_text(documents: DataFrame) -> DataFrame:
    """The documents, with their own columns, without text that occurs earlier in the corpus."""
    place = {c: F.col(f"row.`{c}`") for c in documents.columns}
    place["text"] = F.when(F.col("row.text").isNotNull(), F.col("kept").cast("string"))
    return remove_repeated_text(documents, whole_characters=True).select(
        *[c.alias(name) for name, c in place.items()])
