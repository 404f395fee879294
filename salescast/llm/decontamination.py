"""Benchmark decontamination: find documents that contain passages of benchmark items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item
gives one pattern per run of ``window`` consecutive words; an item with fewer words gives one
pattern of all its words. Documents are searched with the Wu-Manber method over words: a table
indexed by a block of words tells how far the search may jump, the blocks that end and begin a
pattern select a bucket of candidates, and a direct comparison confirms each one.

The tables of one search hold a bounded number of patterns. A larger benchmark is searched for block
by block: the documents are stored once, each further block reads only their texts and keeps only its
hits. A task never holds more than one block, and the Spark driver never more than two.

Defined cases: a NULL or wordless text has no words, hits nothing and is clean; a NULL or wordless
item matches nothing; items that share an id count once; an item without id marks words as hit
but is not listed. Repeated documents are each judged alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType,
)

from salescast.llm.rows import merged_spans, read, stored, with_results

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 10
# Patterns searched for in one pass over the documents; a larger benchmark takes more passes.
BLOCK_PATTERNS = 250_000

# Lower-cases A-Z, keeps 0-9, a-z and every byte of a non-ASCII character, blanks the rest.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber tables for patterns of one length, in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(3, length)
        self.longest_jump = length - self.block + 1
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                jump = length - end
                if jump < self.jumps.get(block, self.longest_jump):
                    self.jumps[block] = jump
            ends = pattern[length - self.block:] + pattern[:self.block]
            self.buckets.setdefault(ends, []).append((pattern, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end, items) of every occurrence, from left to right."""
        length, block, jumps, far = self.length, self.block, self.jumps, self.longest_jump
        end, count = length, len(words)
        while end <= count:
            last = tuple(words[end - block:end])
            jump = jumps.get(last, far)
            if jump:
                end += jump
                continue
            start = end - length
            first = tuple(words[start:start + block])
            for pattern, items in self.buckets.get(last + first, ()):
                if tuple(words[start:end]) == pattern:
                    yield start, end, items
            end += 1


def searches_for(pieces: list[tuple[str | None, bytes]], window: int) -> list[PatternSearch]:
    """Search tables for pieces of benchmark items, one for each pattern length that occurs."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, piece in pieces:
        words = piece.split()
        length = min(window, len(words))
        for start in range(len(words) - length + 1):
            names = by_length.setdefault(length, {}).setdefault(
                tuple(words[start:start + length]), set())
            if item_id is not None:
                names.add(item_id)
    return [PatternSearch(length, patterns) for length, patterns in by_length.items()]


def pattern_blocks(
    benchmark: DataFrame, window: int, most: int,
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Pieces (item id, words) of the benchmark in blocks of at most ``most`` patterns.

    Items are read one partition at a time. An item with more patterns than a block still takes is
    cut into pieces that overlap by a word less than the window, so none of its patterns is lost.
    """
    block, room = [], most
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of((item[1] or "").encode())
        length = min(window, len(words))
        start, patterns = 0, len(words) - length + 1 if words else 0
        while start < patterns:
            end = min(start + room, patterns)
            block.append((item[0], b" ".join(words[start:end + length - 1])))
            room -= end - start
            start = end
            if not room:
                yield block
                block, room = [], most
    if block:
        yield block


FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(ArrayType(IntegerType()))),
    StructField("items", ArrayType(StringType())),
])


def search_texts(rows: DataFrame, block: Broadcast, window: int) -> DataFrame:
    """Each ``row`` with the word count of its ``text`` and the patterns of one block found in it."""
    def prepare():
        searches = searches_for(block.value, window)

        def compute(texts: pa.Array) -> list:
            counts, spans, items = [], [], []
            for text in texts.to_pylist():
                words = words_of(text)
                found = [hit for s in searches for hit in s.occurrences(words)]
                counts.append(len(words))
                spans.append(merged_spans([(a, b) for a, b, _ in found]))
                items.append(sorted(set().union(*(names for _, _, names in found))))
            return [counts, spans, items]

        return compute

    return with_results(rows, "text", FOUND, prepare)


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
    block_patterns: int = BLOCK_PATTERNS,
) -> DataFrame:
    """Each document row with its word count, hit word spans and the ids of the items found.

    Columns: ``row`` (the document's own columns), ``n_words``, ``spans`` (disjoint
    [first word, end) pairs), ``items`` (distinct ids, sorted as strings).
    """
    share = documents.sparkSession.sparkContext.broadcast
    blocks = pattern_blocks(benchmark, window, block_patterns)
    block = share(next(blocks, []))
    found = search_texts(documents, block, window)
    following = next(blocks, None)
    if following is None:
        return found

    # Stored rows keep their number, so hits of later blocks can be joined to them.
    found = stored(found.withColumn("place", F.monotonically_increasing_id()), "benchmark-search")
    block.destroy()
    texts = found.select("place", F.col("row.text").alias("text"))
    hits = found.where(F.size("spans") > 0).select("place", "spans", "items")
    for pieces in chain([following], blocks):
        block = share(pieces)
        more = search_texts(texts, block, window).where(F.size("spans") > 0)
        hits = hits.union(stored(more.select("row.place", "spans", "items"), "benchmark-search"))
        block.destroy()
    hits = hits.groupBy("place").agg(
        joined_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return found.select("place", "row", "n_words").join(hits, "place", "left").select(
        "row", "n_words",
        *(F.coalesce(c, F.array().cast(FOUND[c].dataType)).alias(c) for c in ("spans", "items")))


def joined_spans(spans):
    """Disjoint spans from spans that may overlap, as a column expression."""
    empty = F.array().cast("array<array<int>>")

    def add(done, span):
        last = F.element_at(done, -1)
        joins = (F.size(done) > 0) & (span[0] <= F.try_element_at(last, F.lit(2)))
        return F.when(
            F.size(done) == 0, F.array(span)
        ).when(
            joins,
            F.concat(F.slice(done, 1, F.size(done) - 1),
                     F.array(F.array(last[0], F.greatest(last[1], span[1])))),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and which items they are from."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(documents, read(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their own columns."""
    found = find_benchmark_text(documents, benchmark)
    return found.where(F.size("spans") == 0).select("row.*")
