"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

A document's fingerprint has 64 bits; each is set if it is set in more than half of the hashes of
its word shingles. Two documents are linked if their fingerprints differ in at most two bits, and
everything reachable over links is one component.

To find links without comparing all pairs, a fingerprint is cut into three segments. Two bits can
spoil at most two segments, so in some pair of segments one is equal and the other is at most one
bit off (``FAMILIES`` lists three such pairs that cover every case). The second one is decoded with
the binary Golay code to the nearby codewords: words one bit apart always share one of them. Equal
first segment and shared codeword make a key; fingerprints that share a key are compared.

A key shared by many fingerprints would need very many comparisons. Those fingerprints are linked
through the points one bit away from them instead: two fingerprints differ in at most two bits
exactly if they have such a point in common. That takes 65 rows for each, whatever their number.

Defined cases: a NULL text is empty; texts without words have fingerprint 0 and are linked like any
other. Documents with a NULL id are compared too, but don't name a component; its name is NULL if
no member has an id. Repeated documents share a fingerprint, which is compared once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salescast.llm.components import connected_components
from salescast.llm.rows import read, with_results
from salescast.storage import reliable_checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
# Fingerprints with a common key that are still compared one with another.
MOST_COMPARED = 64

# (lowest bit, length) of the segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# (segment that is equal, segment that is at most one bit off).
FAMILIES = ((0, 1), (1, 2), (2, 0))

# The binary Golay code: 23 bits, 12 of them free, generated by this polynomial.
GOLAY_GENERATOR = 0b110001110101
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def syndrome(word: int) -> int:
    """Remainder of a 23-bit word by the generator; 0 for codewords."""
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY_GENERATOR << (bit - 11)
    return word


def error_patterns() -> np.ndarray:
    """By syndrome: the changes of at most four bits that lead to a codeword, the nearest first.

    A word up to two bits from a codeword has one; one three bits away has five more at distance
    four. Absent ones are -1.
    """
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            at = syndrome(pattern)
            table[at, used[at]] = pattern
            used[at] += 1
    return table


PATTERNS = error_patterns()
HIGH_SYNDROMES = np.array([syndrome(high << 11) for high in range(4096)], np.int64)


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of up to six codewords near each 23-bit word, or -1."""
    patterns = PATTERNS[HIGH_SYNDROMES[words >> 11] ^ (words & 2047)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> 11)


def candidate_keys(fingerprints: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint, 18 columns; absent ones are -1."""
    bits = fingerprints.astype(np.uint64)
    parts = [((bits >> np.uint64(low)) & np.uint64((1 << n) - 1)).astype(np.int64)
             for low, n in SEGMENTS]
    keys = []
    for family, (equal, near) in enumerate(FAMILIES):
        codewords = nearby_codewords(parts[near])
        key = (family << 40) | (parts[equal] << 12)[:, None] | codewords
        keys.append(np.where(codewords < 0, -1, key))
    return np.hstack(keys)


def fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The SimHash fingerprint of each text."""
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        words = text.translate(LOWER).split()
        if len(words) <= shingle_words:
            if words:
                hashes.append(xxh64_intdigest(b" ".join(words), HASH_SEED))
        else:
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate(([0], ends[:-shingle_words] + 1)).tolist()
            ends = ends[shingle_words - 1:].tolist()
            hashes += [xxh64_intdigest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends, strict=True)]
        counts[row] = len(hashes)
    result = np.zeros(len(texts), np.uint64)
    starts = np.concatenate(([0], counts[:-1]))
    for row in np.flatnonzero(counts > starts):
        own = np.array(hashes[starts[row]:counts[row]], "<u8")
        result[row] = majority(own)
    return result


def majority(hashes: np.ndarray, step: int = 1 << 16) -> np.uint64:
    """The bits that are set in more than half of the hashes."""
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), step):
        part = hashes[at:at + step].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0]


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (the document's own columns) and its ``fingerprint`` as a signed 64-bit number."""
    def prepare():
        return lambda texts: [pa.array(fingerprints_of(texts, shingle_words).view(np.int64))]

    return with_results(
        documents, "text", StructType([StructField("fingerprint", LongType())]), prepare)


def with_keys(fingerprints: DataFrame) -> DataFrame:
    """(fingerprint, key) for every key of every fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            keys = candidate_keys(own)
            row, column = np.nonzero(keys >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[row]), pa.array(keys[row, column])], ["fingerprint", "key"])

    return fingerprints.select("fingerprint").mapInArrow(run, "fingerprint long, key long")


def bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def similar_fingerprints(fingerprints: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``MOST_BITS`` bits apart."""
    keys = reliable_checkpoint(with_keys(fingerprints))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    candidates = reliable_checkpoint(keys.join(shared, "key"))

    groups = candidates.where(F.col("n") <= most_compared).groupBy("key").agg(
        F.collect_list("fingerprint").alias("members"))
    compared = groups.select("members", F.explode("members").alias("a")).select(
        "a", F.explode(F.filter(
            "members", lambda b: (b > F.col("a")) & (bits_apart(b, F.col("a")) <= MOST_BITS)
        )).alias("b"))

    crowded = candidates.where(F.col("n") > most_compared).select("fingerprint").distinct()
    points = crowded.select("fingerprint", F.explode(F.array(
        F.col("fingerprint"),
        *[F.col("fingerprint").bitwiseXOR(F.lit((1 << b) - (1 << 64 if b == 63 else 0)))
          for b in range(64)])).alias("point"))
    hubs = points.groupBy("point").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n"))
    through_points = points.join(hubs.where("n > 1"), "point").where("a != fingerprint").select(
        "a", F.col("fingerprint").alias("b"))
    return compared.union(through_points).distinct()


def near_duplicate_groups(fingerprints: DataFrame) -> DataFrame:
    """(fingerprint, component): components are named by their smallest fingerprint."""
    distinct = reliable_checkpoint(fingerprints.select("fingerprint").distinct())
    linked = connected_components(similar_fingerprints(distinct))
    return distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def simhash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest document id among its near-duplicates."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    own = reliable_checkpoint(
        with_fingerprints(documents).select("row.doc_id", "fingerprint"))
    firsts = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = firsts.join(near_duplicate_groups(firsts), "fingerprint")
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    by_fingerprint = groups.join(names, "component").select("fingerprint", "component_id")
    return own.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def remove_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component: that with the smallest id, all of its columns unchanged.

    Rows with equal id and text are copies, of which one stays; a row without id stays only if
    its component has no row with one.
    """
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    text_hash = F.xxhash64("text")
    own = reliable_checkpoint(
        with_fingerprints(documents.select("doc_id", "text", text_hash.alias("text_hash")))
        .select("row.doc_id", "row.text_hash", "fingerprint"))
    firsts = own.groupBy("fingerprint").agg(F.min(order).alias("first"))
    stay = firsts.join(near_duplicate_groups(firsts), "fingerprint").groupBy("component").agg(
        F.min("first").alias("stay")).select(
        F.col("stay.doc_id").alias("stay_id"), F.col("stay.text_hash").alias("stay_hash"))
    copies = own.groupBy("doc_id", "text_hash").agg(F.count("*").alias("copies"))
    stay = reliable_checkpoint(stay.join(
        copies, stay["stay_id"].eqNullSafe(copies["doc_id"])
        & (stay["stay_hash"] == copies["text_hash"])).select("stay_id", "stay_hash", "copies"))

    def rows_of(chosen: DataFrame) -> DataFrame:
        return documents.join(
            chosen, documents["doc_id"].eqNullSafe(chosen["stay_id"])
            & (F.xxhash64(documents["text"]) == chosen["stay_hash"]), "left_semi")

    kept = rows_of(stay.where("copies = 1"))
    repeated = stay.where("copies > 1")
    if repeated.isEmpty():
        return kept
    return kept.union(rows_of(repeated).dropDuplicates(["doc_id", "text"]))
