from __future__ import annotations

import random

import numpy as np
import pytest
from invented import sentence
from pyspark.sql import functions as F

from salescast.llm import substring_dedup
from salescast.llm.suffix_index import SuffixFamily


def plain_removal(texts: list[tuple[int, str | None]]) -> dict[int, bytes]:
    """Remove every byte under a 100-byte string met before, by keeping all strings in a set."""
    seen, kept = set(), {}
    for doc_id, text in sorted(texts, key=lambda t: t[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in seen:
                covered[at:at + 100] = b"\1" * 100
            seen.add(string)
        kept[doc_id] = bytes(b for b, c in zip(data, covered, strict=True) if not c)
    return kept


def copied_texts(seed: int) -> list[tuple[int, str | None]]:
    """Texts with shared passages, some around the length that counts, and periodic ones."""
    rng = random.Random(seed)
    shared = [sentence(100 + i, rng.randint(12, 60)) for i in range(6)]
    texts: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "é" * 130), (3, "ab" * 200), (4, "a" * 99)]
    for i in range(5, 60):
        parts = [sentence(1000 + i, rng.randint(0, 40))]
        for passage in rng.sample(shared, 2):
            parts += [passage[rng.randint(0, 9):], sentence(2000 + i, rng.randint(0, 5))]
        texts.append((i, "|".join(parts)))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("crowded", [50_000, 2])
def test_kept_bytes_equal_a_plain_search(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    texts = copied_texts(5)
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    found = {r.row.doc_id: bytes(r.kept)
             for r in substring_dedup.remove_repeated_text(documents).collect()}
    assert found == plain_removal(texts)


def test_documents_without_id_keep_their_own_text(spark):
    """Made up for the test: two different texts whose hashes agree in their last 31 bits."""
    copied = sentence(1, 60)
    first, second = (f"{copied} own text {n}" for n in agreeing_numbers(spark, copied))
    documents = spark.createDataFrame([(None, first), (None, second)], "doc_id long, text string")
    kept = sorted(len(r.kept) for r in substring_dedup.remove_repeated_text(documents).collect())
    plain = plain_removal([(0, first), (1, second)])
    other = plain_removal([(0, second), (1, first)])
    assert kept in (sorted(map(len, plain.values())), sorted(map(len, other.values())))


def agreeing_numbers(spark, copied: str) -> tuple[int, int]:
    text = F.concat(F.lit(f"{copied} own text "), F.col("id").cast("string"))
    row = spark.range(300_000).groupBy(F.xxhash64(text).bitwiseAND(0x7FFFFFFF).alias("h")).agg(
        F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").first()
    return row.a, row.b


def test_blocks_cut_through_long_texts(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 500)
    texts = [(1, sentence(1, 900)), (2, sentence(2, 100) + sentence(1, 900)[333:4000])]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.row.doc_id: bytes(r.kept)
             for r in substring_dedup.remove_repeated_text(documents).collect()}
    assert found == plain_removal(texts)


def test_odd_rows(odd_documents, no_documents):
    cleaned = substring_dedup.drop_repeated_text(odd_documents)
    assert cleaned.columns == odd_documents.columns
    rows = cleaned.collect()
    assert len(rows) == odd_documents.count()
    texts = {}
    for row in rows:
        texts.setdefault(row.doc_id, []).append(row.text)
    assert texts[2] == [None] and texts[3] == [""]
    assert texts[6] == [""] and texts[1] != [""]
    # Repeated rows are one document; both keep its text. Rows without id come last.
    assert texts[8][0] and sorted(map(bool, texts[8])) == [True] * 3
    assert "\ufffd" not in "".join(t for own in texts.values() for t in own if t)
    assert substring_dedup.drop_repeated_text(no_documents).count() == 0


def test_family_stays_logarithmic_and_finds_earlier_strings():
    rng = np.random.default_rng(0)
    family, seen = SuffixFamily(4), set()
    for _ in range(60):
        text = rng.integers(0, 6, 40).astype(np.uint8)
        starts = np.arange(37)
        found = family.add(text, starts)
        for start in starts:
            string = text[start:start + 4].tobytes()
            assert found[start] == (string in seen)
            seen.add(string)
    sizes = [len(level.starts) for level in family.levels]
    assert sum(sizes) == len(seen)
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
