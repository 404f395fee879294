from __future__ import annotations

import random
import re

import pytest
from invented import sentence

from salescast.llm.decontamination import (
    find_benchmark_text, pattern_blocks, remove_contaminated,
)

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text: str | None, items: list[tuple[int, str | None]]) -> tuple[set[int], list[str]]:
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        pattern = words(item)
        size = min(10, len(pattern))
        for start in range(len(pattern) - size + 1 if size else 0):
            window = pattern[start:start + size]
            for at in range(len(own) - size + 1):
                if own[at:at + size] == window:
                    hit |= set(range(at, at + size))
                    found.add(str(item_id))
    return hit, sorted(found)


@pytest.mark.parametrize("block_patterns", [10**6, 50])  # one block; several, which cut items
def test_hits_equal_a_plain_search(spark, block_patterns):
    rng = random.Random(4)
    items = [(i, sentence(i, 25)) for i in range(8)] + [
        (8, "Kest ban"), (9, "éa"), (10, None), (11, "..."), (12, "ban ban ban ban")]
    texts = [(0, None), (1, ""), (2, "KEST, ban! ban-ban ban ban"), (3, "éa ÉA")]
    for i in range(4, 40):
        own = sentence(rng.randint(0, 7), 25).split()
        cut = rng.randint(0, 14)
        texts.append((i, f"{sentence(50 + i, 9)}. {' '.join(own[cut:cut + rng.randint(8, 13)]).upper()}; x"))
    documents = spark.createDataFrame([(*t, "e") for t in texts], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_text(documents, benchmark, block_patterns=block_patterns).collect()
    assert len(found) == len(texts)
    for row in found:
        hit, names = plain_search(row.row.text, items)
        assert row.n_words == len(words(row.row.text))
        assert {i for a, b in row.spans for i in range(a, b)} == hit
        assert row["items"] == names


def test_blocks_hold_every_pattern_once(spark):
    items = [(1, "a b c d e f g"), (2, "a"), (3, None), (4, "x y z"), (5, "p q r s")]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    blocks = list(pattern_blocks(benchmark, 3, 4))
    patterns = [[(item, tuple(words[i:i + 3])) for item, piece in block for words in [piece.split()]
                 for i in range(max(len(words) - 2, 1))] for block in blocks]
    assert [len(p) for p in patterns] == [4, 4, 1]
    assert sorted(p for block in patterns for p in block) == sorted(
        (str(item), tuple(w.encode() for w in words(text)[i:i + 3]))
        for item, text in items if text for i in range(max(len(words(text)) - 2, 1)))


def test_odd_rows(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, sentence(5, 12))], "item_id long, text string")
    kept = remove_contaminated(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.count() - 2  # both rows of one repeated document
    assert remove_contaminated(odd_documents, benchmark.limit(0)).count() == odd_documents.count()
    assert remove_contaminated(no_documents, benchmark).count() == 0
