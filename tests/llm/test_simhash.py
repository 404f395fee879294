from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from salescast.llm import simhash
from salescast.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().translate(simhash.LOWER).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int]) -> dict[int, int]:
    names = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2 and names[a] < names[b]:
                    names[b], changed = names[a], True
    return names


def near_fingerprints(seed: int) -> list[int]:
    """Chains of fingerprints one to three bits apart, and single ones."""
    rng, values = random.Random(seed), []
    for _ in range(12):
        value = rng.getrandbits(63)
        for _ in range(rng.randint(1, 12)):
            values.append(value)
            for bit in rng.sample(range(63), rng.randint(1, 3)):
                value ^= 1 << bit
    return sorted(set(values))


def test_fingerprints_of_odd_rows(odd_documents):
    for row in simhash.with_fingerprints(odd_documents).collect():
        assert row.fingerprint % (1 << 64) == plain_fingerprint(row.row.text)


@pytest.mark.parametrize("bits", [1, 2])
def test_close_fingerprints_share_a_key(bits):
    rng = np.random.default_rng(bits)
    one = rng.integers(0, 1 << 63, 2000).astype(np.uint64)
    other = one.copy()
    for row in range(len(one)):
        for bit in rng.choice(64, bits, replace=False):
            other[row] ^= np.uint64(1) << np.uint64(bit)
    for a, b in zip(simhash.candidate_keys(one), simhash.candidate_keys(other), strict=True):
        assert set(a) & set(b) - {-1}


@pytest.mark.parametrize("most_compared", [64, 1])
def test_components_equal_comparing_all_pairs(spark, most_compared):
    values = near_fingerprints(3)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.similar_fingerprints(frame, most_compared)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == plain_components(values)


def test_one_document_of_each_group_stays(spark, odd_documents, no_documents):
    kept = simhash.remove_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) or ids.count(8) == 2  # two texts share the id 8
    assert {1, 2, 5} <= set(ids) and not {3, 4, 6} & set(ids)
    assert ids.count(None) == 1
    assert simhash.remove_near_duplicates(no_documents).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {r.component for r in connected_components(links).collect()} == {0}
