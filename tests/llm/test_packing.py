from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frames import data_dir
from salescast.llm import packing


@pytest.fixture(scope="module")
def ranks():
    return packing.read_ranks(packing.default_tokenizer())


@pytest.fixture(scope="module")
def whole_texts():
    """The same vocabulary in another library, which encodes texts as a whole."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_words_give_the_ids_of_whole_texts(ranks, whole_texts):
    encoder = packing.WordEncoder(ranks)
    letters = st.sampled_from([*" \t\n\r\x1c\x85  'sé1a,.", "  ", " a", "'ll", "中", "<|endoftext|>"])

    @settings(max_examples=400, deadline=None)
    @given(st.lists(letters, max_size=12).map("".join))
    def same(text):
        ids = encoder.encode([text])[0]
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == whole_texts(text)

    same()


@pytest.mark.parametrize("seed", range(6))
def test_plan_fills_sequences_without_gaps(seed):
    rng, size = random.Random(seed), 64
    counts = {length: rng.choice([1, 2, 7, 500]) for length in rng.sample(range(1, size + 1), 20)}
    placed, taken = defaultdict(list), Counter()
    for s in packing.plan_sequences(counts, size):
        assert s.first_rank == taken[s.length]
        for i in range(s.end_rank - s.first_rank):
            sequence, at = divmod(i, s.per_sequence)
            placed[s.first_sequence + sequence].append((s.offset + at * s.length, s.length))
        taken[s.length] = s.end_rank
    assert taken == counts
    for pieces in placed.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    assert sorted(placed) == list(range(len(placed)))
    assert len(placed) <= plain_best_fit(counts, size)


def plain_best_fit(counts: dict[int, int], size: int) -> int:
    """The number of sequences if pieces are placed one by one."""
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting)[1]] -= length
            else:
                rooms.append(size - length)
    return len(rooms)


def test_plan_doesnt_grow_with_the_number_of_documents():
    few = packing.plan_sequences({n: 10 + n % 7 for n in range(1, 2049)})
    many = packing.plan_sequences({n: 10_000_000 + n % 7 for n in range(1, 2049)})
    assert max(len(few), len(many)) < 20_000


def check(packed, texts: list[str], encode, size: int):
    """Every document is there once, in pieces of the right size, and no sequence has a gap."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed.collect():
        pieces[(row.row.doc_id, row.row.copy)].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert len(pieces) == len(texts)
    for (_, copy), own in pieces.items():
        ids = [*encode(texts[copy]), packing.END_MARK]
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == size for r in own[1:])
        assert b"".join(r.ids for r in own) == struct.pack(f"<{len(ids)}I", *ids)
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert len(own) == -(-len(ids) // size)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_odd_and_empty_tables(spark, odd_documents, no_documents, ranks, whole_texts):
    rows = odd_documents.collect()
    texts = [r.text or "" for r in rows]
    numbered = spark.createDataFrame(
        [(r.doc_id, r.text, i, "x", None) for i, r in enumerate(rows)],
        "doc_id long, text string, copy int, length string, task int").repartition(4)
    packed = packing.pack_documents(numbered, ranks, 100)
    total = sum(len(whole_texts(t)) + 1 for t in texts)
    assert check(packed, texts, whole_texts, 100) <= total // 100 + 2
    assert packing.pack_documents(no_documents, ranks).count() == 0


def test_report_over_stored_documents(spark, whole_texts):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in
             spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = packing.packing_report(spark, folder).collect()
    for row in rows:
        ids = [*whole_texts(texts[row.doc_id]), packing.END_MARK][row.start:row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
    assert {r.doc_id for r in rows} == set(texts)
