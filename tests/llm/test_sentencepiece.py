from __future__ import annotations

import math
import os
import random
import tracemalloc
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from salescast.llm.sentencepiece_codec import (
    WORDS, Vocabulary, WordEncoder, decode_documents, default_model, encode_documents,
    encode_with_pieces, load_vocabulary, piece_report,
)

needs_model = pytest.mark.skipif(
    not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizers")


def encode(encoder: WordEncoder, text: str) -> list[int]:
    return np.frombuffer(encoder.encode([WORDS.findall(" " + text)])[0], "<i4").tolist() if text else []


@needs_model
def test_ids_equal_those_of_the_library():
    vocabulary = load_vocabulary(default_model())
    library = SentencePieceProcessor(model_file=default_model())
    encoder, rng, pieces = WordEncoder(vocabulary), random.Random(2), list(vocabulary.pieces)
    for i in range(3000):
        if i % 2:
            text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 8)))
        else:
            text = "".join(rng.choice(" \n\tabe é中😀") for _ in range(rng.randint(0, 30)))
        assert encode(encoder, text) == library.encode(text)


def test_unigram_encodings_have_the_best_score():
    rng = random.Random(3)
    pieces = {c: (i, -3.0 - i / 7) for i, c in enumerate(" abc")}
    while len(pieces) < 30:
        piece = "".join(rng.choice("abc") for _ in range(rng.randint(2, 4)))
        pieces.setdefault(piece, (len(pieces), -rng.uniform(2, 9)))
    encoder = WordEncoder(Vocabulary(pieces, list(range(100, 356)), False))
    scores = {i: s for i, s in pieces.values()}

    @cache
    def best(text: str) -> float:
        return max((pieces[text[:n]][1] + best(text[n:]) for n in range(1, 5)
                    if len(text) >= n and text[:n] in pieces), default=0.0)

    words = [" " + "".join(rng.choice("abc") for _ in range(rng.randint(1, 12))) for _ in range(300)]
    encoder.learn(set(words))
    for word in words:
        ids = np.frombuffer(encoder.known[word], "<i4")
        assert math.isclose(sum(scores[i] for i in ids), best(word))


@pytest.mark.parametrize("merges", [True, False])
def test_memory_grows_with_the_length_of_a_word(merges):
    pieces = {" ": (0, -9.0), "a": (1, -8.0), "b": (2, -7.0), "ab": (3, -1.0)}
    encoder = WordEncoder(Vocabulary(pieces, list(range(100, 356)), merges))
    tracemalloc.start()
    try:
        ids = encode(encoder, "abb" * 33_333 + "a")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ids == [0, *[3, 2] * 33_333, 1]
    assert peak < 100_000_000


@needs_model
def test_decoding_restores_odd_texts(odd_documents, no_documents):
    vocabulary = load_vocabulary(default_model())
    decoded = decode_documents(encode_documents(odd_documents, vocabulary), vocabulary).collect()
    assert len(decoded) == odd_documents.count()
    assert all(r.decoded == (r.row.text or "") for r in decoded)
    encoded = encode_with_pieces(odd_documents)
    assert sorted(encoded.columns) == sorted(odd_documents.columns)
    assert encoded.exceptAll(encoded.where("text IS NULL OR size(piece_ids) > 0 OR text = ''")).isEmpty()
    assert encode_with_pieces(no_documents).count() == 0


@needs_model
def test_report_holds_the_ids(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    library = SentencePieceProcessor(model_file=default_model())
    # A "▁" in a text, as in the next document, is kept here but is a space to the library.
    texts = {r.doc_id: r.text or "" for r in odd_documents.where("doc_id < 7").collect()}
    found = piece_report(spark, str(tmp_path)).where("doc_id < 7").collect()
    assert {r.doc_id: r.piece_ids for r in found} == {
        i: library.encode(text) for i, text in texts.items()}
