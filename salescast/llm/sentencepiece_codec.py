"""SentencePiece encoding and decoding of documents, over the distinct words of many texts at once.

A text is cut into marked words: a word with the spaces before it. No piece crosses such a border,
so each distinct word is encoded once. The distinct words are sorted, which puts them in the order
of a depth-first walk through their trie; the forward scores of a common prefix are computed for
its first word and reused for all others.

A forward score says how the best encoding of a prefix ends. In a unigram model that is the piece
that gives the highest sum of scores (Viterbi). A byte-pair model merges by rank instead, and its
encoding is not the one with the best sum: there the last piece is the only one that the model's
merges leave standing beside the piece before it. Both need only the scores of shorter prefixes.

Characters outside the vocabulary are written as bytes, so decoding restores every text exactly.
A ``▁`` in a text is such a character: it doesn't turn into a space.

Defined cases: a NULL text is empty; an empty text has no pieces. Decoding a text that was NULL
gives an empty one; the document's own columns are handed on unchanged.
"""

from __future__ import annotations

import os
import re
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from salescast.llm.rows import read, with_results

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
# Words kept with their encoding in each task. A word met again after that is encoded again.
KNOWN_WORDS = 500_000
# Pairs of pieces for which it is remembered whether a byte-pair model leaves them side by side.
KNOWN_PAIRS = 500_000
# Longer runs of spaces are encoded in parts of this length.
SPACES = 256
WORDS = re.compile(r" *[^ \n]+| +|\n")


class Vocabulary(NamedTuple):
    """Pieces with a space in place of the marker: (id, score) of each; ids of the 256 bytes."""

    pieces: dict[str, tuple[int, float]]
    bytes: list[int]
    merges: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (
        model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i).replace(MARKER, " "): (i, model.get_score(i)) for i in normal}
    # Byte-pair models score their pieces by rank, in whole numbers; unigram models by likelihood.
    merges = all(score == int(score) for _, score in pieces.values())
    return Vocabulary(pieces, [i for i in ids if model.is_byte(i)], merges)


class WordEncoder:
    """Encodes sets of words, sharing the work on common prefixes.

    ``known`` holds words met lately, ``older`` those met before; a word that comes back moves to
    the front, so frequent words stay however many rare ones pass by.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary.pieces), default=1)
        self.unknown = min((s for _, s in vocabulary.pieces.values()), default=0.0) - 10
        self.written = {
            piece: np.array([i], "<i4").tobytes() for piece, (i, _) in vocabulary.pieces.items()}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Have the encodings of all these words in ``known``."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS // 2:
            self.known, self.older, new = {}, self.known, words
        again = new.intersection(self.older)
        self.known.update((word, self.older[word]) for word in again)
        new = new - again
        wide = {w for w in new if w.startswith("  ")} if self.vocabulary.merges else set()
        self.walk(sorted((new - wide) | {" " + w.lstrip(" ") for w in wide}))
        for word in wide:
            self.known[word] = self.after_spaces(word)

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its marked words, as 32-bit numbers."""
        self.learn(set().union(*texts))
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]

    def after_spaces(self, word: str) -> bytes:
        """The ids of a word after several spaces. Byte-pair models rank all runs of spaces last
        and equal, and join them from the left, once the word has taken its own space or not."""
        core = word.lstrip(" ")
        ids, spaces = self.known[" " + core], len(word) - len(core)
        single = np.array([self.vocabulary.pieces[" "][0]], "<i4").tobytes()
        if core and not ids.startswith(single):
            spaces -= 1
        else:
            ids = ids[4:]
        runs = [SPACES] * (spaces // SPACES) + [spaces % SPACES]
        parts = [part for run in runs for part in self.merge(" " * run)]
        return np.array([self.vocabulary.pieces[p][0] for p in parts], "<i4").tobytes() + ids

    def walk(self, words: list[str]) -> None:
        """Go through sorted words; ``ends[i]`` is how the encoding of the first i characters ends:
        (score, last piece, ids of that piece)."""
        ends: list[tuple[float, str, bytes]] = [(0.0, "", b"")]
        forward = self.last_standing if self.vocabulary.merges else self.best_scored
        before = ""
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del ends[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                ends.append(forward(word, end, ends))
            ids, at = [], len(word)
            while at:
                _, piece, own = ends[at]
                ids.append(own)
                at -= len(piece)
            self.known[word] = b"".join(reversed(ids))
            before = word

    def last_standing(self, word: str, end: int, ends: list) -> tuple[float, str, bytes]:
        """The only last piece that a byte-pair model's merges leave beside the one before it."""
        written, neighbours = self.written, self.neighbours
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            piece = word[start:end]
            ids = written.get(piece)
            if ids is None:
                if start < end - 1:
                    continue
                ids = self.as_bytes(piece)
            last = ends[start][1]
            if last:
                stands = neighbours.get((last, piece))
                if not (self.stand(last, piece) if stands is None else stands):
                    continue
            return 0.0, piece, ids
        raise AssertionError(f"no encoding of {word[:end]!r}")

    def best_scored(self, word: str, end: int, ends: list) -> tuple[float, str, bytes]:
        """The last piece with the best sum of scores, as a unigram model wants it."""
        best = None
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            piece = word[start:end]
            found = self.vocabulary.pieces.get(piece)
            if found is None and start < end - 1:
                continue
            score = ends[start][0] + (found[1] if found else self.unknown)
            if best is None or score > best[0]:
                best = score, piece, self.written[piece] if found else self.as_bytes(piece)
        return best

    def as_bytes(self, character: str) -> bytes:
        """The ids of a character outside the vocabulary: those of its bytes."""
        return np.array([self.vocabulary.bytes[b] for b in character.encode()], "<i4").tobytes()

    def stand(self, left: str, right: str) -> bool:
        """Whether the model's merges leave these two pieces side by side."""
        key = (left, right)
        if len(self.neighbours) >= KNOWN_PAIRS:
            self.neighbours.clear()
        self.neighbours[key] = self.merge(left + right) == [left, right]
        return self.neighbours[key]

    def merge(self, text: str) -> list[str]:
        """Join the neighbours whose joint piece ranks highest, until none is left."""
        parts, pieces = list(text), self.vocabulary.pieces
        while True:
            ranked = [(-pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in pieces]
            if not ranked:
                return parts
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]


PIECES = StructType([StructField("piece_ids", ArrayType(IntegerType()))])


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``row`` (the document's own columns) and its ``piece_ids``."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def prepare():
        encoder = WordEncoder(Vocabulary(*shared.value))

        def compute(texts: pa.Array) -> list:
            encoded = encoder.encode([
                WORDS.findall(" " + text.decode()) if text else [] for text in texts.to_pylist()])
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            return [pa.ListArray.from_arrays(
                pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(encoded), "<i4")))]

        return compute

    return with_results(documents, "text", PIECES, prepare)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of ``encoded`` with the text that their ``piece_ids`` stand for, as ``decoded``."""
    table = {i: piece.encode() for piece, (i, _) in vocabulary.pieces.items()}
    table |= {i: bytes([b]) for b, i in enumerate(vocabulary.bytes)}
    shared = encoded.sparkSession.sparkContext.broadcast(table)
    place = encoded.columns.index("piece_ids")
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])
    names = schema.names

    def run(batches):
        known = shared.value
        for batch in batches:
            ids = batch.column(place)
            offsets = ids.offsets.to_numpy()
            texts = [
                b"".join(map(known.__getitem__, ids.values[a:b].to_numpy().tolist()))[1:].decode()
                for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return encoded.mapInArrow(run, schema)


def default_model() -> str:
    """The model file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def piece_report(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Per document: its piece ids, their number, digests of the ids and of the text decoded from
    them, and whether that is the document's own text."""
    vocabulary = load_vocabulary(model or default_model())
    documents = read(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_documents(encode_documents(documents, vocabulary), vocabulary)
    return decoded.select(
        "row.doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"),
        F.xxhash64("piece_ids").alias("pieces_hash"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.coalesce("row.text", F.lit(""))).alias("restored"))


def encode_with_pieces(documents: DataFrame, model: str | None = None) -> DataFrame:
    """The documents with their own columns and ``piece_ids``, checked by decoding them.

    A column of that name is replaced.
    """
    vocabulary = load_vocabulary(model or default_model())
    decoded = decode_documents(encode_documents(documents, vocabulary), vocabulary)
    own = [F.col(f"row.`{c}`").alias(c) for c in documents.columns if c not in ("text", "piece_ids")]
    text = F.when(F.col("row.text").isNotNull(), F.col("decoded")).alias("text")
    return decoded.select(*own, text, "piece_ids")
