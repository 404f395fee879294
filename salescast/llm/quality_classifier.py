"""Document quality scores from a logistic regression on hashed word n-grams.

Words are runs of letters and digits; runs of other visible characters are words too. Single words
and pairs are hashed into a fixed number of features, weighted by their share of the document. Two
more features say how much of the document's words and pairs are repetitions.

The classifier is trained on a bounded number of labelled documents; every document is scored.

Defined cases: a NULL text is empty; a text without words gets the score of the bias alone. Labels
that are NULL or belong to no document are not used. Without any usable label the score is 0.5.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.classifying import Classifier, in_fold, score_texts, train_on_labels
from salescast.llm.linear_model import SparseRows, joined, train
from salescast.llm.rows import block_ends, joined_bytes, read

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURE_BITS = 20
LEAST_SCORE = 0.3
FOLDS, HELD_OUT_FOLD = 5, 0

# 0: white space and control characters; 1: letters, digits and non-ASCII; 2: other characters.
KINDS = np.array([
    0 if b <= 32 or b == 127 else
    1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
ODD = 0x9E3779B97F4A7C15
STEP_UP, STEP_DOWN = 0x100000001B3, pow(0x100000001B3, -1, 1 << 64)


def word_features(texts: pa.Array) -> SparseRows:
    """Hashed single words and word pairs of each text."""
    data, offsets = joined_bytes(texts)
    kinds = KINDS[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kinds[1:] != kinds[:-1]
    cut[offsets] = True
    borders = np.flatnonzero(cut)
    real = kinds[borders[:-1]] > 0
    begin, end = borders[:-1][real], borders[1:][real]
    text = np.searchsorted(offsets, begin, "right") - 1

    # The hash of any stretch of bytes follows from running sums.
    powers = np.full(len(data) + 1, STEP_UP, np.uint64)
    powers[:1] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate((
        np.zeros(1, np.uint64), np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[:-1])))
    inverse = np.full(len(data) + 1, STEP_DOWN, np.uint64)
    inverse[:1] = 1
    inverse = np.cumprod(inverse, dtype=np.uint64)
    words = mixed((sums[end] - sums[begin]) * inverse[begin])
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    together = text[1:] == text[:-1]

    rows, features, values = [], [], []
    for order, (row, hashes) in enumerate(((text, words), (text[1:][together], pairs[together]))):
        bucket = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        keys, counts = np.unique((row << FEATURE_BITS) | bucket, return_counts=True)
        own = keys >> FEATURE_BITS
        total = np.bincount(own, counts, len(texts))
        length = np.sqrt(np.bincount(own, counts.astype(float) ** 2, len(texts)))
        repeated = 1 - np.bincount(own, minlength=len(texts)) / np.maximum(total, 1)
        rows += [own, np.arange(len(texts))]
        features += [keys & ((1 << FEATURE_BITS) - 1),
                     np.full(len(texts), (1 << FEATURE_BITS) + order)]
        values += [counts / length[own], repeated]
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    starts = np.searchsorted(row[order], np.arange(len(texts) + 1))
    return SparseRows(starts, np.concatenate(features)[order], np.concatenate(values)[order])


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(ODD)
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(ODD)


def fit(texts: list[bytes], labels: np.ndarray) -> Classifier:
    array, parts, start = pa.array(texts, pa.binary()), [], 0
    for end in block_ends(array):
        parts.append(word_features(array.slice(start, end - start)))
        start = end
    rows = joined(parts)
    return Classifier(*train(rows, labels, (1 << FEATURE_BITS) + 2, rate=1.0, l1=0.01, l2=0.1))


def score(texts: pa.Array, classifier: Classifier) -> np.ndarray:
    return word_features(texts).scores(classifier.weights, classifier.bias)


def score_quality(documents: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """``row`` (the document's own columns) and its quality ``score``, from 0 to 1.

    Learns from the ``training`` documents that ``labels`` (doc_id, quality) marks.
    """
    classifier = train_on_labels(
        training, labels.select("doc_id", F.col("quality").alias("label")), fit)
    return score_texts(documents, classifier, score)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score, and whether its label was kept from the training."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    labels = read(spark, folder, "labels").where(~held_out)
    return score_quality(documents, documents, labels).select(
        "row.doc_id", in_fold(F.col("row.doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
