"""Toxicity scores from a linear classifier on character n-grams.

Lower-cased texts are cut into runs of ``ORDERS`` characters, white space counting as one
character, and hashed into a fixed number of features. A feature's value is the logarithm of how
much more often toxic training documents contain it than others (the naive Bayes log-count ratio),
so the classifier starts from the evidence of each n-gram alone and learns how to weigh it.

Defined cases: a NULL text is empty; a text without any n-gram gets the score of the bias alone.
Labels that are NULL or belong to no document are not used. Without any usable label the score is
0.5.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.classifying import (
    Classifier, in_fold, score_texts, train_on_labels,
)
from salescast.llm.linear_model import SparseRows, train
from salescast.llm.rows import read

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDS, HELD_OUT_FOLD = 3, 1
LEAST_SCORE = 0.7
FEATURE_BITS = 21
ORDERS = (4, 5, 6, 7)
# Documents added to those with an n-gram, as if neither class preferred it.
SMOOTHING = 5.0
# Only n-grams with at least this log-count ratio take part. Those that speak against toxicity are
# left out: a long text has so many that they would drown an insult.
LEAST_RATIO = 1.5
# Parts of the training texts that are scored in turn to find the limit.
CALIBRATION_PARTS = 5
# False alarms that weigh as much as one missed text.
MISS_COST = 2
ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def ngram_buckets(text: bytes, known: np.ndarray | None = None) -> np.ndarray:
    """The features that occur in a text, each once, in ascending order; only ``known`` ones."""
    plain = " " + " ".join(text.decode("utf-8", "ignore").lower().split()) + " "
    codes = np.frombuffer(plain.encode("utf-32-le"), "<u4").astype(np.uint64)
    found, hashes = [], codes * np.uint64(ODD[0])
    for order in range(2, ORDERS[-1] + 1):
        if len(codes) < order:
            break
        hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(32))) * np.uint64(ODD[1])
        hashes = hashes + codes[order - 1:] * np.uint64(ODD[0])
        if order in ORDERS:
            bucket = ((hashes * np.uint64(ODD[1])) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            found.append(bucket if known is None else bucket[known[bucket]])
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The naive Bayes log-count ratio of each feature; 0 for those that take no part."""
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for own, label in zip(rows, labels, strict=True):
        counts[int(label), own] += 1
    number = np.bincount(labels.astype(int), minlength=2)
    # Spread over the classes by their size, so that an n-gram never seen has the ratio 0.
    added = SMOOTHING * number / max(number.sum(), 1)
    shares = (counts + added[:, None]) / np.maximum(number + added, 1)[:, None]
    ratios = np.log(shares[1]) - np.log(shares[0])
    return np.where(ratios < LEAST_RATIO, 0.0, ratios)


def sparse(rows: list[np.ndarray]) -> SparseRows:
    """Rows of features that each count once."""
    starts = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int64)
    features = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return SparseRows(starts, features, np.ones(len(features)))


def fitted(rows: list[np.ndarray], labels: np.ndarray) -> Classifier:
    """A classifier of rows of n-grams. Scaling an n-gram by its ratio is part of its weight."""
    ratios = log_count_ratios(rows, labels)
    scaled = sparse([own[ratios[own] != 0] for own in rows])
    scaled = scaled._replace(values=ratios[scaled.features])
    weights, bias = train(scaled, labels, len(ratios), passes=8, rate=0.3, l1=0.0, l2=0.1)
    return Classifier((weights * ratios).astype(np.float32), bias)


def best_limit(evidence: np.ndarray, labels: np.ndarray) -> float:
    """The evidence from which on a text is best called toxic, half-way between two texts."""
    order = np.argsort(evidence)
    evidence, toxic = evidence[order], labels[order] == 1
    missed, alarms = np.cumsum(toxic), np.cumsum(~toxic[::-1])[::-1]
    cost = MISS_COST * missed[:-1] + alarms[1:]
    best = np.flatnonzero(cost == cost.min())
    at = best[np.argmax(evidence[best + 1] - evidence[best])]
    return (evidence[at] + evidence[at + 1]) / 2


def fit(texts: list[bytes], labels: np.ndarray) -> Classifier:
    """A classifier whose ``LEAST_SCORE`` stands for the limit that is best for unseen texts.

    Each part of the training texts is scored by a classifier of the others to find that limit.
    """
    rows = [ngram_buckets(text).astype(np.int32) for text in texts]
    classifier = fitted(rows, labels)
    if np.bincount(labels.astype(int), minlength=2).min() < CALIBRATION_PARTS:
        return classifier
    evidence, part = np.zeros(len(rows)), np.arange(len(rows)) % CALIBRATION_PARTS
    for own in range(CALIBRATION_PARTS):
        others = fitted([rows[i] for i in np.flatnonzero(part != own)], labels[part != own])
        scores = sparse([rows[i] for i in np.flatnonzero(part == own)]).scores(*others)
        evidence[part == own] = np.log(scores / (1 - scores))
    shift = np.log(LEAST_SCORE / (1 - LEAST_SCORE)) - best_limit(evidence, labels)
    return classifier._replace(bias=classifier.bias + float(shift))


def score(texts: pa.Array, classifier: Classifier) -> np.ndarray:
    """Scores from 0 to 1; from ``LEAST_SCORE`` on, a text counts as toxic."""
    known = classifier.weights != 0
    rows = [ngram_buckets(text, known) for text in texts.to_pylist()]
    return sparse(rows).scores(classifier.weights, classifier.bias)


def score_toxicity(documents: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """``row`` (the document's own columns) and its toxicity ``score``, from 0 to 1.

    Learns from the ``training`` documents that ``labels`` (doc_id, toxic) marks.
    """
    classifier = train_on_labels(training, labels.select("doc_id", F.col("toxic").alias("label")), fit)
    return score_texts(documents, classifier, score)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score, and whether its label was kept from the training."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    labels = read(spark, folder, "labels").where(~held_out)
    return score_toxicity(documents, documents, labels).select(
        "row.doc_id", in_fold(F.col("row.doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def remove_toxic(documents: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score under ``LEAST_SCORE``, with their own columns."""
    return score_toxicity(documents, training, labels).where(
        F.col("score") < LEAST_SCORE).select("row.*")
