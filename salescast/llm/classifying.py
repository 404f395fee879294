"""Training a text classifier on labelled documents, and scoring all documents with it."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salescast.llm.rows import as_bytes, with_results

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labelled documents to learn from: at most so many, chosen by a hash of their id, and at most so
# many bytes of text. They are the only texts that one task sees together.
TRAINING_ROWS = 8000
TRAINING_BYTES = 200_000_000


class Classifier(NamedTuple):
    weights: np.ndarray
    bias: float


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts. Without an id it belongs to none."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def train_on_labels(
    documents: DataFrame, labels: DataFrame,
    fit: Callable[[list[bytes], np.ndarray], Classifier],
) -> Classifier:
    """Fit a classifier on a bounded sample of the documents that have a ``label`` of 0 or 1."""
    chosen = (labels.where("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # The sample has a fixed size, so every task can hold it.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels, size = [], [], 0
        for batch in batches:
            for text, label in zip(as_bytes(batch.column(0)).to_pylist(),
                                   batch.column(1).to_pylist(), strict=True):
                if size + len(text) <= TRAINING_BYTES:
                    size += len(text)
                    texts.append(text)
                    labels.append(label)
        if texts:
            weights, bias = fit(texts, np.array(labels, float))
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([
                pa.array([len(weights)]), pa.array([at.astype("<i4").tobytes()]),
                pa.array([weights[at].astype("<f4").tobytes()]), pa.array([bias]),
            ], ["size", "features", "weights", "bias"])

    model = (sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")
             .select("text", F.col("label").cast("double").alias("label"))
             .mapInArrow(run, "size long, features binary, weights binary, bias double").first())
    if model is None:
        return Classifier(np.zeros(1, np.float32), 0.0)
    weights = np.zeros(model["size"], np.float32)
    weights[np.frombuffer(model["features"], "<i4")] = np.frombuffer(model["weights"], "<f4")
    return Classifier(weights, model["bias"])


def score_texts(
    documents: DataFrame, classifier: Classifier,
    score: Callable[[pa.Array, Classifier], np.ndarray],
) -> DataFrame:
    """``row`` (the document's own columns) and its ``score``. The weights have a fixed size."""
    model = documents.sparkSession.sparkContext.broadcast(tuple(classifier))
    untrained = len(classifier.weights) == 1

    def prepare():
        own = Classifier(*model.value)
        if untrained:
            return lambda texts: [np.full(len(texts), 0.5)]
        return lambda texts: [score(texts, own)]

    return with_results(documents, "text", StructType([StructField("score", DoubleType())]), prepare)
