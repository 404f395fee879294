from __future__ import annotations

import random

import pytest
from invented import sentence
from pyspark.sql import functions as F

from salescast.llm.quality_classifier import score_quality
from salescast.llm.toxicity import LEAST_SCORE, remove_toxic, score_toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    """Made up for the test: every fourth text holds an invented insult, every fifth is shouted."""
    rng, rows = random.Random(1), []
    for i in range(400):
        text = sentence(i, rng.randint(20, 80)).split()
        if i % 4 == 0:
            text.insert(rng.randint(0, len(text)), "grumblefoot" + rng.choice(["", "s", "ed"]))
        text = " ".join(text)
        rows.append((i, text.upper().replace(" ", "!! ") if i % 5 == 0 else text))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = documents.select(
        "doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"),
        (F.col("doc_id") % 5 != 0).cast("int").alias("quality")).where("doc_id < 250")
    return documents, labels


@pytest.mark.parametrize("score, label, limit", [
    (score_toxicity, "doc_id % 4 = 0", LEAST_SCORE), (score_quality, "doc_id % 5 != 0", 0.3)])
def test_held_out_accuracy(corpus, score, label, limit):
    documents, labels = corpus
    held_out = score(documents, documents, labels).where("row.doc_id >= 250").select("row.*", "score")
    right = held_out.where(F.expr(label) == (F.col("score") >= limit)).count()
    assert right >= 0.95 * 150


@pytest.mark.parametrize("score, label", [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_odd_rows_and_labels(spark, corpus, odd_documents, no_documents, score, label):
    documents, labels = corpus
    more = spark.createDataFrame([(1, None), (None, 1), (999, 1)], f"doc_id long, {label} int")
    labels = labels.select("doc_id", label).union(more)
    rows = score(odd_documents, documents, labels).collect()
    assert len(rows) == odd_documents.count()
    assert all(0 <= r.score <= 1 for r in rows)
    assert score(no_documents, documents, labels).count() == 0
    unlabelled = score(odd_documents, documents, labels.limit(0))
    assert {r.score for r in unlabelled.select("score").collect()} == {0.5}


def test_toxic_documents_go(corpus):
    documents, labels = corpus
    kept = {r.doc_id for r in remove_toxic(documents, documents, labels).collect()}
    assert len([i for i in range(400) if i % 4 and i not in kept]) <= 8
    assert len([i for i in range(400) if i % 4 == 0 and i in kept]) <= 8
