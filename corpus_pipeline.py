"""From raw documents to token ids: the stages of the corpus pipeline, and a job that runs them.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from ``folder``. Every
stage writes its documents to the shared folder named by ``spark.checkpoint.dir`` and the next one
reads them from there, so a stage that loses executors never repeats the work of those before it.

Each stage handles rows with NULL or repeated ids, NULL and empty texts, empty tables and further
columns of any name, which it hands on; its operator's module says how.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.llm import (
    decontamination, sentencepiece_codec, simhash, substring_dedup, toxicity,
)
from salescast.llm.rows import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts. It learns from the labelled ones."""
    return toxicity.remove_toxic(docs, docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with nearly equal SimHash fingerprints."""
    return simhash.remove_near_duplicates(docs)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the long strings that occur earlier in the corpus."""
    return substring_dedup.drop_repeated_text(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their SentencePiece ids; their texts are decoded from these."""
    return sentencepiece_codec.encode_with_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("benchmark decontamination", drop_benchmark_text),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
