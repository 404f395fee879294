"""Scoring forecast requests continuously as they arrive, once per request id."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from salescast.operators.requests import HistoryIndex
from salescast.plans.serving import answers_table, score_requests
from salescast.storage import join_path
from salescast.streaming import sink
from salescast.streaming.sources import request_stream


class StreamingRequestScoring:
    """Answers each request id once; a retry that arrives later adds nothing.

    The table of answers holds each request id once, so the stream needs no state of its own: what a
    retry, or a micro-batch repeated after a stop, would add is there already. Requests are scored
    by the model against history lookup tables, which the first run builds from the daily series and
    later runs of the same job use again.
    """

    def __init__(self, spark: SparkSession, root: str, series: DataFrame, model: PipelineModel):
        self.spark = spark
        self.answers = answers_table(spark, root)
        self.checkpoint = join_path(root, "_progress", "answers")
        self.series = series
        self.model = model

    @cached_property
    def history(self) -> HistoryIndex:
        return HistoryIndex.build(self.series)

    def run(self, request_folder: str):
        history = self.history

        def answer(batch: DataFrame, batch_id: int) -> None:
            self.answers.append(score_requests(batch, history, self.model))

        return sink.run_available(request_stream(self.spark, request_folder), self.checkpoint, answer)

    def read(self) -> DataFrame:
        return self.answers.read()
