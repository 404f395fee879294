"""Serving queries: features and checks of forecast requests, and scoring them in bulk."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators import requests as req
from salescast.plans.forecasting import sales_series
from salescast.plans.modeling import latest_model
from salescast.sources.keyed import KeyedTable
from salescast.sources.tables import read_table
from salescast.storage import join_path, new_run_folder

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("county", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


def score_requests(requests: DataFrame, history: DataFrame | req.HistoryIndex,
                   model: PipelineModel) -> DataFrame:
    """``(request_id, county, forecast_date, forecast, error)``, one row per distinct request.

    Requests without an error are scored by ``model``; the others keep a NULL forecast. The
    two groups are scored and passed through separately and unioned, with no join back.
    """
    rows = req.scoring_rows(requests, history)
    valid = rows.where(F.col("error").isNull())
    scored = model.transform(valid).select(
        "request_id", "county", "forecast_date", F.col("prediction").alias("forecast"), "error"
    )
    rejected = rows.where(F.col("error").isNotNull()).select(
        "request_id", "county", "forecast_date", F.lit(None).cast("double").alias("forecast"),
        "error",
    )
    return scored.unionByName(rejected)


def _requests(spark, base_dir):
    return read_table(spark, base_dir, "forecast_requests")


def request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature row per forecast request, or the reason it cannot be scored."""
    return req.request_features(_requests(spark, base_dir), sales_series(spark, base_dir))


def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose month is missing or outside 1 to 12 get a rejection message."""
    return req.request_validation(_requests(spark, base_dir))


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with a forecast from the latest boosted model, or an error."""
    scored = score_requests(
        _requests(spark, base_dir), sales_series(spark, base_dir),
        latest_model(spark, base_dir),
    )
    return scored.select("request_id", "forecast", "error")


def serve_forecast_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer all logged requests once each and store the answers; return the stored table.

    A rerun after a stop adds only the answers of requests that have none in the table yet.
    """
    model = latest_model(spark, base_dir)
    answered = answers_table(spark, new_run_folder(spark, "serve_forecast_requests"))
    answered.append(
        score_requests(_requests(spark, base_dir), sales_series(spark, base_dir), model))
    return answered.read()


def answers_table(spark: SparkSession, root: str) -> KeyedTable:
    """The stored answers under ``root``, one for each request id."""
    return KeyedTable(spark, join_path(root, "answers"), RESULT_SCHEMA, ["request_id"])
