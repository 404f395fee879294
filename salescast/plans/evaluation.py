"""Evaluation queries: stored forecasts against actual sales, and scored invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import evaluation as ev
from salescast.operators import predictions, series
from salescast.sources.tables import read_table


def _joined(spark: SparkSession, base_dir: str) -> DataFrame:
    actual = series.daily_series(read_table(spark, base_dir, "liquor_sales"))
    return ev.forecast_actual_join(read_table(spark, base_dir, "model_forecasts"), actual)


def forecast_actual_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored county-day forecast with the actual sales of that county and day."""
    return _joined(spark, base_dir)


def forecast_error_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE, R squared, MAPE and SMAPE per forecast run and split."""
    return ev.forecast_error_metrics(_joined(spark, base_dir))


def overfitting_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train minus validation R squared per run, flagged above 0.1."""
    metrics = ev.forecast_error_metrics(_joined(spark, base_dir))
    return ev.overfitting_gap(metrics, read_table(spark, base_dir, "model_forecasts"))


def prediction_errors_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored invoice lines with absolute and percentage errors (not stored)."""
    return predictions.prediction_errors(read_table(spark, base_dir, "line_predictions"))


def scoring_batch_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error metrics of each scoring batch of invoice-line predictions."""
    return predictions.scoring_batch_metrics(read_table(spark, base_dir, "line_predictions"))
