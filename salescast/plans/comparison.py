"""The model comparison job: try every kind of forecaster and publish the best one for scoring."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from salescast.models import artifacts, comparison
from salescast.models.comparison import Comparison, Forecaster, Settings
from salescast.plans.forecasting import stored_series
from salescast.plans.modeling import model_registry
from salescast.schemas import DEFAULT_HORIZON
from salescast.storage import join_path

ERRORS = ["rmse", "mae", "r2", "mape", "smape"]
RESULT_SCHEMA = "model_type string, test_rows bigint, " + "".join(
    f"{name} double, " for name in ERRORS) + "best boolean"


def best_forecaster_folder(spark: SparkSession, base_dir: str) -> str:
    """Where scoring jobs find the best forecaster for these inputs."""
    return join_path(model_registry(spark, base_dir), "best_forecaster")


def publish_best(spark: SparkSession, folder: str, found: Comparison) -> str:
    """Make the winner the forecaster that ``best_forecaster`` loads from ``folder``."""
    forecaster, metrics = found.trials[found.best]
    save = (artifacts.save_model if isinstance(forecaster.model, PipelineModel)
            else artifacts.save_table_model)
    return save(spark, forecaster.model, folder, found.best, metrics, DEFAULT_HORIZON,
                {"settings": asdict(forecaster.settings), "chosen_by": comparison.CHOSEN_BY})


def best_forecaster(spark: SparkSession, folder: str) -> Forecaster | None:
    """The forecaster published last under ``folder``; None if there is none."""
    path = artifacts.latest_model_path(spark, folder)
    if path is None:
        return None
    notes = artifacts.read_metadata(spark, path)
    settings = type(comparison.CANDIDATES[notes["model_type"]])(**notes["settings"])
    stored = join_path(path, "model")
    return Forecaster(settings, spark.read.parquet(stored) if notes["model_type"] == "seasonal"
                      else PipelineModel.load(stored))


def compare_forecast_models(
    spark: SparkSession, base_dir: str,
    candidates: Mapping[str, Settings] = comparison.CANDIDATES,
) -> DataFrame:
    """Validation errors of every model type; the best one is published for scoring.

    Without any training row nothing is published and all errors are NULL.
    """
    found = comparison.compare(stored_series(spark, base_dir), candidates)
    if found.trials:
        publish_best(spark, best_forecaster_folder(spark, base_dir), found)
    return spark.createDataFrame(
        [(name, found.test_rows,
          *(found.trials[name].error(e) if found.trials else None for e in ERRORS),
          name == found.best) for name in candidates],
        RESULT_SCHEMA)
