"""The feature selection job: choose the forecaster's features and store them for training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.models import artifacts, selection
from salescast.models.boosted import BoostedSettings
from salescast.models.encoding import DESIGN_FEATURES
from salescast.plans.forecasting import split_rows
from salescast.plans.modeling import model_registry
from salescast.storage import join_path, reliable_checkpoint

CHOICE_SCHEMA = "feature string, target_correlation double, kept boolean, repeats string, " \
                "importance double"


def choices_folder(spark: SparkSession, base_dir: str) -> str:
    return join_path(model_registry(spark, base_dir), "feature_choices")


def select_forecast_features(spark: SparkSession, base_dir: str,
                             settings: BoostedSettings = BoostedSettings()) -> DataFrame:
    """Which features to keep, and why. Only training rows take part in the choice."""
    train = reliable_checkpoint(split_rows(spark, base_dir).where(F.col("split") == "train"))
    choices = spark.createDataFrame(
        selection.select_features(train, DESIGN_FEATURES, "target_y", settings), CHOICE_SCHEMA)
    artifacts.save_table_model(spark, choices, choices_folder(spark, base_dir), "features")
    return choices


def selected_features(spark: SparkSession, base_dir: str) -> list[str]:
    """The features that the latest selection for these inputs kept; all if there was none."""
    path = artifacts.latest_model_path(spark, choices_folder(spark, base_dir), "features")
    if path is None:
        return list(DESIGN_FEATURES)
    kept = {r.feature for r in spark.read.schema(CHOICE_SCHEMA).parquet(
        join_path(path, "model")).where("kept").collect()}
    return [f for f in DESIGN_FEATURES if f in kept]
