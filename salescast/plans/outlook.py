"""Forecasts beyond the last known day: each county's next observations, stored run by run."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.models import boosted
from salescast.operators import features
from salescast.plans.forecasting import stored_series
from salescast.plans.modeling import inputs_fingerprint, latest_saved_model
from salescast.sources.keyed import KeyedTable
from salescast.storage import join_path, new_run_folder

FORECAST_COLUMNS = ["county", "step", "based_on", "forecast"]
STORED_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("based_on", T.DateType()),
    T.StructField("forecast", T.DoubleType()),
])


def next_observations(series: DataFrame, model: PipelineModel) -> DataFrame:
    """(county, step, based_on, forecast): the observations after the last one of each county.

    The model predicts a fixed number of rows ahead, so the forecast of the first one is based on the
    row that far before it (``based_on``), and that of the last one on the county's last row.
    """
    return boosted.predict(model, features.outlook_rows(series)).select(
        "county", "step", F.col("ds").alias("based_on"), F.col("prediction").alias("forecast"))


class ForecastStore:
    """Stored forecasts under ``root``. A run that is repeated adds nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(
            spark, join_path(root, "forecasts"), STORED_SCHEMA, ["run_id", "county", "step"])

    def add(self, forecasts: DataFrame, run_id: str) -> int:
        """Store the forecasts of a run that aren't there yet; return their number."""
        return self.table.append(forecasts.withColumn("run_id", F.lit(run_id)))

    def read(self, run_id: str) -> DataFrame:
        return self.table.read().where(F.col("run_id") == run_id).select(*FORECAST_COLUMNS)


def forecast_next_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast and store each county's next 30 daily observations with the latest saved model.

    A run is named by its model and its input files: the same ones give the same forecasts, so a
    repeated run finds them stored.
    """
    series = stored_series(spark, base_dir)
    model, path = latest_saved_model(spark, base_dir, series)
    run_id = f"{path.rsplit('/', 1)[-1]}-{inputs_fingerprint(spark, base_dir)}"
    store = ForecastStore(spark, new_run_folder(spark, "forecast_next_observations"))
    store.add(next_observations(series, model), run_id)
    return store.read(run_id)
