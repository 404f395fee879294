"""The scheduled training job.

Load two years of warehouse sales -> daily county series -> supervised table (kept, since the
split, the export, the fit and the evaluation all read it) -> time split -> validation CSV for
outside review -> fit the chosen model -> metrics of its own predictions on both splits ->
save the model with its metadata and move the latest pointer -> append the evaluation report.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.models import artifacts, boosted, seasonal
from salescast.operators import evaluation as ev
from salescast.operators import features, series, split
from salescast.operators.series import TRAINING_END, TRAINING_START
from salescast.plans.reports import write_report
from salescast.schemas import DEFAULT_HORIZON, SUPERVISED_COLUMNS
from salescast.sources import csv_files, warehouse
from salescast.sources.store import TableStore
from salescast.sources.tables import table_path
from salescast.storage import join_path, new_run_folder, reliable_checkpoint

REPORT_COLUMNS = ["model_type", "horizon", "split", "metric", "value"]


@dataclass(frozen=True)
class TrainingSettings:
    model_type: str = "boosted"  # or "seasonal"
    horizon: int = DEFAULT_HORIZON
    test_size: float = split.DEFAULT_TEST_SIZE
    start: date = TRAINING_START
    end: date = TRAINING_END


class TrainingJob:
    """One training run writing under ``root``: CSV export, model registry and report."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def supervised(self, warehouse_path: str, s: TrainingSettings) -> DataFrame:
        """The supervised table, kept as a stored table under the job's root for later use."""
        rows = warehouse.load_warehouse_sales(self.spark, warehouse_path, s.start, s.end)
        store = TableStore(self.spark, join_path(self.root, "tables"))
        store.publish("supervised", features.supervised_table(series.daily_series(rows), s.horizon))
        return store.read("supervised")

    def _boosted_pairs(self, rows: DataFrame) -> tuple[DataFrame, object]:
        model = boosted.fit_boosted(rows, "target_y")
        pred = boosted.predict(model, rows)
        return pred.select("split", F.col("target_y").alias("actual"),
                           F.col("prediction").alias("predicted")), model

    def _seasonal_pairs(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Pairs of actual ``y`` and the fitted mean on train dates and forecast dates."""
        train = rows.where(F.col("split") == "train")
        coefficients = reliable_checkpoint(seasonal.fit_coefficients(train))
        grid = train.select("county", "ds").unionByName(split.forecast_grid(rows))
        fitted = seasonal.predict_from_coefficients(coefficients, grid)
        pairs = rows.join(fitted, ["county", "ds"]).select(
            "split", F.col("y").alias("actual"), F.col("prediction").alias("predicted")
        )
        return pairs, coefficients

    def run(self, warehouse_path: str, s: TrainingSettings = TrainingSettings()) -> DataFrame:
        table = self.supervised(warehouse_path, s)
        rows = split.time_split(table, split.validation_cutoff(table, s.test_size))
        validation = rows.where(F.col("split") == "validation").select(*SUPERVISED_COLUMNS)
        csv_files.write_csv(validation, join_path(self.root, "validation_csv"))

        if s.model_type == "boosted":
            pairs, model = self._boosted_pairs(rows)
        elif s.model_type == "seasonal":
            pairs, model = self._seasonal_pairs(rows)
        else:
            raise ValueError(f"unknown model type {s.model_type!r}")
        metrics = reliable_checkpoint(ev.metrics_by(pairs, ["split"]))

        run_id = uuid.uuid4().int & ((1 << 62) - 1)
        runs = self.spark.createDataFrame(
            [(run_id, s.model_type, s.horizon)], "run_id long, model_type string, horizon int")
        with_run = metrics.withColumn("run_id", F.lit(run_id).cast("long"))
        report = ev.evaluation_report(with_run, ev.overfitting_gap(with_run, runs), runs)

        registry = join_path(self.root, "models")
        summary = artifacts.metrics_dict(metrics.drop("pairs"))
        gap = report.where(F.col("metric") == "overfitting_gap").first()["value"]
        if s.model_type == "boosted":
            artifacts.save_model(self.spark, model, registry, "boosted", summary, s.horizon,
                                 {"overfitting_gap": gap})
        else:
            artifacts.save_table_model(self.spark, model, registry, "seasonal", summary,
                                       s.horizon, {"overfitting_gap": gap})
        write_report(report, join_path(self.root, "evaluation_report"))
        return report.select(*REPORT_COLUMNS)


def train_forecast_model(spark: SparkSession, base_dir: str,
                         settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Run the training job on the warehouse table under a new run folder; return its report."""
    job = TrainingJob(spark, new_run_folder(spark, "train_forecast_model"))
    return job.run(table_path(base_dir, "warehouse_sales"), settings)
