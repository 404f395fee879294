"""Model queries: county encoding, design matrix, boosted and seasonal forecasts, artifacts.

The forecasting queries fit their boosted model anew and save it in a model registry under the
session's shared storage, keyed by the input tables. Queries that serve "the latest saved
forecaster" load it from there, and have one fitted only when none exists for those inputs.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.models import artifacts, boosted, encoding, seasonal
from salescast.operators import evaluation, features, split
from salescast.plans.forecasting import split_rows, stored_series
from salescast.schemas import DEFAULT_HORIZON
from salescast.sources.tables import table_path
from salescast.storage import join_path, new_run_folder, reliable_checkpoint, shared_root


def inputs_fingerprint(spark: SparkSession, base_dir: str, table: str = "liquor_sales") -> str:
    """A key of the input table's files (path, size, modification time).

    Only file metadata is read (``binaryFile`` without its content column), and the per-file
    hashes are combined by one aggregate, so the key costs one small job at any file count.
    """
    files = spark.read.format("binaryFile").load(table_path(base_dir, table))
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
    ).first()
    return hashlib.sha1(f"{base_dir}|{row['n']}|{row['h']}".encode()).hexdigest()[:16]


def model_registry(spark: SparkSession, base_dir: str) -> str:
    return join_path(shared_root(spark), "models", inputs_fingerprint(spark, base_dir))


def same_day_split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-day supervised rows split by a cutoff computed on these rows."""
    table = features.same_day_table(stored_series(spark, base_dir))
    return split.time_split(table, split.validation_cutoff(table))


def _metrics(predicted: DataFrame, label: str) -> DataFrame:
    pairs = predicted.select("split", F.col(label).alias("actual"),
                             F.col("prediction").alias("predicted"))
    return evaluation.metrics_by(pairs, ["split"])


def fit_and_save(spark: SparkSession, base_dir: str, rows: DataFrame, variant: str,
                 settings: boosted.BoostedSettings = boosted.BoostedSettings(),
                 notes: dict | None = None) -> PipelineModel:
    """Fit ``variant`` on split rows, and make it the latest saved model of these inputs.

    ``boosted`` predicts ``target_y`` 30 observations ahead; ``boosted_same_day`` predicts the
    same day's ``y`` from earlier days only. ``notes`` are saved with its metrics and settings.
    """
    label, horizon = ("target_y", DEFAULT_HORIZON) if variant == "boosted" else ("y", 0)
    model = boosted.fit_boosted(rows, label, settings)
    metrics = artifacts.metrics_dict(_metrics(boosted.predict(model, rows), label))
    artifacts.save_model(
        spark, model, model_registry(spark, base_dir), variant, metrics, horizon,
        {"settings": asdict(settings), **(notes or {})})
    return model


def latest_saved_model(spark: SparkSession, base_dir: str,
                       series: DataFrame | None = None) -> tuple[PipelineModel, str]:
    """The latest saved 30-day forecaster for these inputs, and its folder.

    One is fitted and saved if there is none, on the stored daily ``series`` if the caller has it.
    """
    registry = model_registry(spark, base_dir)
    if artifacts.latest_model_path(spark, registry, "boosted") is None:
        fit_and_save(spark, base_dir, split_rows(spark, base_dir, series=series), "boosted")
    path = artifacts.latest_model_path(spark, registry, "boosted")
    return PipelineModel.load(join_path(path, "model")), path


def latest_model(spark: SparkSession, base_dir: str,
                 series: DataFrame | None = None) -> PipelineModel:
    """The latest saved 30-day forecaster for these inputs."""
    return latest_saved_model(spark, base_dir, series)[0]


def county_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """County indicators fitted on training counties, for every supervised row."""
    return encoding.county_indicators(split_rows(spark, base_dir)).select(
        "county", "ds", "split", "indicators"
    )


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input rows: 21 features then county indicators, with ``target_y`` as label."""
    return encoding.design_rows(split_rows(spark, base_dir))


def boosted_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global boosted-tree predictions of sales 30 observations ahead, both splits."""
    rows = split_rows(spark, base_dir)
    model = fit_and_save(spark, base_dir, rows, "boosted")
    return boosted.predict(model, rows).select("county", "ds", "split", "target_y", "prediction")


def boosted_same_day_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree predictions of the same day's sales from earlier days only."""
    rows = same_day_split_rows(spark, base_dir)
    model = fit_and_save(spark, base_dir, rows, "boosted_same_day")
    return boosted.predict(model, rows).select("county", "ds", "split", "y", "prediction")


def seasonal_fit_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counties that can get a seasonal model (two or more train rows) and those that cannot."""
    return seasonal.fit_status(split_rows(spark, base_dir))


def seasonal_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted seasonal model of every county with supervised rows, or its failure."""
    rows = split_rows(spark, base_dir)
    counties = rows.select("county").distinct()
    train = rows.where(F.col("split") == "train").select("county", "ds", "y")
    fitted = seasonal.fit_coefficients(train)
    never_trained = counties.join(fitted, "county", "left_anti").select(
        "county", F.lit("failed").alias("status"), F.lit(0).cast("long").alias("train_rows"))
    return fitted.unionByName(never_trained, allowMissingColumns=True)


def seasonal_county_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-county seasonal forecasts of each county's validation dates."""
    rows = split_rows(spark, base_dir)
    train = rows.where(F.col("split") == "train").select("county", "ds", "y")
    forecasts = seasonal.seasonal_forecasts(train, split.forecast_grid(rows))
    return forecasts.where(F.col("status") == "ok").select("county", "ds", "prediction")


def model_artifact_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the boosted model with metadata, move the latest pointer, reload, score again."""
    rows = split_rows(spark, base_dir)
    model = latest_model(spark, base_dir)
    before = reliable_checkpoint(boosted.predict(model, rows).select(*rows.columns, "prediction"))
    metrics = _metrics(before, "target_y")
    gaps = metrics.agg(
        (F.max(F.when(F.col("split") == "train", F.col("r2")))
         - F.max(F.when(F.col("split") == "validation", F.col("r2")))).alias("gap")
    ).first()["gap"]
    registry = new_run_folder(spark, "model_artifact_roundtrip")
    artifacts.save_model(
        spark, model, registry, "boosted", artifacts.metrics_dict(metrics), DEFAULT_HORIZON,
        {"overfitting_gap": gaps},
    )
    reloaded = artifacts.load_latest(spark, registry, "boosted")
    scored = before.select(*rows.columns, F.col("prediction").alias("prediction_before"))
    return boosted.predict(reloaded, scored).select(
        "county", "ds", "prediction_before", F.col("prediction").alias("prediction_after"))
