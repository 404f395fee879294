"""Saving forecasters with their metadata and finding the latest one.

A model is saved under ``<registry>/<model_type>-<UTC timestamp>-<suffix>/`` as a Spark ML
pipeline (``model/``) beside a one-row JSON ``metadata/`` table. The latest pointer is an
append-only table ``<registry>/_latest`` of ``(model_path, model_type, saved_at)``; the newest
entry wins. Appending the pointer is the last step, so a failed save never becomes latest.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.sources.store import read_if_exists
from salescast.storage import join_path

POINTER_SCHEMA = T.StructType(
    [
        T.StructField("model_path", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)
TASK = "time_series_forecasting"


def save_model(spark: SparkSession, model: PipelineModel, registry: str, model_type: str,
               metrics: dict | None = None, horizon: int | None = None,
               extra: dict | None = None) -> str:
    """Save ``model`` and its metadata under a timestamped name and make it the latest."""
    saved_at = datetime.now(timezone.utc)
    name = f"{model_type}-{saved_at.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}"
    path = join_path(registry, name)
    model.write().save(join_path(path, "model"))
    _write_metadata(spark, path, model_type, saved_at, metrics, horizon, extra)
    _point_latest(spark, registry, path, model_type, saved_at)
    return path


def save_table_model(spark: SparkSession, table: DataFrame, registry: str, model_type: str,
                     metrics: dict | None = None, horizon: int | None = None,
                     extra: dict | None = None) -> str:
    """Save a model kept as a table (per-county seasonal fits) with metadata; make it latest."""
    saved_at = datetime.now(timezone.utc)
    name = f"{model_type}-{saved_at.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}"
    path = join_path(registry, name)
    table.write.parquet(join_path(path, "model"))
    _write_metadata(spark, path, model_type, saved_at, metrics, horizon, extra)
    _point_latest(spark, registry, path, model_type, saved_at)
    return path


def _write_metadata(spark, path, model_type, saved_at, metrics, horizon, extra) -> None:
    metadata = {
        "model_type": model_type,
        "task": TASK,
        "horizon": horizon,
        "timestamp": saved_at.isoformat(),
        "metrics": metrics or {},
        **(extra or {}),
    }
    spark.createDataFrame([(json.dumps(metadata, default=float),)], "metadata string") \
        .coalesce(1).write.text(join_path(path, "metadata"))


def _point_latest(spark, registry, path, model_type, saved_at) -> None:
    pointer = spark.createDataFrame([(path, model_type, saved_at)], POINTER_SCHEMA)
    pointer.coalesce(1).write.mode("append").parquet(join_path(registry, "_latest"))


def latest_model_path(spark: SparkSession, registry: str,
                      model_type: str | None = None) -> str | None:
    pointers = read_if_exists(spark, join_path(registry, "_latest"), POINTER_SCHEMA)
    if pointers is None:
        return None
    if model_type:
        pointers = pointers.where(F.col("model_type") == model_type)
    row = pointers.orderBy(F.col("saved_at").desc()).select("model_path").first()
    return row[0] if row else None


def load_latest(spark: SparkSession, registry: str,
                model_type: str | None = None) -> PipelineModel | None:
    path = latest_model_path(spark, registry, model_type)
    return PipelineModel.load(join_path(path, "model")) if path else None


def read_metadata(spark: SparkSession, model_path: str) -> dict:
    row = spark.read.text(join_path(model_path, "metadata")).first()
    return json.loads(row[0])


def metrics_dict(metrics: DataFrame) -> dict:
    """``{split: {metric: value}}`` from a small per-split metrics frame (one row per split)."""
    out = {}
    for row in metrics.collect():
        d = row.asDict()
        out[d.pop("split")] = d
    return out
