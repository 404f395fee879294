"""The evaluation report job: stored forecast runs against actual sales, kept per run.

Each evaluation appends its rows with the time it was made. Readers keep, for every run, only the
rows of its newest evaluation, so evaluating a run again replaces that run's rows (and never
duplicates them) while other runs stay as they were. Nothing is overwritten or deleted.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators import evaluation as ev
from salescast.operators import series
from salescast.operators.sizing import broadcast_if_small
from salescast.sources.store import read_if_exists
from salescast.sources.tables import read_table
from salescast.storage import join_path, new_run_folder

REPORT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
REPORT_COLUMNS = REPORT_SCHEMA.fieldNames()
STORED_SCHEMA = T.StructType(
    [*REPORT_SCHEMA.fields, T.StructField("evaluated_at", T.TimestampType())])


def evaluation_report(forecasts: DataFrame, actual_series: DataFrame) -> DataFrame:
    """Long report of every run: six metrics per split present, plus the overfitting gap."""
    metrics = ev.forecast_error_metrics(ev.forecast_actual_join(forecasts, actual_series))
    runs = ev.run_settings(forecasts)
    return ev.evaluation_report(metrics, ev.overfitting_gap(metrics, runs), runs)


def write_report(report: DataFrame, path: str) -> None:
    """Append report rows; they replace earlier rows of the same runs for every reader.

    The rows of a run are written to one file, so a stopped write leaves it whole or out.
    """
    now = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    report.select(*REPORT_COLUMNS, now.alias("evaluated_at")).repartition("run_id").write.mode(
        "append").parquet(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest evaluation of every run."""
    rows = read_if_exists(spark, path, STORED_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    newest = rows.groupBy("run_id").agg(F.max("evaluated_at").alias("evaluated_at"))
    return rows.join(
        broadcast_if_small(newest), ["run_id", "evaluated_at"], "left_semi").select(*REPORT_COLUMNS)


def evaluate_forecast_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluate every stored forecast run against actual sales and store its report."""
    actual = series.daily_series(read_table(spark, base_dir, "liquor_sales"))
    report = evaluation_report(read_table(spark, base_dir, "model_forecasts"), actual)
    path = join_path(new_run_folder(spark, "evaluate_forecast_runs"), "evaluation_report")
    write_report(report, path)
    return read_report(spark, path)
