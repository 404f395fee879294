"""Evaluating stored forecasts against actual daily sales.

Forecasts of all counties and runs are joined to the actual series in one equi-join on
``(county, ds)``, and every metric of every run and split comes out of one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.metrics import error_metrics, metric_sql, present
from salescast.operators.sizing import broadcast_if_small

OVERFITTING_THRESHOLD = 0.1
REPORT_METRICS = ["rmse", "mae", "r2", "mape", "smape", "explained_variance"]


def forecast_actual_join(forecasts: DataFrame, actual_series: DataFrame) -> DataFrame:
    """Pair each county-day forecast with that county's actual ``y`` on that day.

    Forecasts for days without a series row are dropped; ``predicted`` is kept as stored,
    NULL and NaN included.
    """
    actual = actual_series.select("county", "ds", F.col("y").alias("actual"))
    return forecasts.join(actual, ["county", "ds"], "inner").select(
        "run_id", "model_type", "horizon", "county", "ds", "split", "actual", "predicted"
    )


def metrics_by(pairs: DataFrame, keys: list[str], actual: str = "actual",
               predicted: str = "predicted") -> DataFrame:
    """rmse, mae, r2, mape and smape per group, over pairs with a present prediction.

    Every group of ``pairs`` gets a row; one without a usable pair has NULL metrics.
    """
    a, p = F.col(actual), F.col(predicted)
    used = present(a) & present(p)
    return pairs.groupBy(*keys).agg(
        F.count_if(used).alias("pairs"),
        *error_metrics(F.when(used, a), F.when(used, p)),
    )


def forecast_error_metrics(joined: DataFrame) -> DataFrame:
    """Metrics per ``(run_id, split)``, pooling all counties of the run."""
    return metrics_by(joined, ["run_id", "split"]).select(
        "run_id", "split", "pairs", "rmse", "mae", "r2", "mape", "smape"
    )


def overfitting_gap(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: train r2 minus validation r2, flagged when the gap exceeds 0.1.

    ``runs`` lists every run id, so a run without joined rows still gets a row of NULLs.
    """
    r2 = metrics.groupBy("run_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("r2"))).alias("r2_train"),
        F.max(F.when(F.col("split") == "validation", F.col("r2"))).alias("r2_validation"),
    )
    gap = F.col("r2_train") - F.col("r2_validation")
    return (
        runs.select("run_id").distinct()
        .join(r2, "run_id", "left")
        .withColumn("gap", gap)
        .withColumn("overfitting", F.col("gap") > OVERFITTING_THRESHOLD)
        .select("run_id", "r2_train", "r2_validation", "gap", "overfitting")
    )


def evaluation_report(metrics: DataFrame, gaps: DataFrame, runs: DataFrame) -> DataFrame:
    """Long report: one row per run, split and metric, plus the run's overfitting gap.

    ``runs`` gives ``(run_id, model_type, horizon)``. Undefined values are NULL rows, not
    missing rows.
    """
    wide = metrics.withColumn("explained_variance", 100 * F.col("r2"))
    long = wide.unpivot(["run_id", "split"], REPORT_METRICS, "metric", "value")
    gap_rows = gaps.select(
        "run_id",
        F.lit("both").alias("split"),
        F.lit("overfitting_gap").alias("metric"),
        F.col("gap").alias("value"),
    )
    return (
        long.unionByName(gap_rows)
        .join(broadcast_if_small(runs), "run_id")
        .select("run_id", "model_type", "horizon", "split", "metric",
                F.col("value").cast("double"))
    )


def run_settings(forecasts: DataFrame) -> DataFrame:
    """``(run_id, model_type, horizon)`` of every stored run, one row per run."""
    return forecasts.groupBy("run_id").agg(
        F.min("model_type").alias("model_type"), F.min("horizon").alias("horizon")
    )


_ACTUALS_CTE = """
WITH s AS (
  SELECT ordered_on AS ds, county_name AS county, COALESCE(SUM(sales_dollars), 0) AS y
  FROM liquor_sales WHERE county_name IS NOT NULL GROUP BY 1, 2
),
j AS (
  SELECT f.run_id, f.model_type, f.horizon, f.county, f.ds, f.split, s.y AS actual, f.predicted
  FROM model_forecasts f JOIN s ON f.county = s.county AND f.ds = s.ds
),
u AS (
  SELECT run_id, split,
         CASE WHEN NOT isnan(predicted) THEN actual END AS a,
         CASE WHEN NOT isnan(predicted) THEN predicted END AS p
  FROM j
),
m AS (
  SELECT run_id, split, COUNT(p) AS pairs,
         """ + metric_sql("a", "p") + """
  FROM u
  GROUP BY 1, 2
)
"""

FORECAST_ACTUAL_JOIN_SQL = _ACTUALS_CTE + "SELECT * FROM j"

FORECAST_ERROR_METRICS_SQL = _ACTUALS_CTE + "SELECT * FROM m"

OVERFITTING_GAP_SQL = _ACTUALS_CTE + """
, r AS (
  SELECT run_id,
         MAX(CASE WHEN split = 'train' THEN r2 END) AS r2_train,
         MAX(CASE WHEN split = 'validation' THEN r2 END) AS r2_validation
  FROM m GROUP BY 1
)
SELECT runs.run_id, r.r2_train, r.r2_validation, r.r2_train - r.r2_validation AS gap,
       r.r2_train - r.r2_validation > 0.1 AS overfitting
FROM (SELECT DISTINCT run_id FROM model_forecasts) runs LEFT JOIN r USING (run_id)
"""

EVALUATE_FORECAST_RUNS_SQL = _ACTUALS_CTE + """
, runs AS (
  SELECT run_id, MIN(model_type) AS model_type, MIN(horizon) AS horizon
  FROM model_forecasts GROUP BY run_id
),
r AS (
  SELECT run_id,
         MAX(CASE WHEN split = 'train' THEN r2 END) AS r2_train,
         MAX(CASE WHEN split = 'validation' THEN r2 END) AS r2_validation
  FROM m GROUP BY 1
),
long AS (
  SELECT run_id, split, 'rmse' AS metric, rmse AS value FROM m
  UNION ALL SELECT run_id, split, 'mae', mae FROM m
  UNION ALL SELECT run_id, split, 'r2', r2 FROM m
  UNION ALL SELECT run_id, split, 'mape', mape FROM m
  UNION ALL SELECT run_id, split, 'smape', smape FROM m
  UNION ALL SELECT run_id, split, 'explained_variance', 100 * r2 FROM m
  UNION ALL
  SELECT runs.run_id, 'both', 'overfitting_gap', r.r2_train - r.r2_validation
  FROM runs LEFT JOIN r USING (run_id)
)
SELECT long.run_id, runs.model_type, runs.horizon, long.split, long.metric,
       CAST(long.value AS DOUBLE) AS value
FROM long JOIN runs USING (run_id)
"""
