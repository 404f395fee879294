"""Per-line prediction errors and the error metrics of each scoring batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.metrics import error_metrics, metric_sql, missing_to_null, present

PREDICTION_COLUMNS = [
    "scoring_id", "invoice_id", "ordered_on", "store_no", "store_name", "category_name",
    "vendor_name", "im_desc", "pack", "bottle_volume_ml", "actual_sales_dollars",
    "predicted_sales_dollars", "absolute_error", "percentage_error", "prediction_time",
]


def prediction_errors(scored: DataFrame) -> DataFrame:
    """Add ``absolute_error`` and ``percentage_error`` to every scored line.

    A NULL or NaN value is missing. ``absolute_error = |actual - predicted|``, NULL if either is
    missing; ``percentage_error = 100 * absolute_error / |actual|``, NULL if actual is 0.
    """
    a = missing_to_null(F.col("actual_sales_dollars"))
    p = missing_to_null(F.col("predicted_sales_dollars"))
    abs_err = F.abs(a - p)
    return scored.withColumns(
        {
            "absolute_error": abs_err,
            "percentage_error": 100 * F.try_divide(abs_err, F.abs(a)),
        }
    ).select(*PREDICTION_COLUMNS)


def scoring_batch_metrics(scored: DataFrame) -> DataFrame:
    """Per scoring batch: rows, used pairs and rmse, mae, mape, smape over used pairs."""
    a, p = F.col("actual_sales_dollars"), F.col("predicted_sales_dollars")
    used = present(a) & present(p)
    ya, yp = F.when(used, a), F.when(used, p)
    return scored.groupBy("scoring_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(used).alias("pairs"),
        *error_metrics(ya, yp, with_r2=False),
    )


RECORD_PREDICTION_ERRORS_SQL = """
WITH v AS (
  SELECT *,
         CASE WHEN isnan(actual_sales_dollars) THEN NULL ELSE actual_sales_dollars END AS a,
         CASE WHEN isnan(predicted_sales_dollars) THEN NULL ELSE predicted_sales_dollars END AS p
  FROM line_predictions
)
SELECT scoring_id, invoice_id, ordered_on, store_no, store_name, category_name, vendor_name,
       im_desc, pack, bottle_volume_ml, actual_sales_dollars, predicted_sales_dollars,
       abs(a - p) AS absolute_error,
       CASE WHEN a <> 0 THEN 100 * abs(a - p) / abs(a) END AS percentage_error,
       prediction_time
FROM v
"""

SCORING_BATCH_METRICS_SQL = """
WITH v AS (
  SELECT scoring_id,
         CASE WHEN NOT isnan(actual_sales_dollars) AND NOT isnan(predicted_sales_dollars)
              THEN actual_sales_dollars END AS a,
         CASE WHEN NOT isnan(actual_sales_dollars) AND NOT isnan(predicted_sales_dollars)
              THEN predicted_sales_dollars END AS p
  FROM line_predictions
)
SELECT scoring_id, COUNT(*) AS rows, COUNT(a - p) AS pairs,
       """ + metric_sql("a", "p", with_r2=False) + """
FROM v
GROUP BY scoring_id
"""
