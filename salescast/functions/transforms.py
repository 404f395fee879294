"""Scalar feature transforms: interactions, squares, thresholds and the log target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interaction(x: Column, flag: Column) -> Column:
    """``x`` times a 0/1 flag: 0 when the flag is 0, NULL when x is NULL and the flag is 1."""
    return F.when(flag == 1, x).otherwise(F.lit(0.0))


def equals_flag(c: Column, value: str) -> Column:
    """1 when ``c`` equals ``value`` exactly, else 0 (a NULL category is not equal)."""
    return F.when(c == F.lit(value), 1).otherwise(0)


def above(x: Column, threshold: float) -> Column:
    """1 when ``x`` is strictly above ``threshold``, else 0, including NULL and NaN."""
    return F.when(~F.isnan(x) & (x > threshold), 1).otherwise(0)


def line_interaction_features(
    lines: DataFrame,
    x: str = "sales_bottles",
    z: str = "pack",
    category: str = "category_name",
    category_value: str = "AMERICAN VODKAS",
    x_threshold: float = 30,
    z_threshold: float = 50,
    keys: tuple[str, ...] = ("invoice_id", "ordered_on"),
) -> DataFrame:
    """Interaction, squared and threshold features of two numbers and one category flag."""
    xc, zc = F.col(x).cast("double"), F.col(z).cast("double")
    flag = equals_flag(F.col(category), category_value)
    return lines.select(
        *keys,
        interaction(xc, flag).alias("x_flag"),
        interaction(zc, flag).alias("z_flag"),
        (xc * xc).alias("x_sq"),
        (zc * zc).alias("z_sq"),
        above(xc, x_threshold).alias("x_over"),
        above(zc, z_threshold).alias("z_over"),
    )


def log_target(y: Column) -> Column:
    """``ln(1 + y)``; NULL when y <= -1 (net returns larger than one dollar)."""
    return F.when(y > -1, F.log1p(y))


def inverse_log_target(y_log: Column) -> Column:
    """``exp(y_log) - 1``, the inverse of ``log_target``; NULL stays NULL."""
    return F.expm1(y_log)


def with_log_target(series: DataFrame) -> DataFrame:
    y_log = log_target(F.col("y"))
    return series.select("ds", "county", "y", y_log.alias("y_log")).withColumn(
        "y_back", inverse_log_target(F.col("y_log"))
    )


LINE_INTERACTION_FEATURES_SQL = """
SELECT invoice_id, ordered_on,
       CASE WHEN category_name = 'AMERICAN VODKAS' THEN sales_bottles ELSE 0 END AS x_flag,
       CASE WHEN category_name = 'AMERICAN VODKAS' THEN CAST(pack AS DOUBLE) ELSE 0 END AS z_flag,
       sales_bottles * sales_bottles AS x_sq,
       CAST(pack AS DOUBLE) * CAST(pack AS DOUBLE) AS z_sq,
       CASE WHEN sales_bottles > 30 THEN 1 ELSE 0 END AS x_over,
       CASE WHEN pack > 50 THEN 1 ELSE 0 END AS z_over
FROM liquor_sales
"""

LOG_TARGET_TRANSFORM_SQL = """
WITH s AS (
  SELECT ordered_on AS ds, county_name AS county, COALESCE(SUM(sales_dollars), 0) AS y
  FROM liquor_sales WHERE county_name IS NOT NULL GROUP BY 1, 2
)
SELECT ds, county, y,
       CASE WHEN y > -1 THEN ln(1 + y) END AS y_log,
       CASE WHEN y > -1 THEN exp(ln(1 + y)) - 1 END AS y_back
FROM s
"""
