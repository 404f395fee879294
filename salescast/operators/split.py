"""Splitting the supervised table in time by one cutoff date shared by all counties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.features import SUPERVISED_ROWS_CTES

DEFAULT_TEST_SIZE = 0.2


def validation_cutoff(table: DataFrame, test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """One row ``(cutoff, rows)``: the interpolated ``1 - test_size`` quantile of row dates.

    Dates are weighted by rows, so busy dates weigh more. The quantile is exact (position
    ``(n - 1) * q``, linear interpolation in days) and floored to a date. Spark's exact
    ``percentile`` keeps one counter per distinct value, i.e. per calendar day, so its buffer
    is bounded by the date range, not by the row count. No rows give a NULL cutoff.
    """
    q = 1.0 - test_size
    return table.agg(
        F.date_from_unix_date(
            F.floor(F.percentile(F.unix_date("ds"), F.lit(q))).cast("int")
        ).alias("cutoff"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_validation_cutoff(
    table: DataFrame, test_size: float = DEFAULT_TEST_SIZE, accuracy: int = 10_000
) -> DataFrame:
    """Cutoff from a rank-approximate quantile, for tables too large to count every date.

    ``percentile_approx`` returns a date taken by some row, within ``1 / accuracy`` of the exact
    rank, from a mergeable sketch of bounded size.
    """
    q = 1.0 - test_size
    return table.agg(
        F.date_from_unix_date(
            F.percentile_approx(F.unix_date("ds"), q, accuracy).cast("int")
        ).alias("cutoff"),
        F.count(F.lit(1)).alias("rows"),
    )


def time_split(table: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Label each row ``train`` (``ds`` up to the cutoff) or ``validation`` (after it).

    ``cutoff`` is the one-row result of ``validation_cutoff``; it is used as a scalar subquery,
    computed once and compared with every row, with no join.
    """
    cut = cutoff.select("cutoff").scalar()
    return table.withColumn(
        "split", F.when(F.col("ds") <= cut, "train").otherwise("validation")
    )


def purged_time_split(table: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Time split that drops train rows whose target date lies after the cutoff.

    ``table`` needs ``target_ds``. Training then never sees validation-period values.
    """
    cut = cutoff.select("cutoff").scalar()
    split = time_split(table, cutoff)
    return split.where((F.col("split") == "validation") | (F.col("target_ds") <= cut))


def split_summary(split: DataFrame) -> DataFrame:
    """Per split: rows, date range, mean and sample deviation of ``target_y``."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.avg("target_y").alias("target_mean"),
        F.stddev_samp("target_y").alias("target_std"),
    )


def forecast_grid(split: DataFrame) -> DataFrame:
    """Distinct ``(county, ds)`` validation pairs of counties that have train rows."""
    train_counties = split.where(F.col("split") == "train").select("county").distinct()
    return (
        split.where(F.col("split") == "validation")
        .select("county", "ds")
        .distinct()
        .join(train_counties, "county", "left_semi")
    )


CUTOFF_CTE = """
, c AS (
  SELECT DATE '1970-01-01' + CAST(floor(quantile_cont(ds - DATE '1970-01-01', 0.8)) AS INTEGER)
           AS cutoff,
         COUNT(*) AS rows
  FROM sup
)
"""

VALIDATION_CUTOFF_SQL = SUPERVISED_ROWS_CTES + CUTOFF_CTE + "SELECT cutoff, rows FROM c"

TIME_SPLIT_SQL = SUPERVISED_ROWS_CTES + CUTOFF_CTE + """
SELECT county, ds, CASE WHEN ds <= (SELECT cutoff FROM c) THEN 'train' ELSE 'validation' END AS split, target_y
FROM sup
"""

PURGED_TIME_SPLIT_SQL = SUPERVISED_ROWS_CTES + CUTOFF_CTE + """
SELECT county, ds, target_ds,
       CASE WHEN ds <= (SELECT cutoff FROM c) THEN 'train' ELSE 'validation' END AS split, target_y
FROM sup
WHERE ds > (SELECT cutoff FROM c) OR target_ds <= (SELECT cutoff FROM c)
"""

SPLIT_SUMMARY_SQL = SUPERVISED_ROWS_CTES + CUTOFF_CTE + """
SELECT CASE WHEN ds <= (SELECT cutoff FROM c) THEN 'train' ELSE 'validation' END AS split,
       COUNT(*) AS rows, MIN(ds) AS first_ds, MAX(ds) AS last_ds,
       AVG(target_y) AS target_mean, STDDEV_SAMP(target_y) AS target_std
FROM sup
GROUP BY 1
"""

FORECAST_GRID_SQL = SUPERVISED_ROWS_CTES + CUTOFF_CTE + """
SELECT DISTINCT county, ds FROM sup
WHERE ds > (SELECT cutoff FROM c) AND county IN (SELECT county FROM sup WHERE ds <= (SELECT cutoff FROM c))
"""

SEASONAL_FIT_STATUS_SQL = SUPERVISED_ROWS_CTES + CUTOFF_CTE + """
SELECT county, COUNT(*) FILTER (WHERE ds <= (SELECT cutoff FROM c)) AS train_rows,
       CASE WHEN COUNT(*) FILTER (WHERE ds <= (SELECT cutoff FROM c)) >= 2 THEN 'ok' ELSE 'failed' END AS status
FROM sup
GROUP BY county
"""

VALIDATION_ROWS_SQL = SUPERVISED_ROWS_CTES + CUTOFF_CTE + """
SELECT sup.* EXCLUDE (target_ds) FROM sup WHERE ds > (SELECT cutoff FROM c)
"""
