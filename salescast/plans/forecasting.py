"""Forecasting-input queries: daily series, features, targets and the time split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions import calendar, transforms
from salescast.operators import features, series, split
from salescast.schemas import DEFAULT_HORIZON, LAG_COLUMNS
from salescast.sources.tables import read_table
from salescast.storage import reliable_checkpoint


def sales_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.daily_series(read_table(spark, base_dir, "liquor_sales"))


def supervised_rows(
    spark: SparkSession, base_dir: str, horizon: int = DEFAULT_HORIZON, keep_target_ds=False
) -> DataFrame:
    return features.supervised_table(sales_series(spark, base_dir), horizon, keep_target_ds)


def stored_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily series, computed once.

    It has one row per county and day, far fewer than the sales lines. Queries that use it more
    than once start from this copy, so that they read the sales table a single time.
    """
    return reliable_checkpoint(sales_series(spark, base_dir))


def split_rows(spark: SparkSession, base_dir: str, keep_target_ds=False,
               series: DataFrame | None = None) -> DataFrame:
    """Supervised rows of the sales table labelled train or validation.

    ``series`` is its stored daily series, if the caller has it already.
    """
    if series is None:
        series = stored_series(spark, base_dir)
    table = features.supervised_table(series, keep_target_ds=keep_target_ds)
    return split.time_split(table, split.validation_cutoff(table))


def daily_county_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per county and day: dollars, bottles, liters and line count."""
    return sales_series(spark, base_dir)


def warehouse_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily county series of the warehouse source over the training window."""
    return series.warehouse_daily_series(read_table(spark, base_dir, "warehouse_sales"))


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts and flags of every order date."""
    dates = read_table(spark, base_dir, "liquor_sales").select(F.col("ordered_on").alias("ds"))
    return calendar.with_calendar(dates.where(F.col("ds").isNotNull()).distinct())


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """y 1, 7, 14 and 30 observations back, per county."""
    s = sales_series(spark, base_dir).select("ds", "county", "y")
    return features.with_lags(s).select("ds", "county", "y", *LAG_COLUMNS)


def rolling_mean_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling means of y over the last 7, 14 and 30 observations, current one included."""
    s = sales_series(spark, base_dir).select("ds", "county", "y")
    return features.with_rolling(s).select(
        "ds", "county", "y", "y_rolling_mean_7", "y_rolling_mean_14", "y_rolling_mean_30"
    )


def rolling_std_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling sample deviations of y over the last 7, 14 and 30 observations."""
    s = sales_series(spark, base_dir).select("ds", "county", "y")
    return features.with_rolling(s).select(
        "ds", "county", "y", "y_rolling_std_7", "y_rolling_std_14", "y_rolling_std_30"
    )


def horizon_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """y and date of the row 30 observations later in the same county."""
    s = sales_series(spark, base_dir).select("ds", "county", "y")
    return features.with_horizon_target(s).select("ds", "county", "y", "target_ds", "target_y")


def supervised_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series, calendar, lag and rolling features and the value 30 observations ahead."""
    return supervised_rows(spark, base_dir)


def same_day_supervised_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervised rows for same-day prediction, rolling frames excluding the current day."""
    return features.same_day_table(sales_series(spark, base_dir))


def validation_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated 80% quantile of supervised row dates."""
    return split.validation_cutoff(supervised_rows(spark, base_dir))


def approx_validation_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-approximate 80% quantile of supervised row dates."""
    return split.approx_validation_cutoff(supervised_rows(spark, base_dir))


def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each supervised row labelled train or validation by one shared cutoff."""
    return split_rows(spark, base_dir).select("county", "ds", "split", "target_y")


def purged_time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time split without train rows whose target lies after the cutoff."""
    table = features.supervised_table(stored_series(spark, base_dir), keep_target_ds=True)
    cutoff = split.validation_cutoff(table)
    return split.purged_time_split(table, cutoff).select(
        "county", "ds", "target_ds", "split", "target_y"
    )


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, date range, target mean and deviation per split."""
    return split.split_summary(split_rows(spark, base_dir))


def forecast_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation (county, date) pairs of counties with training rows."""
    return split.forecast_grid(split_rows(spark, base_dir))


def line_interaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interaction, squared and threshold features of every sales line."""
    return transforms.line_interaction_features(read_table(spark, base_dir, "liquor_sales"))


def log_target_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """log(1 + y) of the daily series and its inverse."""
    return transforms.with_log_target(sales_series(spark, base_dir))
