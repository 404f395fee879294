"""Forecast requests: one feature row per request and the request checks.

A request names a county and a date. Its calendar columns come from that date; its history
columns come from the county's latest complete daily-series row on or before that date.

The "latest row on or before" lookup is an as-of join. It is made an exact equi-join on
``(county, day)``: each complete history row is expanded to the calendar days it is the latest
row for, up to the county's last complete day. The expanded table has at most one row per county
and calendar day, and because requests are partitioned by county *and* day, a county that receives
a large share of all requests is still spread over many tasks. Requests for that last day or later,
which live traffic nearly always makes, all need one row per county; it lies in the small table of
counties, and they skip the join by day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.calendar import calendar_columns
from salescast.operators.features import series_with_history
from salescast.operators.sizing import broadcast_if_small
from salescast.schemas import CALENDAR_COLUMNS, HISTORY_COLUMNS
from salescast.storage import reliable_checkpoint

INVALID_MONTH = "Invalid month value parsed."
UNKNOWN_COUNTY = "unknown county"
MISSING_DATE = "missing date"
NO_HISTORY = "no history"

REQUEST_FEATURE_COLUMNS = [
    "request_id", "county", "forecast_date", "bottles", "liters", "transactions",
    *CALENDAR_COLUMNS, *HISTORY_COLUMNS, "history_ds", "error",
]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; retries repeat the whole row, so any copy will do."""
    return requests.dropDuplicates(["request_id"])


def month_error(month: Column) -> Column:
    """The rejection message for a missing month or one outside 1..12, else NULL."""
    return F.when(month.isNull() | ~month.between(1, 12), F.lit(INVALID_MONTH))


def request_validation(requests: DataFrame) -> DataFrame:
    """``(request_id, month, error)`` for every distinct request; only the month is checked."""
    return distinct_requests(requests).select(
        "request_id", "month", month_error(F.col("month")).alias("error")
    )


def complete_history(series: DataFrame) -> DataFrame:
    """Series rows whose ten history values are all present."""
    hist = series_with_history(series)
    complete = F.lit(True)
    for c in HISTORY_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return hist.where(complete).select("county", "ds", *HISTORY_COLUMNS)


def history_by_day(hist: DataFrame) -> DataFrame:
    """``(county, as_of, history_ds, history...)``: the latest complete row for every day.

    ``hist`` holds the complete history rows. Days run from a county's first complete day to
    its last; ``attach_history`` serves later dates from the table of counties.
    """
    w = Window.partitionBy("county").orderBy("ds")
    upto = F.coalesce(F.date_sub(F.lead("ds").over(w), 1), F.col("ds"))
    return hist.withColumn("_upto", upto).select(
        "county",
        F.explode(F.sequence(F.col("ds"), F.col("_upto"))).alias("as_of"),
        F.col("ds").alias("history_ds"),
        *HISTORY_COLUMNS,
    )


@dataclass(frozen=True)
class HistoryIndex:
    """Lookup tables for request history, built once per series.

    ``counties``: one row per series county with ``_known`` and its last complete history row
    ``_last``; ``by_day``: the latest complete history row of every county and day. Both are
    checkpointed, so their sizes can be counted without recomputing the sales aggregate; each is
    broadcast only when that count is small, else joined by shuffle.
    """

    counties: DataFrame
    by_day: DataFrame

    @classmethod
    def build(cls, series: DataFrame) -> "HistoryIndex":
        series = reliable_checkpoint(series)
        hist = reliable_checkpoint(complete_history(series))
        last = F.max(F.struct(F.col("ds").alias("history_ds"), *HISTORY_COLUMNS)).alias("_last")
        counties = reliable_checkpoint(
            series.groupBy("county").agg(F.lit(True).alias("_known"))
            .join(hist.groupBy("county").agg(last), "county", "left")
        )
        return cls(broadcast_if_small(counties),
                   broadcast_if_small(reliable_checkpoint(history_by_day(hist))))


def attach_history(requests: DataFrame, index: HistoryIndex) -> DataFrame:
    """Requests with the history columns of the county's latest complete row on or before
    ``forecast_date`` (NULL when there is none) and ``_known`` (the county has a series)."""
    req = requests.join(index.counties, "county", "left")
    earlier = F.coalesce(F.col("forecast_date") < F.col("_last.history_ds"), F.lit(False))
    dated = F.col("forecast_date").isNotNull()
    recent = req.where(~earlier).select(
        *requests.columns, "_known",
        *[F.when(dated, F.col(f"_last.{c}")).alias(c) for c in ("history_ds", *HISTORY_COLUMNS)])
    by_day = index.by_day.withColumnRenamed("as_of", "forecast_date")
    past = req.where(earlier).join(by_day, ["county", "forecast_date"], "left")
    return recent.unionByName(past.drop("_last"))


def request_features(requests: DataFrame, history: DataFrame | HistoryIndex,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One feature row per distinct request, with an ``error`` when it cannot be scored.

    ``history`` is the daily series, or a ``HistoryIndex`` already built from it. ``keep``
    names request columns to carry along after the feature columns.
    """
    index = history if isinstance(history, HistoryIndex) else HistoryIndex.build(history)
    req = attach_history(distinct_requests(requests), index)
    error = (
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN_COUNTY))
        .when(F.col("forecast_date").isNull(), F.lit(MISSING_DATE))
        .when(F.col("history_ds").isNull(), F.lit(NO_HISTORY))
    )
    req = req.withColumn("error", error)
    keep_history = {
        c: F.when(F.col("error").isNull(), F.col(c)) for c in [*HISTORY_COLUMNS, "history_ds"]
    }
    return req.withColumns(
        {**calendar_columns(F.col("forecast_date")), **keep_history}
    ).select(*REQUEST_FEATURE_COLUMNS, *keep)


def scoring_rows(requests: DataFrame, history: DataFrame | HistoryIndex) -> DataFrame:
    """Feature rows with ``error``: the feature error first, then the month check.

    The month check reads the request's own ``month``, carried with the features, so no join
    back to the requests is needed.
    """
    client = requests.withColumnRenamed("month", "client_month")
    rows = request_features(client, history, keep=("client_month",))
    return rows.withColumn(
        "error", F.coalesce(F.col("error"), month_error(F.col("client_month")))
    ).drop("client_month")


REQUEST_VALIDATION_SQL = """
SELECT DISTINCT request_id, month,
       CASE WHEN month IS NULL OR month NOT BETWEEN 1 AND 12
            THEN 'Invalid month value parsed.' END AS error
FROM forecast_requests
"""

REQUEST_FEATURES_SQL = """
WITH s AS (
  SELECT ordered_on AS ds, county_name AS county, COALESCE(SUM(sales_dollars), 0) AS y
  FROM liquor_sales WHERE county_name IS NOT NULL GROUP BY 1, 2
),
h AS (
  SELECT county, ds,
         LAG(y, 1) OVER w AS y_lag_1, LAG(y, 7) OVER w AS y_lag_7,
         LAG(y, 14) OVER w AS y_lag_14, LAG(y, 30) OVER w AS y_lag_30,
         AVG(y) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS y_rolling_mean_7,
         STDDEV_SAMP(y) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS y_rolling_std_7,
         AVG(y) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS y_rolling_mean_14,
         STDDEV_SAMP(y) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS y_rolling_std_14,
         AVG(y) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS y_rolling_mean_30,
         STDDEV_SAMP(y) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS y_rolling_std_30
  FROM s WINDOW w AS (PARTITION BY county ORDER BY ds)
),
c AS (
  SELECT * FROM h
  WHERE y_lag_1 IS NOT NULL AND y_lag_7 IS NOT NULL AND y_lag_14 IS NOT NULL
    AND y_lag_30 IS NOT NULL AND y_rolling_mean_7 IS NOT NULL AND y_rolling_std_7 IS NOT NULL
    AND y_rolling_mean_14 IS NOT NULL AND y_rolling_std_14 IS NOT NULL
    AND y_rolling_mean_30 IS NOT NULL AND y_rolling_std_30 IS NOT NULL
),
r AS (SELECT DISTINCT * FROM forecast_requests),
j AS (
  SELECT r.request_id, r.county, r.forecast_date, r.bottles, r.liters, r.transactions,
         c.ds AS history_ds, c.y_lag_1, c.y_lag_7, c.y_lag_14, c.y_lag_30,
         c.y_rolling_mean_7, c.y_rolling_std_7, c.y_rolling_mean_14, c.y_rolling_std_14,
         c.y_rolling_mean_30, c.y_rolling_std_30
  FROM r ASOF LEFT JOIN c ON r.county = c.county AND r.forecast_date >= c.ds
),
e AS (
  SELECT j.*,
         CASE WHEN county IS NULL OR county NOT IN (SELECT county FROM s) THEN 'unknown county'
              WHEN forecast_date IS NULL THEN 'missing date'
              WHEN history_ds IS NULL THEN 'no history' END AS err
  FROM j
)
SELECT request_id, county, forecast_date, bottles, liters, transactions,
       CAST(year(forecast_date) AS INTEGER) AS year,
       CAST(month(forecast_date) AS INTEGER) AS month,
       CAST(day(forecast_date) AS INTEGER) AS day,
       CAST(isodow(forecast_date) - 1 AS INTEGER) AS dayofweek,
       CAST(dayofyear(forecast_date) AS INTEGER) AS dayofyear,
       CAST(weekofyear(forecast_date) AS INTEGER) AS weekofyear,
       CAST(isodow(forecast_date) >= 6 AS INTEGER) AS is_weekend,
       CAST(day(forecast_date) = 1 AS INTEGER) AS is_month_start,
       CAST(forecast_date = last_day(forecast_date) AS INTEGER) AS is_month_end,
       CAST(day(forecast_date) = 1 AND month(forecast_date) IN (1, 4, 7, 10) AS INTEGER)
         AS is_quarter_start,
       CAST(forecast_date = last_day(forecast_date) AND month(forecast_date) IN (3, 6, 9, 12)
            AS INTEGER) AS is_quarter_end,
       CASE WHEN err IS NULL THEN y_lag_1 END AS y_lag_1,
       CASE WHEN err IS NULL THEN y_lag_7 END AS y_lag_7,
       CASE WHEN err IS NULL THEN y_lag_14 END AS y_lag_14,
       CASE WHEN err IS NULL THEN y_lag_30 END AS y_lag_30,
       CASE WHEN err IS NULL THEN y_rolling_mean_7 END AS y_rolling_mean_7,
       CASE WHEN err IS NULL THEN y_rolling_std_7 END AS y_rolling_std_7,
       CASE WHEN err IS NULL THEN y_rolling_mean_14 END AS y_rolling_mean_14,
       CASE WHEN err IS NULL THEN y_rolling_std_14 END AS y_rolling_std_14,
       CASE WHEN err IS NULL THEN y_rolling_mean_30 END AS y_rolling_mean_30,
       CASE WHEN err IS NULL THEN y_rolling_std_30 END AS y_rolling_std_30,
       CASE WHEN err IS NULL THEN history_ds END AS history_ds,
       err AS error
FROM e
"""
