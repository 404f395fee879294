"""History features and targets over the daily county series.

All offsets count rows (observations), not days; missing days are not filled. Every column is a
window function over the same ``partitionBy(county).orderBy(ds)`` spec, so Spark plans one
exchange and one sort for all of them. A partition is one county's series (at most one row per
calendar day), so a county's share of the raw sales lines does not change the window's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.calendar import calendar_columns
from salescast.schemas import (
    DEFAULT_HORIZON,
    LAGS,
    ROLLING_WINDOWS,
    SAME_DAY_COLUMNS,
    SUPERVISED_COLUMNS,
)


def series_window(county: str = "county", ds: str = "ds"):
    return Window.partitionBy(county).orderBy(ds)


def lag_columns(lags=LAGS) -> dict[str, Column]:
    """``y_lag_k``: y of the row k rows earlier in the same county, NULL if there is none."""
    w = series_window()
    return {f"y_lag_{k}": F.lag("y", k).over(w) for k in lags}


def rolling_columns(windows=ROLLING_WINDOWS, include_current: bool = True) -> dict[str, Column]:
    """Rolling mean and sample standard deviation of y over the last n rows.

    With ``include_current`` the frame is the current row and up to n-1 before it, partial at
    the start of a series (the first row's mean is its y; a one-row deviation is NULL).
    Without it the frame is the n rows before the current one, which keeps the current value
    out of features that predict it.
    """
    w = series_window()
    cols = {}
    for n in windows:
        frame = w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)
        cols[f"y_rolling_mean_{n}"] = F.avg("y").over(frame)
        cols[f"y_rolling_std_{n}"] = F.stddev_samp("y").over(frame)
    return cols


def with_lags(series: DataFrame, lags=LAGS) -> DataFrame:
    return series.withColumns(lag_columns(lags))


def with_rolling(series: DataFrame, windows=ROLLING_WINDOWS, include_current=True) -> DataFrame:
    return series.withColumns(rolling_columns(windows, include_current))


def with_horizon_target(series: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """``target_y`` and ``target_ds``: y and date of the row ``horizon`` rows later."""
    w = series_window()
    return series.withColumns(
        {"target_ds": F.lead("ds", horizon).over(w), "target_y": F.lead("y", horizon).over(w)}
    )


def supervised_table(
    series: DataFrame, horizon: int = DEFAULT_HORIZON, keep_target_ds: bool = False
) -> DataFrame:
    """Daily series + calendar + lag + rolling features + ``target_y``, horizon rows ahead.

    Features are computed on the full series, then row i of a county (0-based by ds) is kept
    when ``max(LAGS) <= i <= n - 1 - horizon``: every lag and rolling frame is full and the
    target exists. A county with n rows yields ``max(0, n - max(LAGS) - horizon)`` rows.
    """
    w = series_window()
    cols = {
        **calendar_columns(F.col("ds")),
        **lag_columns(),
        **rolling_columns(),
        "target_ds": F.lead("ds", horizon).over(w),
        "target_y": F.lead("y", horizon).over(w),
        "_row": F.row_number().over(w),
    }
    table = series.withColumns(cols).where(
        (F.col("_row") > max(LAGS)) & F.col("target_ds").isNotNull()
    )
    out = SUPERVISED_COLUMNS + (["target_ds"] if keep_target_ds else [])
    return table.select(*out)


def outlook_rows(series: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The rows that ``supervised_table`` drops for want of a target: each county's last ones.

    They have the same features, and ``step``: which observation after the county's last one lies
    ``horizon`` rows ahead of them.
    """
    w = series_window()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {
        **calendar_columns(F.col("ds")),
        **lag_columns(),
        **rolling_columns(),
        "_row": F.row_number().over(w),
        "_rows": F.count(F.lit(1)).over(whole),
    }
    rows = series.withColumns(cols).withColumn("step", F.expr(f"int(_row + {horizon} - _rows)"))
    return rows.where((F.col("_row") > max(LAGS)) & (F.col("step") >= 1)).drop("_row", "_rows")


def same_day_table(series: DataFrame) -> DataFrame:
    """Supervised rows for predicting the same day's y from earlier days only.

    Rolling features use the n rows before the current one; the label is y itself. Row i is
    kept when ``i >= max(LAGS)``, so every frame is full.
    """
    w = series_window()
    cols = {
        **calendar_columns(F.col("ds")),
        **lag_columns(),
        **rolling_columns(include_current=False),
        "_row": F.row_number().over(w),
    }
    return series.withColumns(cols).where(F.col("_row") > max(LAGS)).select(*SAME_DAY_COLUMNS)


def series_with_history(series: DataFrame) -> DataFrame:
    """Daily series with its ten history columns on every row (no rows dropped)."""
    return series.withColumns({**lag_columns(), **rolling_columns()})


_SERIES_CTE = """
WITH s AS (
  SELECT ordered_on AS ds, county_name AS county,
         COALESCE(SUM(sales_dollars), 0) AS y,
         COALESCE(SUM(sales_bottles), 0) AS bottles,
         COALESCE(SUM(sales_liters), 0) AS liters,
         COUNT(invoice_id) AS transactions
  FROM liquor_sales WHERE county_name IS NOT NULL GROUP BY 1, 2
)
"""

LAG_FEATURES_SQL = _SERIES_CTE + """
SELECT ds, county, y,
       LAG(y, 1) OVER w AS y_lag_1, LAG(y, 7) OVER w AS y_lag_7,
       LAG(y, 14) OVER w AS y_lag_14, LAG(y, 30) OVER w AS y_lag_30
FROM s WINDOW w AS (PARTITION BY county ORDER BY ds)
"""

ROLLING_MEAN_FEATURES_SQL = _SERIES_CTE + """
SELECT ds, county, y,
       AVG(y) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS y_rolling_mean_7,
       AVG(y) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS y_rolling_mean_14,
       AVG(y) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS y_rolling_mean_30
FROM s WINDOW w AS (PARTITION BY county ORDER BY ds)
"""

ROLLING_STD_FEATURES_SQL = _SERIES_CTE + """
SELECT ds, county, y,
       STDDEV_SAMP(y) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS y_rolling_std_7,
       STDDEV_SAMP(y) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS y_rolling_std_14,
       STDDEV_SAMP(y) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS y_rolling_std_30
FROM s WINDOW w AS (PARTITION BY county ORDER BY ds)
"""

HORIZON_TARGET_SQL = _SERIES_CTE + """
SELECT ds, county, y,
       LEAD(ds, 30) OVER w AS target_ds, LEAD(y, 30) OVER w AS target_y
FROM s WINDOW w AS (PARTITION BY county ORDER BY ds)
"""

_FEATURES_SELECT = """
  SELECT ds, county, y, bottles, liters, transactions,
       CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month,
       CAST(day(ds) AS INTEGER) AS day, CAST(isodow(ds) - 1 AS INTEGER) AS dayofweek,
       CAST(dayofyear(ds) AS INTEGER) AS dayofyear, CAST(weekofyear(ds) AS INTEGER) AS weekofyear,
       CAST(isodow(ds) >= 6 AS INTEGER) AS is_weekend,
       CAST(day(ds) = 1 AS INTEGER) AS is_month_start,
       CAST(ds = last_day(ds) AS INTEGER) AS is_month_end,
       CAST(day(ds) = 1 AND month(ds) IN (1, 4, 7, 10) AS INTEGER) AS is_quarter_start,
       CAST(ds = last_day(ds) AND month(ds) IN (3, 6, 9, 12) AS INTEGER) AS is_quarter_end,
       LAG(y, 1) OVER w AS y_lag_1, LAG(y, 7) OVER w AS y_lag_7,
       LAG(y, 14) OVER w AS y_lag_14, LAG(y, 30) OVER w AS y_lag_30,
"""

_SUPERVISED_CTES = _SERIES_CTE + """
, f AS (""" + _FEATURES_SELECT + """
       AVG(y) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS y_rolling_mean_7,
       STDDEV_SAMP(y) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS y_rolling_std_7,
       AVG(y) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS y_rolling_mean_14,
       STDDEV_SAMP(y) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS y_rolling_std_14,
       AVG(y) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS y_rolling_mean_30,
       STDDEV_SAMP(y) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS y_rolling_std_30,
       LEAD(y, 30) OVER w AS target_y,
       LEAD(ds, 30) OVER w AS target_ds,
       ROW_NUMBER() OVER w - 1 AS i,
       COUNT(*) OVER (PARTITION BY county) AS n
  FROM s WINDOW w AS (PARTITION BY county ORDER BY ds)
)
, sup AS (SELECT * EXCLUDE (i, n) FROM f WHERE i >= 30 AND i <= n - 31)
"""

SUPERVISED_TABLE_SQL = _SUPERVISED_CTES + "SELECT * EXCLUDE (target_ds) FROM sup"

SAME_DAY_SUPERVISED_TABLE_SQL = _SERIES_CTE + """
, f AS (""" + _FEATURES_SELECT + """
       AVG(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS y_rolling_mean_7,
       STDDEV_SAMP(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS y_rolling_std_7,
       AVG(y) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS y_rolling_mean_14,
       STDDEV_SAMP(y) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS y_rolling_std_14,
       AVG(y) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS y_rolling_mean_30,
       STDDEV_SAMP(y) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS y_rolling_std_30,
       ROW_NUMBER() OVER w - 1 AS i
  FROM s WINDOW w AS (PARTITION BY county ORDER BY ds)
)
SELECT * EXCLUDE (i) FROM f WHERE i >= 30
"""

# Common table expressions ending in ``sup``: the supervised rows of the sales table (horizon
# 30) with ``target_ds``, shared by the split queries.
SUPERVISED_ROWS_CTES = _SUPERVISED_CTES
