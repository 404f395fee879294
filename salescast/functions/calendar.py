"""Calendar parts and 0/1 calendar flags of a date column, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.schemas import CALENDAR_COLUMNS


def _flag(cond: Column) -> Column:
    """1 or 0; NULL when the date is NULL."""
    return F.when(cond, 1).when(~cond, 0)


def calendar_columns(ds: Column) -> dict[str, Column]:
    """Calendar parts of ``ds`` by output name.

    ``dayofweek`` counts Monday as 0 through Sunday as 6 (``weekday``, not Spark's
    ``dayofweek``, which starts at Sunday = 1). ``weekofyear`` is the ISO week, while ``year``
    stays the calendar year, so 2024-12-30 is year 2024, week 1.
    """
    weekday = F.weekday(ds)
    month = F.month(ds)
    day = F.dayofmonth(ds)
    month_end = ds == F.last_day(ds)
    cols = {
        "year": F.year(ds),
        "month": month,
        "day": day,
        "dayofweek": weekday,
        "dayofyear": F.dayofyear(ds),
        "weekofyear": F.weekofyear(ds),
        "is_weekend": _flag(weekday >= 5),
        "is_month_start": _flag(day == 1),
        "is_month_end": _flag(month_end),
        "is_quarter_start": _flag((day == 1) & (month % 3 == 1)),
        "is_quarter_end": _flag(month_end & (month % 3 == 0)),
    }
    return {name: cols[name].cast("int") for name in CALENDAR_COLUMNS}


def with_calendar(df: DataFrame, date_col: str = "ds") -> DataFrame:
    """Add the eleven calendar columns of ``date_col``."""
    return df.withColumns(calendar_columns(F.col(date_col)))


CALENDAR_FEATURES_SQL = """
SELECT ds,
       CAST(year(ds) AS INTEGER) AS year,
       CAST(month(ds) AS INTEGER) AS month,
       CAST(day(ds) AS INTEGER) AS day,
       CAST(isodow(ds) - 1 AS INTEGER) AS dayofweek,
       CAST(dayofyear(ds) AS INTEGER) AS dayofyear,
       CAST(weekofyear(ds) AS INTEGER) AS weekofyear,
       CAST(isodow(ds) >= 6 AS INTEGER) AS is_weekend,
       CAST(day(ds) = 1 AS INTEGER) AS is_month_start,
       CAST(ds = last_day(ds) AS INTEGER) AS is_month_end,
       CAST(day(ds) = 1 AND month(ds) IN (1, 4, 7, 10) AS INTEGER) AS is_quarter_start,
       CAST(ds = last_day(ds) AND month(ds) IN (3, 6, 9, 12) AS INTEGER) AS is_quarter_end
FROM (SELECT DISTINCT ordered_on AS ds FROM liquor_sales)
"""
