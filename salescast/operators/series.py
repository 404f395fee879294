"""Daily county series: one row per county and day with sales, bottles, liters and lines.

The series is the input of every forecasting feature. It is a single hash aggregate with
map-side partial sums, so a county that holds a large share of all lines costs one partial row
per task before the shuffle; after it, a county's series has at most one row per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.schemas import DAILY_SERIES_COLUMNS, WAREHOUSE_TO_SALES

TRAINING_START = date(2024, 1, 1)
TRAINING_END = date(2026, 1, 1)


def daily_series(
    sales: DataFrame,
    date_col: str = "ordered_on",
    county_col: str = "county_name",
    dollars_col: str = "sales_dollars",
    bottles_col: str = "sales_bottles",
    liters_col: str = "sales_liters",
    id_col: str = "invoice_id",
) -> DataFrame:
    """Aggregate sales lines to ``(ds, county, y, bottles, liters, transactions)``.

    Lines with a NULL county or date are dropped. Sums ignore NULLs and are 0 when every value
    is NULL; ``transactions`` counts lines with a non-NULL id (not distinct ids). County text
    is compared exactly, so case and trailing-space variants are separate series.
    """
    zero = F.lit(0.0)
    return (
        sales.where(F.col(county_col).isNotNull() & F.col(date_col).isNotNull())
        .groupBy(F.col(date_col).alias("ds"), F.col(county_col).alias("county"))
        .agg(
            F.coalesce(F.sum(dollars_col), zero).alias("y"),
            F.coalesce(F.sum(bottles_col), zero).alias("bottles"),
            F.coalesce(F.sum(liters_col), zero).alias("liters"),
            F.count(id_col).alias("transactions"),
        )
        .select(*DAILY_SERIES_COLUMNS)
    )


def warehouse_daily_series(
    warehouse: DataFrame, start: date = TRAINING_START, end: date = TRAINING_END
) -> DataFrame:
    """Daily county series of the warehouse source for ``start <= date < end``.

    The date bounds are plain comparisons on the scanned column, so they reach the Parquet
    reader as pushed filters.
    """
    rows = warehouse.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    names = {v: k for k, v in WAREHOUSE_TO_SALES.items()}
    return daily_series(
        rows,
        date_col=names["ordered_on"],
        county_col=names["county_name"],
        dollars_col=names["sales_dollars"],
        bottles_col=names["sales_bottles"],
        liters_col=names["sales_liters"],
        id_col=names["invoice_id"],
    )


DAILY_COUNTY_SERIES_SQL = """
SELECT ordered_on AS ds, county_name AS county,
       COALESCE(SUM(sales_dollars), 0) AS y,
       COALESCE(SUM(sales_bottles), 0) AS bottles,
       COALESCE(SUM(sales_liters), 0) AS liters,
       COUNT(invoice_id) AS transactions
FROM liquor_sales
WHERE county_name IS NOT NULL
GROUP BY 1, 2
"""

WAREHOUSE_DAILY_SERIES_SQL = """
SELECT date AS ds, county,
       COALESCE(SUM(sale_dollars), 0) AS y,
       COALESCE(SUM(bottles_sold), 0) AS bottles,
       COALESCE(SUM(volume_sold_liters), 0) AS liters,
       COUNT(invoice_and_item_number) AS transactions
FROM warehouse_sales
WHERE county IS NOT NULL AND date >= DATE '2024-01-01' AND date < DATE '2026-01-01'
GROUP BY 1, 2
"""
