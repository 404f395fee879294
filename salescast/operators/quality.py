"""Data-quality checks and profiles of the input tables.

Whole-row comparisons (duplicates, dedup) are hash aggregates on every column: Spark combines
repeated rows on the map side, so a row repeated many times is shuffled once per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.schemas import SALES_COLUMNS


class MissingColumnsError(ValueError):
    """An input lacks required columns; the message names them."""


def require_columns(df: DataFrame, required: list[str], source: str = "input") -> None:
    """Fail before any job runs when ``df`` lacks a required column.

    Only the schema is inspected; no data is read.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{source} is missing required columns: {', '.join(missing)}")


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact repeated rows kept once, comparing ``columns`` (all by default), NULL equal NULL."""
    cols = columns or df.columns
    return df.select(*cols).distinct()


def distinct_sales_rows(sales: DataFrame) -> DataFrame:
    """Sales lines deduplicated over the 21 sales columns, ignoring the delivering file.

    Corrected lines (same invoice, other amounts) are distinct and all kept. Idempotent.
    """
    return distinct_rows(sales, SALES_COLUMNS)


def row_surplus(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """One row ``(table_name, rows, surplus_rows)``; three equal rows add 2 to the surplus."""
    cols = columns or df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def duplicate_counts(sources: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Surplus copies per source: ``{name: (frame, compared columns)}`` to one row each."""
    parts = [row_surplus(df, name, cols) for name, (df, cols) in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def table_profile(
    df: DataFrame, table_name: str, date_col: str, county_col: str, columns: int | None = None
) -> DataFrame:
    """Rows, column count, date range and distinct non-NULL county values of one table."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.lit(columns if columns is not None else len(df.columns)).cast("int").alias("columns"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.countDistinct(county_col).alias("counties"),
    )


def approx_distinct_profile(
    df: DataFrame, columns: list[str], relative_sd: float = 0.01
) -> DataFrame:
    """Approximate distinct non-NULL values per column, one row per column.

    HyperLogLog++ sketches of fixed size are merged across tasks, so memory does not grow with
    the table. ``relative_sd`` 0.01 keeps the typical error near 1%.
    """
    counts = df.agg(
        *[F.approx_count_distinct(c, relative_sd).alias(c) for c in columns]
    )
    return counts.unpivot([], columns, "column_name", "distinct_estimate").select(
        "column_name", F.col("distinct_estimate").cast("bigint")
    )


def late_sales_by_year(sales: DataFrame) -> DataFrame:
    """Per order year: lines, lines received after the year ended, their files, last arrival.

    A line is late when ``received_at`` is on or after January 1 of the next year (UTC); such
    lines force a refresh to recompute a closed year.
    """
    year = F.year("ordered_on")
    next_year_start_us = F.unix_date(F.make_date(year + 1, F.lit(1), F.lit(1))).cast(
        "bigint"
    ) * F.lit(86_400_000_000)
    late = F.unix_micros("received_at") >= next_year_start_us
    return (
        sales.select(year.alias("year"), late.alias("_late"), "received_at", "source_file")
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("sales_rows"),
            F.count_if("_late").alias("late_rows"),
            F.countDistinct(F.when(F.col("_late"), F.col("source_file"))).alias("late_files"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def store_name_changes(sales: DataFrame) -> DataFrame:
    """Store numbers seen under more than one name, one row per number and name.

    The store mart groups by name, so such a store's totals split across names; the first and
    last order dates show when each name was in use.
    """
    names = sales.groupBy("store_no", "store_name").agg(
        F.min("ordered_on").alias("first_ordered_on"),
        F.max("ordered_on").alias("last_ordered_on"),
        F.count(F.lit(1)).alias("lines"),
    )
    per_store = Window.partitionBy("store_no")
    return names.withColumn("_names", F.count(F.lit(1)).over(per_store)).where(
        F.col("_names") > 1
    ).drop("_names")


def county_name_variants(sales: DataFrame) -> DataFrame:
    """County names that differ only in case or surrounding spaces, one row per spelling.

    The daily series compares county text exactly, so each spelling is its own series.
    """
    key = F.upper(F.trim(F.col("county_name")))
    spellings = sales.where(F.col("county_name").isNotNull()).groupBy(
        key.alias("county_key"), "county_name"
    ).agg(F.count(F.lit(1)).alias("lines"))
    per_key = Window.partitionBy("county_key")
    return spellings.withColumn("_spellings", F.count(F.lit(1)).over(per_key)).where(
        F.col("_spellings") > 1
    ).drop("_spellings")


DISTINCT_SALES_ROWS_SQL = """
SELECT DISTINCT invoice_id, ordered_on, store_no, store_name, store_address, store_city,
       store_zip_code, county_fips_code, county_name, category_code, category_name,
       vendor_number, vendor_name, item_no, im_desc, pack, bottle_volume_ml, sales_bottles,
       sales_dollars, sales_liters, sales_gallons
FROM liquor_sales
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT 'liquor_sales' AS table_name, (SELECT COUNT(*) FROM liquor_sales) AS rows,
       (SELECT COUNT(*) FROM liquor_sales) - (SELECT COUNT(*) FROM (
          SELECT DISTINCT * EXCLUDE (source_file, received_at) FROM liquor_sales)) AS surplus_rows
UNION ALL
SELECT 'sales_landing', (SELECT COUNT(*) FROM sales_landing),
       (SELECT COUNT(*) FROM sales_landing) - (SELECT COUNT(*) FROM (
          SELECT DISTINCT * EXCLUDE (source_file, line_no) FROM sales_landing))
UNION ALL
SELECT 'population_estimates', (SELECT COUNT(*) FROM population_estimates),
       (SELECT COUNT(*) FROM population_estimates) - (SELECT COUNT(*) FROM (
          SELECT DISTINCT * FROM population_estimates))
UNION ALL
SELECT 'warehouse_sales', (SELECT COUNT(*) FROM warehouse_sales),
       (SELECT COUNT(*) FROM warehouse_sales) - (SELECT COUNT(*) FROM (
          SELECT DISTINCT * FROM warehouse_sales))
"""

SALES_PROFILE_SQL = """
SELECT 'liquor_sales' AS table_name, COUNT(*) AS rows, 23 AS columns,
       MIN(ordered_on) AS first_date, MAX(ordered_on) AS last_date,
       COUNT(DISTINCT county_name) AS counties
FROM liquor_sales
UNION ALL
SELECT 'warehouse_sales', COUNT(*), 24, MIN(date), MAX(date), COUNT(DISTINCT county)
FROM warehouse_sales
"""

LATE_SALES_BY_YEAR_SQL = """
SELECT CAST(year(ordered_on) AS INTEGER) AS year,
       COUNT(*) AS sales_rows,
       COUNT(*) FILTER (WHERE received_at >= make_timestamptz(year(ordered_on) + 1, 1, 1, 0, 0, 0, 'UTC'))
         AS late_rows,
       COUNT(DISTINCT source_file) FILTER (
         WHERE received_at >= make_timestamptz(year(ordered_on) + 1, 1, 1, 0, 0, 0, 'UTC'))
         AS late_files,
       MAX(received_at) AS last_received_at
FROM liquor_sales
GROUP BY 1
"""

STORE_NAME_CHANGES_SQL = """
WITH n AS (
  SELECT store_no, store_name, MIN(ordered_on) AS first_ordered_on,
         MAX(ordered_on) AS last_ordered_on, COUNT(*) AS lines
  FROM liquor_sales GROUP BY 1, 2
)
SELECT * FROM n WHERE store_no IN (SELECT store_no FROM n GROUP BY 1 HAVING COUNT(*) > 1)
"""

COUNTY_NAME_VARIANTS_SQL = """
WITH v AS (
  SELECT upper(trim(county_name)) AS county_key, county_name, COUNT(*) AS lines
  FROM liquor_sales WHERE county_name IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM v WHERE county_key IN (SELECT county_key FROM v GROUP BY 1 HAVING COUNT(*) > 1)
"""
