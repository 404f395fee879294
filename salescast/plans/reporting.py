"""Reporting queries over the stored sales and population tables.

Each function takes a session and the folder that holds the input tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import marts, quality, revisions, seasonality
from salescast.schemas import LIQUOR_SALES_COLUMNS, SALES_COLUMNS, WAREHOUSE_SALES_COLUMNS
from salescast.sources.tables import read_table


def _sales(spark, base_dir):
    return read_table(spark, base_dir, "liquor_sales")


def _population(spark, base_dir):
    return read_table(spark, base_dir, "population_estimates")


def county_sales_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per county, product and year with the county's population estimate attached."""
    return marts.county_sales(_sales(spark, base_dir), _population(spark, base_dir))


def current_estimate_county_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """County mart that joins only current annual population estimates."""
    return marts.county_sales(
        _sales(spark, base_dir), _population(spark, base_dir), current_only=True
    )


def store_sales_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per store name, product, year and month."""
    return marts.store_sales(_sales(spark, base_dir))


def county_price_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean price per liter per county, year, month and category."""
    return marts.county_prices(_sales(spark, base_dir))


def ordered_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of the three marts in report order, numbered within their mart."""
    built = {
        "county_sales": county_sales_mart(spark, base_dir),
        "store_sales": store_sales_mart(spark, base_dir),
        "county_prices": county_price_mart(spark, base_dir),
    }
    columns = {
        "county": "string", "store": "string", "product": "string", "category": "string",
        "year": "int", "month": "int", "county_population": "int",
    }
    parts = []
    for name, mart in built.items():
        value = "average_price_per_liter" if name == "county_prices" else "total_sales"
        rows = marts.numbered(marts.ordered_mart(mart, name))
        parts.append(rows.select(
            F.lit(name).alias("mart"), F.col("position").cast("long").alias("position"),
            *[(F.col(c) if c in mart.columns else F.lit(None)).cast(kind).alias(c)
              for c, kind in columns.items()],
            F.col(value).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def sales_with_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales line with its county's population estimate for the order year."""
    return marts.sales_with_population(_sales(spark, base_dir), _population(spark, base_dir))


def population_fanout_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """County-years with more than one County population row."""
    return marts.population_fanout(_population(spark, base_dir))


def distinct_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines with exact repeats over the 21 sales columns removed."""
    return quality.distinct_sales_rows(_sales(spark, base_dir))


def duplicate_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus copies of whole rows in each source, compared on the source's file columns."""
    landing = read_table(spark, base_dir, "sales_landing")
    return quality.duplicate_counts(
        {
            "liquor_sales": (_sales(spark, base_dir), SALES_COLUMNS),
            "sales_landing": (landing, SALES_COLUMNS + ["store_location"]),
            "population_estimates": (_population(spark, base_dir), None),
            "warehouse_sales": (read_table(spark, base_dir, "warehouse_sales"), None),
        }
    )


def sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, date range and distinct counties of both sales sources."""
    sales = quality.table_profile(
        _sales(spark, base_dir), "liquor_sales", "ordered_on", "county_name",
        columns=len(LIQUOR_SALES_COLUMNS),
    )
    warehouse = quality.table_profile(
        read_table(spark, base_dir, "warehouse_sales"), "warehouse_sales", "date", "county",
        columns=len(WAREHOUSE_SALES_COLUMNS),
    )
    return sales.unionByName(warehouse)


def approx_distinct_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct counts of key sales columns."""
    return quality.approx_distinct_profile(
        _sales(spark, base_dir), ["invoice_id", "store_no", "store_name", "item_no", "county_name"]
    )


def late_sales_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order year, lines that arrived after the year had ended."""
    return quality.late_sales_by_year(_sales(spark, base_dir))


def store_name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store numbers seen under more than one name, with when each name was used."""
    return quality.store_name_changes(_sales(spark, base_dir))


def county_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """County spellings that differ only in case or spaces, and their line counts."""
    return quality.county_name_variants(_sales(spark, base_dir))


def county_sales_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales dollars per resident by county FIPS code and year, from current estimates."""
    return marts.county_sales_per_capita(_sales(spark, base_dir), _population(spark, base_dir))


def sales_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order month's totals as they were known at every later month end."""
    return revisions.revision_history(_sales(spark, base_dir))


def seasonally_adjusted_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales per county with trend, seasonal part and seasonally adjusted figure."""
    return seasonality.seasonally_adjusted(seasonality.monthly_sales(_sales(spark, base_dir)))
