"""The warehouse sales source under canonical sales column names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.series import TRAINING_END, TRAINING_START
from salescast.schemas import SALES_COLUMNS, WAREHOUSE_SALES_SCHEMA, WAREHOUSE_TO_SALES

# Canonical columns the warehouse has; county_fips_code has no counterpart (the warehouse's
# county_number is an ordinal, not a FIPS code).
WAREHOUSE_SALES_OUTPUT = [c for c in SALES_COLUMNS if c != "county_fips_code"]


def conform_warehouse(rows: DataFrame) -> DataFrame:
    """Rename warehouse columns to sales names and keep the canonical ones, values unchanged."""
    return rows.withColumnsRenamed(WAREHOUSE_TO_SALES).select(*WAREHOUSE_SALES_OUTPUT)


def load_warehouse_sales(
    spark: SparkSession,
    path: str,
    start: date = TRAINING_START,
    end: date = TRAINING_END,
    fmt: str = "parquet",
) -> DataFrame:
    """Warehouse rows with ``start <= date < end`` under canonical names.

    The source is read with its declared schema; the date bounds are simple comparisons on
    the scanned column, so they are pushed into the scan. Read errors propagate instead of
    yielding an empty frame.
    """
    rows = spark.read.format(fmt).schema(WAREHOUSE_SALES_SCHEMA).load(path)
    in_range = (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))
    return conform_warehouse(rows.where(in_range))


LOAD_WAREHOUSE_SALES_SQL = """
SELECT invoice_and_item_number AS invoice_id, date AS ordered_on, store_number AS store_no,
       store_name, address AS store_address, city AS store_city, zip_code AS store_zip_code,
       county AS county_name, category AS category_code, category_name, vendor_number,
       vendor_name, item_number AS item_no, item_description AS im_desc, pack, bottle_volume_ml,
       bottles_sold AS sales_bottles, sale_dollars AS sales_dollars,
       volume_sold_liters AS sales_liters, volume_sold_gallons AS sales_gallons
FROM warehouse_sales
WHERE date >= DATE '2024-01-01' AND date < DATE '2026-01-01'
"""
