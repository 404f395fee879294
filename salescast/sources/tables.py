"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salescast.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (never inferred).

    Filters and projections applied to the result reach the Parquet scan, so a query that needs
    two columns of ``liquor_sales`` reads only those two.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))
