"""Streaming sources: landing folders of Parquet files read as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salescast.schemas import FORECAST_REQUESTS_SCHEMA, LIQUOR_SALES_SCHEMA


def file_stream(spark: SparkSession, folder: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet files that appear in ``folder``, oldest files first.

    The file source remembers which files it has read in the query's checkpoint, so a
    restarted query reads only files it has not seen.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def sales_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Sales lines (23 columns) from delivered landing files."""
    return file_stream(spark, folder, LIQUOR_SALES_SCHEMA, **kw)


def request_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Forecast requests from logged request files."""
    return file_stream(spark, folder, FORECAST_REQUESTS_SCHEMA, **kw)
