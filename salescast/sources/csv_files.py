"""CSV exports for outside review, and reading them back.

Quotes inside values are doubled (``escape='"'``), as spreadsheet tools write them. Text is written
exactly, spaces at its ends included; a missing value is an empty field and an empty text a quoted
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.sizing import broadcast_if_small
from salescast.storage import reliable_checkpoint

CSV_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Stands for a quoted empty field while reading, so that it differs from a missing value.
EMPTY_TEXT = "﷐"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header line into ``path``, which must not exist yet.

    Text holding the delimiter, a quote or a newline is quoted, with inner quotes doubled.
    Each task writes its own part file with its own header; the rows of a sorted frame are in order
    if the files are read by name. ``single_file`` gathers all rows into one task and file; use it
    only for outputs of known small size.
    """
    out = df.coalesce(1) if single_file else df
    out.write.options(**CSV_OPTIONS).csv(path)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).options(
        multiLine="true", emptyValue=EMPTY_TEXT).schema(schema).csv(path)


def _values(schema: T.StructType) -> list:
    return [
        F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by ``write_csv`` back with declared types."""
    return _read(spark, path, schema).select(*_values(schema))


def read_numbered(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like ``read_csv``, with each row's ``position`` (from 1) over all files, taken by name.

    A file is read by one task from top to bottom, so only the files' sizes have to be added up.
    """
    rows = reliable_checkpoint(_read(spark, path, schema).select(
        *_values(schema), F.col("_metadata.file_name").alias("file"),
        F.monotonically_increasing_id().alias("at")))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("file").orderBy("at"))
    return rows.withColumn("place", place).join(broadcast_if_small(files), "file").select(
        (F.col("before") + F.col("place")).alias("position"), *schema.fieldNames())
