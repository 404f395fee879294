"""Raw sales lines from a folder of CSV files, read with Spark's own CSV reader.

Files of one folder can have their columns in different orders. Their header lines are looked at
first; files with the same header are then read together, by many tasks even if one file is huge.
Only files with line breaks inside quotes have to be read by one task each.

A file is the unit of loading: it gives all of its records or, if it is faulty, none and a reason.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.sizing import broadcast_if_small
from salescast.schemas import LANDING_FILE_COLUMNS, SALES_COLUMNS
from salescast.sources.csv_files import CSV_OPTIONS
from salescast.storage import reliable_checkpoint

RAW_RECORD = "_raw_record"
# A comma that ends a field: an even number of quotes follows it.
FIELD_END = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'
REJECTED = "source_file string, reason string"


def describe_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, header, open_quote, broken_lines) of every file, from one pass over its lines.

    A line with an odd number of quotes goes on in the next one; a file with an odd number of them
    leaves one open.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("path"), "value",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        F.regexp_count("value", F.lit('"')).alias("quotes"))
    return lines.groupBy("path").agg(
        F.min_by("value", "place").alias("header"),
        (F.sum("quotes") % 2 == 1).alias("open_quote"),
        F.max(F.col("quotes") % 2 == 1).alias("broken_lines"))


def read_alike(spark: SparkSession, paths: list[str], header: list[str],
               broken_lines: bool) -> DataFrame:
    """The records of files with the same header: landing columns, where they stand, and whether
    they are ``too_long``."""
    fields = [f"c{i}" for i in range(len(header))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*fields, RAW_RECORD]])
    # Without column pruning, the reader compares every record's length with the header's.
    rows = spark.read.options(**CSV_OPTIONS).options(
        multiLine=broken_lines, columnNameOfCorruptRecord=RAW_RECORD, columnPruning=False,
    ).schema(schema).csv(paths)
    values = {c: F.nullif(F.col(fields[header.index(c)]), F.lit("")) if c in header
              else F.lit(None).cast("string") for c in LANDING_FILE_COLUMNS}
    longer = F.size(F.split(RAW_RECORD, FIELD_END)) > len(header)
    return rows.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.coalesce(F.col(RAW_RECORD).isNotNull() & longer, F.lit(False)).alias("too_long"),
        *[value.alias(c) for c, value in values.items()])


def with_line_numbers(rows: DataFrame) -> DataFrame:
    """Rows with ``line_no``: their number in their file, whose header is the first.

    Numbers are counted from the start of each block of a file; only the blocks are added up.
    """
    blocks = rows.groupBy("source_file", "block").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = blocks.select("source_file", "block", (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 2).alias("shift"))
    return rows.join(broadcast_if_small(starts), ["source_file", "block"]).withColumn(
        "line_no", F.col("at") + F.col("shift"))


def folder_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Raw landing lines of the files under ``folder`` that have every sales column, and
    (source_file, reason) of the rejected ones.

    Columns may come in any order; others are ignored. Every value stays text, and empty ones are
    NULL.
    """
    rejected, alike = [], {}
    for file in describe_files(spark, folder).collect():  # one row per file
        header = next(csv.reader([file["header"]]), [])
        missing = [c for c in SALES_COLUMNS if c not in header]
        if missing:
            rejected.append((file["path"], "missing columns: " + ", ".join(missing)))
        elif file["open_quote"]:
            rejected.append((file["path"], "a quote stays open"))
        else:
            alike.setdefault((tuple(header), file["broken_lines"]), []).append(unquote(file["path"]))
    faulty = spark.createDataFrame(rejected, REJECTED)
    columns = ["source_file", "line_no", *LANDING_FILE_COLUMNS]
    if not alike:
        nothing = T.StructType([
            T.StructField(c, T.LongType() if c == "line_no" else T.StringType()) for c in columns])
        return spark.createDataFrame([], nothing), faulty
    # Numbers count from the place that the reader gave each record, so they are stored with it.
    parts = [with_line_numbers(reliable_checkpoint(read_alike(spark, paths, list(header), broken)))
             for (header, broken), paths in alike.items()]
    rows = reduce(DataFrame.unionByName, parts)
    too_long = rows.where("too_long").select("source_file").distinct()
    faulty = faulty.union(
        too_long.select("source_file", F.lit("a record is longer than the header").alias("reason")))
    return rows.join(too_long, "source_file", "left_anti").select(*columns), faulty
