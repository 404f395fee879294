"""Sales lines with corrections applied: only the newest version of each invoice line counts.

A line that was delivered again with other values is a new version of its invoice line; the same
values sent again are not. Batches of lines can be merged in any order and any number of times:
merging stores the lines, and when each version first arrived and which one is newest is decided over
all of them when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.schemas import LIQUOR_SALES_COLUMNS, LIQUOR_SALES_SCHEMA, SALES_COLUMNS
from salescast.sources.store import read_if_exists
from salescast.storage import join_path


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per ``invoice_id``: its version that arrived last.

    ``versions`` are distinct lines with their first arrival. Ties go to the greatest source file,
    then to the greatest values in column order, NULL being the least.
    """
    rest = [c for c in SALES_COLUMNS if c != "invoice_id"]
    newest = F.max(F.struct("received_at", "source_file", *rest)).alias("v")
    rows = versions.groupBy("invoice_id").agg(newest)
    return rows.select("invoice_id", *[
        F.col(f"v.{c}").alias(c) for c in LIQUOR_SALES_COLUMNS if c != "invoice_id"])


class CorrectedSales:
    """A stored sales table under ``root`` to which batches of arriving lines are merged.

    It is a Parquet table of lines, in a folder for each year of arrival. Storing a line again doesn't
    change when its version first arrived, so a merge that stopped half-way is simply repeated.

    Whole lines are wide, so they are shuffled only once: readers bring all lines of an invoice line
    together, and both its versions and the newest of them are found right there.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = join_path(root, "versions")

    def merge(self, lines: DataFrame) -> None:
        """Merge lines of any number of years, reading them once."""
        arrived = F.year("received_at").alias("arrived")
        lines.select(*LIQUOR_SALES_COLUMNS, arrived).write.mode("append").partitionBy(
            "arrived").parquet(self.path)

    def read(self) -> DataFrame:
        stored = read_if_exists(self.spark, self.path, LIQUOR_SALES_SCHEMA)
        if stored is None:
            stored = self.spark.createDataFrame([], LIQUOR_SALES_SCHEMA)
        first = F.min(F.struct("received_at", "source_file")).alias("first")
        versions = stored.repartition("invoice_id").groupBy(*SALES_COLUMNS).agg(first)
        return newest_versions(
            versions.select(*SALES_COLUMNS, "first.source_file", "first.received_at"))


APPLY_SALES_CORRECTIONS_SQL = f"""
WITH versions AS (
  SELECT {", ".join(SALES_COLUMNS)},
         MIN({{'r': received_at, 's': source_file}}) AS first
  FROM liquor_sales GROUP BY ALL
)
SELECT {", ".join(SALES_COLUMNS)}, first.s AS source_file, first.r AS received_at
FROM versions
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY invoice_id ORDER BY first.r DESC, first.s DESC,
  {", ".join(f"{c} DESC NULLS LAST" for c in SALES_COLUMNS[1:])}) = 1
"""
