"""Which landing files changed since the last successful load.

The current listing (from ``binaryFile`` metadata or a stored listing table) is compared with the
manifest that successful loads append to. Only the latest manifest entry of a path counts. A
file is new, deleted, changed (other modification time or length) or unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``(path, modification_time, length)`` of the files under ``folder``.

    Only file metadata is selected, so the ``binaryFile`` source does not read file contents.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length")
    )


def latest_manifest(manifest: DataFrame) -> DataFrame:
    """The manifest entry with the greatest ``loaded_at`` of every path."""
    return manifest.groupBy("path").agg(
        F.max_by(F.struct("modification_time", "length", "loaded_at"), "loaded_at").alias("m")
    ).select("path", "m.modification_time", "m.length", "m.loaded_at")


def changed_sources(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify every path of the listing or the manifest as new, deleted, changed or unchanged.

    Paths compare exactly. ``modification_time`` and ``length`` are the listing's (NULL for
    deleted paths); ``loaded_at`` is the latest load (NULL for new paths).
    """
    cur = listing.select(
        "path", F.col("modification_time").alias("cur_time"), F.col("length").alias("cur_len"),
        F.lit(True).alias("_listed"),
    )
    old = latest_manifest(manifest).select(
        "path", F.col("modification_time").alias("old_time"), F.col("length").alias("old_len"),
        "loaded_at", F.lit(True).alias("_loaded"),
    )
    both = cur.join(old, "path", "full_outer")
    status = (
        F.when(F.col("_loaded").isNull(), "new")
        .when(F.col("_listed").isNull(), "deleted")
        .when(
            ~F.col("cur_time").eqNullSafe(F.col("old_time"))
            | ~F.col("cur_len").eqNullSafe(F.col("old_len")),
            "changed",
        )
        .otherwise("unchanged")
    )
    return both.select(
        "path",
        status.alias("status"),
        F.col("cur_time").alias("modification_time"),
        F.col("cur_len").alias("length"),
        "loaded_at",
    )


CHANGED_SOURCES_SQL = """
WITH m AS (
  SELECT path, arg_max(modification_time, loaded_at) AS old_time,
         arg_max(length, loaded_at) AS old_len, MAX(loaded_at) AS loaded_at
  FROM file_manifest GROUP BY path
)
SELECT COALESCE(l.path, m.path) AS path,
       CASE WHEN m.path IS NULL THEN 'new'
            WHEN l.path IS NULL THEN 'deleted'
            WHEN l.modification_time <> m.old_time OR l.length <> m.old_len THEN 'changed'
            ELSE 'unchanged' END AS status,
       l.modification_time, l.length, m.loaded_at
FROM file_listing l FULL OUTER JOIN m ON l.path = m.path
"""
