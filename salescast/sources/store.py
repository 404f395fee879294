"""A folder of stored tables that readers never see half-written or empty.

Every write of a table goes to a new folder ``<root>/<table>/v=<n>-<attempt>`` that no earlier
write used. Only after the write has committed is ``(table, version, rows, path)`` appended to a
small catalog table ``<root>/_catalog``; readers take the newest catalogued version. A job that
fails part-way leaves an uncatalogued folder that no reader sees, and the previous version stays
current. Nothing is overwritten or deleted: old versions are kept, so a reader that started
before a replace finishes on the version it began with.

One writer per table at a time is assumed, as with a scheduled job.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.storage import join_path

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
    ]
)


def read_if_exists(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was ever written there."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._versions: dict[str, tuple[int, int, str]] | None = None

    def path(self, name: str, *parts: str) -> str:
        return join_path(self.root, name, *parts)

    def _catalog(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.path("_catalog"), CATALOG_SCHEMA)

    def _load_versions(self) -> dict[str, tuple[int, int, str]]:
        """``{table: (version, rows, path)}`` of the newest commits, read once per store object.

        The store's own commits keep it current afterwards (one writer per table).
        """
        if self._versions is None:
            cat = self._catalog()
            rows = [] if cat is None else cat.groupBy("table_name").agg(
                F.max_by(F.struct("version", "rows", "path"), "version").alias("v")
            ).collect()
            self._versions = {
                r["table_name"]: (r["v"]["version"], r["v"]["rows"], r["v"]["path"]) for r in rows
            }
        return self._versions

    def versions(self) -> dict[str, int]:
        """Newest committed version of every stored table."""
        return {name: v[0] for name, v in self._load_versions().items()}

    def current_rows(self, name: str) -> int:
        """Row count of the current version, as recorded when it was written."""
        return int(self._load_versions().get(name, (0, 0, ""))[1])

    def current_version(self, name: str) -> int | None:
        return self.versions().get(name)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        current = self._load_versions().get(name)
        if current is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(current[2])

    def publish_all(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write several tables and make them current together, with one catalog entry.

        Readers switch to all new versions at once (a consistent set of marts, say); if any
        write fails, none of the new versions becomes current. The writes are independent
        Spark jobs into separate folders, so they are submitted together and share the cluster.
        """
        self._load_versions()
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(self._write, name, df) for name, df in tables.items()}
            written = {name: f.result() for name, f in futures.items()}
        self._commit_many([(name, *info) for name, info in written.items()])
        return {name: info[1] for name, info in written.items()}

    def _write(self, name: str, df: DataFrame,
               partition_by: list[str] | None = None) -> tuple[int, int, str]:
        """Write the next version of ``name`` into a new folder: ``(version, rows, path)``."""
        version = (self.current_version(name) or 0) + 1
        attempt = uuid.uuid4().hex[:12]
        obs = Observation(f"rows_{name}_{version}_{attempt}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.path(name, f"v={version}-{attempt}")
        writer.parquet(path)
        return version, int(obs.get["rows"]), path

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version of ``name`` and make it current; return its rows.

        The row count is observed during the write itself, not by a second pass. A rerun after
        a failure writes the same next version into a new folder; the failed one stays unread.
        """
        version, rows, path = self._write(name, df, partition_by)
        self._commit_many([(name, version, rows, path)])
        return rows

    def create_if_absent(self, name: str, schema: T.StructType) -> bool:
        """Create an empty first version of ``name``; False when it already exists."""
        if self.exists(name):
            return False
        self.publish(name, self.spark.createDataFrame([], schema))
        return True

    def _commit_many(self, entries: list[tuple[str, int, int, str]]) -> None:
        now = datetime.now(timezone.utc)
        rows = [(name, version, count, now, path) for name, version, count, path in entries]
        self.spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(self.path("_catalog"))
        versions = self._load_versions()
        for name, version, count, path in entries:
            versions[name] = (version, count, path)
