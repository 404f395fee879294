"""Appending rows to a stored table with row ids, load times and replay protection.

Rows come in batches named by a batch column: for sales lines the delivered file, for scored
predictions the scoring batch. A load appends every batch not yet recorded in the table's
ledger, in one Spark job, into a new folder ``<table>/load=<n>-<attempt>``; then it appends one
ledger row per batch (rows written, id range, folder, time). The ledger is the commit record:

* a rerun skips batches already in the ledger, so nothing is appended twice;
* a load that stopped before its ledger rows were written is redone into a new folder under the
  same load number; the stopped attempt's folder is never read (nor deleted);
* readers only see folders that the ledger names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.schemas import LIQUOR_SALES_SCHEMA
from salescast.sources.store import read_if_exists
from salescast.storage import join_path

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("load", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class AuditedTable:
    """An append-only table with ``id`` and ``created_at`` columns added to ``schema``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "sales",
                 schema: T.StructType = LIQUOR_SALES_SCHEMA, batch_col: str = "source_file"):
        self.spark = spark
        self.data_path = join_path(root, name)
        self.ledger_path = join_path(root, f"{name}_ledger")
        self.batch_col = batch_col
        self.schema = schema
        self.columns = schema.fieldNames()

    def create_if_absent(self) -> None:
        """Create the ledger (and so the table) if it does not exist yet."""
        if self._ledger() is None:
            empty = self.spark.createDataFrame([], LEDGER_SCHEMA)
            empty.coalesce(1).write.mode("append").parquet(self.ledger_path)

    def _ledger(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.ledger_path, LEDGER_SCHEMA)

    def ledger(self) -> DataFrame:
        """Rows written per batch, one row per appended batch."""
        ledger = self._ledger()
        if ledger is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return ledger

    def append(self, lines: DataFrame) -> DataFrame:
        """Append the batches of ``lines`` not yet stored; return their ledger rows."""
        self.create_if_absent()
        ledger = self.ledger()
        state = ledger.agg(
            F.coalesce(F.max("load"), F.lit(0)).alias("last_load"),
            F.coalesce(F.max("last_id"), F.lit(-1)).alias("last_id"),
        ).first()
        load, base_id = state["last_load"] + 1, state["last_id"] + 1
        done = ledger.select("batch").distinct()
        rows_in = lines.select(*self.columns)
        pending = rows_in.join(
            done, rows_in[self.batch_col].cast("string").eqNullSafe(done["batch"]), "left_anti"
        )
        rows = pending.select(
            (F.lit(base_id) + F.monotonically_increasing_id()).alias("id"),
            *self.columns,
            F.current_timestamp().alias("created_at"),
        )
        folder = join_path(self.data_path, f"load={load}-{uuid.uuid4().hex[:12]}")
        rows.write.parquet(folder)
        written = (
            self.spark.read.parquet(folder)
            .groupBy(F.col(self.batch_col).cast("string").alias("batch"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"),
            )
            .select("batch", F.lit(load).cast("long").alias("load"), "rows",
                    "first_id", "last_id", F.lit(folder).alias("folder"),
                    F.current_timestamp().alias("committed_at"))
        )
        # One file, so that the commit is there as a whole or not at all.
        written.coalesce(1).write.mode("append").parquet(self.ledger_path)
        return self.ledger().where(F.col("load") == load)

    def read(self) -> DataFrame:
        """The stored rows of committed batches, each from the folder that its ledger row names.

        A folder can hold a batch that was stored again by a later load; only the ledger's pairs
        of batch and folder count.
        """
        committed = self.ledger().select("batch", "folder").distinct()
        folders = [r["folder"] for r in committed.select("folder").distinct().collect()]
        schema = T.StructType(
            [T.StructField("id", T.LongType()), *self.schema.fields,
             T.StructField("created_at", T.TimestampType())]
        )
        if not folders:
            return self.spark.createDataFrame([], schema)
        load = r"(load=[^/]+)"
        stored = self.spark.read.schema(schema).parquet(*folders).select(
            "*", F.regexp_extract("_metadata.file_path", load, 1).alias("_load"))
        pairs = committed.select(
            F.col("batch").alias("_batch"), F.regexp_extract("folder", load, 1).alias("_from"))
        return stored.join(
            pairs, stored[self.batch_col].cast("string").eqNullSafe(pairs["_batch"])
            & (stored["_load"] == pairs["_from"]), "left_semi").select(*schema.fieldNames())
