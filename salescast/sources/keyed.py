"""Stored tables that hold every key once, however often a job is run again.

What is stored already is the record of what was done: rows are appended only if their key isn't in
the table yet. A job that stopped half-way is simply run again and adds what is missing.

Rows lie in folders by a hash of their key, so finding the stored ones among a few arriving keys
reads only some of the table, and no task handles all keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.sources.store import read_if_exists

BUCKET = "key_bucket"
BUCKETS = 16


class KeyedTable:
    """A Parquet table at ``path`` with one row per ``key``. Keys are never NULL.

    One writer at a time is assumed, as with a scheduled job or a stream. ``buckets`` must stay the
    same over the life of the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str],
                 buckets: int = BUCKETS):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.buckets = buckets

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        stored = read_if_exists(self.spark, self.path, schema)
        return stored if stored is not None else self.spark.createDataFrame([], schema)

    def append(self, rows: DataFrame) -> int:
        """Append the rows with new keys; return their number. ``rows`` has each key once."""
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        arriving = rows.select(*self.schema.fieldNames(), bucket.alias(BUCKET))
        stored = self._stored().select(BUCKET, *self.key)
        written = Observation()
        (arriving.join(stored, [BUCKET, *self.key], "left_anti")
         .select(*self.schema.fieldNames(), BUCKET)
         .observe(written, F.count(F.lit(1)).alias("rows"))
         .write.mode("append").partitionBy(BUCKET).parquet(self.path))
        return int(written.get["rows"])

    def read(self) -> DataFrame:
        return self._stored().select(*self.schema.fieldNames())
