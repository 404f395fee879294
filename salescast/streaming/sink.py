"""Storing micro-batches as an ordinary Parquet table, and running a stream over what has arrived.

Every micro-batch is appended under its number, as a partition ``batch=<id>``. After a stop,
Structured Streaming repeats the last unfinished batch with the same number and input, so its rows
can be there twice. Readers of these tables take the newest or the earliest row of each key, which
makes such repeats harmless; nothing has to be overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from salescast.sources.store import read_if_exists


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Append the rows of a micro-batch, in folders by ``partition_by`` and by batch."""
    df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
        *partition_by, "batch").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches with their ``batch`` number; none if nothing was stored yet."""
    full = StructType([*schema.fields, StructField("batch", LongType())])
    stored = read_if_exists(spark, path, full)
    return stored if stored is not None else spark.createDataFrame([], full)


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``handle(batch, id)`` and stop.

    Progress lives in ``checkpoint``; running again later continues from there.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
