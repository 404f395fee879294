"""Continuous jobs over arriving sales files: daily series, deduplication and marts.

All three keep exact results for lines that arrive months late: no watermark drops them. Only the
daily series keeps state, one entry per county and day, in the query's state store; the others
compare lines when they read what is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators import marts
from salescast.operators.sizing import broadcast_if_small
from salescast.schemas import DAILY_SERIES_COLUMNS, LIQUOR_SALES_SCHEMA, SALES_COLUMNS
from salescast.storage import join_path, reliable_checkpoint
from salescast.streaming import sink
from salescast.streaming.sources import sales_stream


class StreamingDailySeries:
    """The daily county series, kept current as sales files arrive.

    A stateful aggregate holds the running sums of every county-day. Each micro-batch emits the
    new totals of the days it touched (update mode); they are stored per batch, and the newest
    total of each day wins when the series is read. A late line simply updates its day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = join_path(root, "daily_series")
        self.checkpoint = join_path(root, "_progress", "daily_series")

    def run(self, landing_folder: str):
        lines = sales_stream(self.spark, landing_folder)
        totals = (
            lines.where(F.col("county_name").isNotNull())
            .groupBy(F.col("ordered_on").alias("ds"), F.col("county_name").alias("county"))
            .agg(
                F.sum("sales_dollars").alias("y"),
                F.sum("sales_bottles").alias("bottles"),
                F.sum("sales_liters").alias("liters"),
                F.count("invoice_id").alias("transactions"),
            )
        )
        return sink.run_available(
            totals, self.checkpoint,
            lambda df, batch_id: sink.append_batch(df, self.table, batch_id),
            output_mode="update",
        )

    def read(self) -> DataFrame:
        rows = sink.read_batches(self.spark, self.table, DAILY_TOTALS_SCHEMA)
        latest = rows.groupBy("ds", "county").agg(
            F.max_by(F.struct("y", "bottles", "liters", "transactions"), "batch").alias("t")
        )
        zero = F.lit(0.0)
        return latest.select(
            "ds", "county",
            F.coalesce("t.y", zero).alias("y"),
            F.coalesce("t.bottles", zero).alias("bottles"),
            F.coalesce("t.liters", zero).alias("liters"),
            F.col("t.transactions").alias("transactions"),
        ).select(*DAILY_SERIES_COLUMNS)


class StreamingSalesDedup:
    """Distinct sales lines with their earliest arrival, kept current as files arrive.

    Each micro-batch stores its own distinct lines (all 21 sales columns, NULL equal to NULL) with
    their least ``(received_at, source_file)``. The earliest stored arrival of each line wins when
    the table is read, so the stream itself keeps no state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = join_path(root, "distinct_sales")
        self.checkpoint = join_path(root, "_progress", "distinct_sales")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*SALES_COLUMNS).agg(
            F.min(F.struct("received_at", "source_file")).alias("first"))
        sink.append_batch(first, self.table, batch_id)

    def run(self, landing_folder: str):
        return sink.run_available(
            sales_stream(self.spark, landing_folder), self.checkpoint, self.store_batch)

    def read(self) -> DataFrame:
        rows = sink.read_batches(self.spark, self.table, FIRST_ARRIVAL_SCHEMA)
        return (
            rows.groupBy(*SALES_COLUMNS)
            .agg(F.min("first").alias("first"))
            .select(*SALES_COLUMNS, "first.source_file", "first.received_at")
        )


DAILY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        T.StructField("county", T.StringType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("bottles", T.DoubleType()),
        T.StructField("liters", T.DoubleType()),
        T.StructField("transactions", T.LongType()),
    ]
)
FIRST_ARRIVAL_SCHEMA = T.StructType(
    [f for f in LIQUOR_SALES_SCHEMA.fields if f.name in SALES_COLUMNS]
    + [T.StructField("first", T.StructType([
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]))]
)

# ``digest`` is equal for equal lines; some unequal ones share theirs.
STORED_SALES_SCHEMA = T.StructType([
    *LIQUOR_SALES_SCHEMA.fields, T.StructField("digest", T.LongType()),
    T.StructField("year", T.IntegerType())])
# 16 bytes each.
SHARED_DIGESTS_TO_BROADCAST = 2_000_000
MART_NAMES = ["county_sales", "store_sales", "county_prices"]
MART_VALUES = {"total_sales", "average_price_per_liter"}


def line_digest() -> Column:
    return F.xxhash64(*SALES_COLUMNS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The sales columns of ``lines``, which have a ``digest``; exact repeats once.

    Lines whose digest nobody else has are passed on as they are, without a shuffle.
    """
    shared = broadcast_if_small(reliable_checkpoint(
        lines.groupBy("digest").agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") > 1).select("digest")), max_rows=SHARED_DIGESTS_TO_BROADCAST)
    alone = lines.join(shared, "digest", "left_anti").select(*SALES_COLUMNS)
    alike = lines.join(shared, "digest", "left_semi").select(*SALES_COLUMNS)
    return alone.unionByName(alike.distinct())


class MartsOnArrival:
    """The three reporting marts, recomputed for the order years that arriving lines touch.

    Each micro-batch: (1) its lines are appended to the stored sales, in folders by order year; (2)
    the marts are recomputed from all stored lines of the touched years only, exact repeats counting
    once, and appended under these years and the batch's number. A line that arrives a year late
    recomputes its own year. Readers take, per mart and year, the rows of the newest batch.

    Years are recomputed often, and whole lines are wide. So each line is stored with a digest, and
    only lines that share theirs with another one are compared as a whole.
    """

    def __init__(self, spark: SparkSession, root: str, population: DataFrame):
        self.spark = spark
        self.root = root
        self.sales = join_path(root, "sales")
        self.checkpoint = join_path(root, "_progress", "marts")
        self.population = population

    def mart_path(self, name: str) -> str:
        return join_path(self.root, "marts", name)

    def _store_lines(self, batch: DataFrame, batch_id: int) -> list[int | None]:
        """Append a batch's lines; return the order years that it touches."""
        batch = batch.withColumns({"digest": line_digest(), "year": F.year("ordered_on")})
        years = [r["year"] for r in batch.select("year").distinct().collect()]
        sink.append_batch(batch, self.sales, batch_id, ("year",))
        return years

    def _stored_lines(self, years: list[int | None]) -> DataFrame:
        """The stored lines of the given order years, exact repeats once. Only their folders are
        read."""
        chosen = F.col("year").isin([y for y in years if y is not None])
        if None in years:
            chosen = F.col("year").isNull() | chosen
        stored = sink.read_batches(self.spark, self.sales, STORED_SALES_SCHEMA)
        return distinct_lines(stored.where(chosen))

    def _marts(self, stored: DataFrame) -> dict[str, DataFrame]:
        return {
            "county_sales": marts.county_sales(stored, self.population),
            "store_sales": marts.store_sales(stored),
            "county_prices": marts.county_prices(stored),
        }

    def _recompute(self, batch: DataFrame, batch_id: int) -> None:
        years = self._store_lines(batch, batch_id)
        if years:
            for name, mart in self._marts(self._stored_lines(years)).items():
                sink.append_batch(mart, self.mart_path(name), batch_id, ("year",))

    def run(self, landing_folder: str):
        return sink.run_available(
            sales_stream(self.spark, landing_folder), self.checkpoint, self._recompute)

    def read_mart(self, name: str) -> DataFrame:
        """The rows of mart ``name`` that the newest batch of their year has stored.

        A batch that was repeated after a stop has stored the same rows again; they count once.
        """
        nothing = self.spark.createDataFrame([], STORED_SALES_SCHEMA).select(*SALES_COLUMNS)
        schema = self._marts(nothing)[name].schema
        rows = sink.read_batches(self.spark, self.mart_path(name), schema)
        newest = rows.groupBy(F.col("year").alias("of_year")).agg(F.max("batch").alias("newest"))
        current = rows.join(
            broadcast_if_small(newest),
            F.col("year").eqNullSafe(F.col("of_year")) & (F.col("batch") == F.col("newest")),
            "left_semi")
        keys = [c for c in schema.fieldNames() if c not in MART_VALUES]
        return current.dropDuplicates(keys).select(*schema.fieldNames())

    def read(self) -> DataFrame:
        """All three marts in one long table (``mart`` names the source; unused keys NULL)."""
        return marts.in_one_table({name: self.read_mart(name) for name in MART_NAMES})
