"""Refresh queries: what changed in the landing folder, and rebuilding the marts.

``MartRefresh`` is the scheduled refresh. Its decision:

* any of the three marts missing -> ``build`` all three;
* else any landing file new, changed or deleted since the marts were built -> ``rebuild``;
* else ``none``.

Base tables hold the input rows with exact repeats removed (sales over the 21 sales columns,
population over its 19 columns). The file listing that they were loaded from is published with
them, as one set, and they are loaded again whenever it differs from the present listing, whatever
the decision is called. The manifest, against which the decision is made, is replaced only after
the marts were. So a run that stops anywhere is made good by the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators import marts
from salescast.operators.mart_changes import mart_changes
from salescast.operators.quality import require_columns
from salescast.schemas import POPULATION_COLUMNS, SALES_COLUMNS
from salescast.sources import csv_folder, csv_text, landing, manifest
from salescast.sources.store import TableStore
from salescast.sources.tables import read_table
from salescast.storage import new_run_folder

START_OF_YEAR, AFTER_FIRST_QUARTER = "2026-01-01 00:00:00", "2026-04-01 00:00:00"
MARTS = ("county_sales", "store_sales", "county_prices")
DECISION_SCHEMA = T.StructType(
    [
        T.StructField("mart", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def build_marts(sales: DataFrame, population: DataFrame) -> dict[str, DataFrame]:
    """The three marts over base rows."""
    return {
        "county_sales": marts.county_sales(sales, population),
        "store_sales": marts.store_sales(sales),
        "county_prices": marts.county_prices(sales),
    }


class MartRefresh:
    """Scheduled refresh of the reporting marts in one ``TableStore``."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def decide(self, listing: DataFrame, earlier: DataFrame | None = None) -> str:
        """``earlier`` is the manifest of loads made before this store had one of its own."""
        versions = self.store.versions()
        if any(m not in versions for m in MARTS):
            return "build"
        known = self.store.read("manifest") if "manifest" in versions else earlier
        return "none" if known is not None and same_files(listing, known) else "rebuild"

    def load_base(self, sales: DataFrame, population: DataFrame, listing: DataFrame,
                  quarantine: DataFrame | None = None) -> None:
        """Load both base tables, with the bad lines and the listing they come from."""
        require_columns(sales, SALES_COLUMNS, "sales")
        require_columns(population, POPULATION_COLUMNS, "population estimates")
        tables = {
            "sales": sales.select(*SALES_COLUMNS).distinct(),
            "population": population.select(*POPULATION_COLUMNS).distinct(),
            "loaded_files": with_load(listing, None),
        }
        if quarantine is not None:
            tables["sales_quarantine"] = quarantine
        self.store.publish_all(tables)

    def run(self, sales: DataFrame, population: DataFrame, listing: DataFrame,
            earlier: DataFrame | None = None, quarantine: DataFrame | None = None) -> DataFrame:
        """Refresh as decided and return ``(mart, action, rows_written)`` for the three marts."""
        action = self.decide(listing, earlier)
        written: dict[str, int] = {}
        if action != "none":
            if not (self.store.exists("loaded_files")
                    and same_files(listing, self.store.read("loaded_files"))):
                self.load_base(sales, population, listing, quarantine)
            written.update(self.store.publish_all(
                build_marts(self.store.read("sales"), self.store.read("population"))))
            self.store.publish("manifest", with_load(listing, self.store.current_rows("sales")))
        return self.report(action, written)

    def report(self, action: str, written: dict[str, int]) -> DataFrame:
        return self.spark.createDataFrame(
            [(m, action, written.get(m, 0)) for m in MARTS], DECISION_SCHEMA
        )


def same_files(listing: DataFrame, known: DataFrame) -> bool:
    """Whether the listing has exactly the files of a manifest, none of them changed."""
    return manifest.changed_sources(listing, known).where("status != 'unchanged'").isEmpty()


def with_load(listing: DataFrame, rows: int | None) -> DataFrame:
    """The listing as a manifest: when it was loaded, and how many rows that gave."""
    return listing.select(
        "path", "modification_time", "length",
        F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("loaded_at"),
        F.lit(rows).cast("long").alias("rows_loaded"))


def refresh_from_lines(spark: SparkSession, store_root: str,
                       load: Callable[[], tuple[DataFrame, DataFrame]],
                       listing: DataFrame, population: DataFrame) -> DataFrame:
    """The scheduled refresh over raw sales lines from files.

    ``load`` gives the lines and the rejected files. It is called only when the decision is to build
    or rebuild. Bad lines, and files without all sales columns, go to ``sales_quarantine``.
    """
    job = MartRefresh(TableStore(spark, store_root))
    if job.decide(listing) == "none":
        return job.report("none", {})
    lines, rejected = load()
    typed = landing.type_lines(landing.dedup_lines(lines))
    quarantine = landing.quarantine(typed).unionByName(
        rejected.select("source_file", F.lit(None).cast("bigint").alias("line_no"), "reason"))
    return job.run(landing.good_lines(typed), population, listing, quarantine=quarantine)


def refresh_from_files(spark: SparkSession, store_root: str, files: DataFrame,
                       listing: DataFrame, population: DataFrame) -> DataFrame:
    """The scheduled refresh over small sales CSV files given as rows (path, content)."""
    return refresh_from_lines(
        spark, store_root, lambda: csv_text.sales_lines(files), listing, population)


def refresh_from_landing(spark: SparkSession, store_root: str, landing_folder: str,
                         population: DataFrame) -> DataFrame:
    """The scheduled refresh over a folder of sales CSV files."""
    return refresh_from_lines(
        spark, store_root, lambda: csv_folder.folder_lines(spark, landing_folder),
        manifest.list_files(spark, landing_folder), population)


def refresh_as_of(spark: SparkSession, store_root: str, history: DataFrame, time: str,
                  population: DataFrame) -> DataFrame:
    """The scheduled refresh over a landing folder as it was at a time."""
    files = csv_text.current_files(history, time)
    listing = files.select(
        "path", F.col("written_at").alias("modification_time"),
        F.octet_length("content").cast("long").alias("length"))
    return refresh_from_files(spark, store_root, files, listing, population)


def refresh_at_times(spark: SparkSession, history: DataFrame, population: DataFrame,
                     times: list[str]) -> DataFrame:
    """Run the refresh on a landing folder as it was at each of the times, into a new store."""
    root = new_run_folder(spark, "refresh_at_times")
    runs = []
    for number, time in enumerate(times, 1):
        report = refresh_as_of(spark, root, history, time, population)
        runs.append(report.select(F.lit(number).alias("run"), "*"))
    return reduce(DataFrame.unionByName, runs)


def refresh_marts_after_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh at the start of the year, after its first quarter, and once more without change."""
    return refresh_at_times(
        spark, read_table(spark, base_dir, "landing_files"),
        read_table(spark, base_dir, "population_estimates"),
        [START_OF_YEAR, AFTER_FIRST_QUARTER, AFTER_FIRST_QUARTER])


def stored_marts(store: TableStore) -> DataFrame:
    """The marts as they are stored now. Later refreshes don't change what this reads."""
    return marts.in_one_table({name: store.read(name) for name in MARTS})


def report_changes_after_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the refresh after the year's first quarter changed in the marts of the new year."""
    history = read_table(spark, base_dir, "landing_files")
    population = read_table(spark, base_dir, "population_estimates")
    root = new_run_folder(spark, "report_changes_after_refresh")
    states = []
    for time in (START_OF_YEAR, AFTER_FIRST_QUARTER):
        refresh_as_of(spark, root, history, time, population)
        states.append(stored_marts(TableStore(spark, root)))
    return mart_changes(*states)


def changed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landing path classified as new, changed, deleted or unchanged."""
    return manifest.changed_sources(
        read_table(spark, base_dir, "file_listing"), read_table(spark, base_dir, "file_manifest")
    )


def refresh_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scheduled refresh into a new store: the marts are missing, so all are built."""
    job = MartRefresh(TableStore(spark, new_run_folder(spark, "refresh_marts")))
    return job.run(
        read_table(spark, base_dir, "liquor_sales"),
        read_table(spark, base_dir, "population_estimates"),
        read_table(spark, base_dir, "file_listing"),
        read_table(spark, base_dir, "file_manifest"),
    )
