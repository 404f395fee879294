"""Loading sales lines and population estimates into the stored base tables.

Both loads check their columns before any job runs, remove exact repeated rows, validate, and
only then publish a new version of the base table (see ``TableStore``): a load that fails leaves
the stored tables as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salescast.operators.quality import require_columns
from salescast.schemas import LANDING_FILE_COLUMNS, POPULATION_COLUMNS, SALES_COLUMNS
from salescast.sources import landing as lines
from salescast.sources.store import TableStore
from salescast.storage import reliable_checkpoint


@dataclass
class LoadReport:
    """What one load read, dropped and wrote."""

    rows_read: int
    surplus_rows: int
    rejected_rows: int
    rows_written: int


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add a unique ``id`` and the load time ``created_at`` to every row.

    ``monotonically_increasing_id`` is unique within one write without any shuffle; ids are not
    dense. ``current_timestamp`` is fixed once per query, so the whole load shares one time.
    """
    return df.select(
        F.monotonically_increasing_id().alias("id"), *df.columns,
        F.current_timestamp().alias("created_at"),
    )


def ingest_sales_lines(landing: DataFrame, store: TableStore, table: str = "sales") -> LoadReport:
    """Type raw landing lines into the sales base table; bad lines go to ``<table>_quarantine``.

    Steps: fail on missing columns; remove exact repeats over the 22 file columns; type and
    validate each surviving line; publish the base table and the quarantine together.
    """
    require_columns(landing, ["source_file", "line_no", *LANDING_FILE_COLUMNS], "sales lines")
    read_obs = Observation("landing_rows")
    counted = landing.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    typed = reliable_checkpoint(lines.type_lines(lines.dedup_lines(counted)))
    rows_read = int(read_obs.get["rows"])
    distinct = typed.count()
    written = store.publish_all({
        table: with_audit_columns(lines.good_lines(typed)),
        f"{table}_quarantine": lines.quarantine(typed),
    })
    return LoadReport(
        rows_read, rows_read - distinct, written[f"{table}_quarantine"], written[table])


def ingest_population(population: DataFrame, store: TableStore,
                      table: str = "population") -> LoadReport:
    """Load population estimates: require ``record_id``, keep exact repeats once, publish.

    Rows that share a ``record_id`` but differ elsewhere are all kept; values are not altered.
    """
    require_columns(population, POPULATION_COLUMNS, "population estimates")
    read_obs = Observation("population_rows")
    counted = population.select(*POPULATION_COLUMNS).observe(
        read_obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("record_id").isNull()).alias("no_id"),
    )
    kept = reliable_checkpoint(counted.where(F.col("record_id").isNotNull()).distinct())
    stats = read_obs.get
    distinct = kept.count()
    rows_read, rejected = int(stats["rows"]), int(stats["no_id"])
    written = store.publish(table, with_audit_columns(kept))
    return LoadReport(rows_read, rows_read - rejected - distinct, rejected, written)


def stored_sales(store: TableStore, table: str = "sales") -> DataFrame:
    """The current sales base table without its audit columns."""
    return store.read(table).select(*SALES_COLUMNS)


def stored_population(store: TableStore, table: str = "population") -> DataFrame:
    return store.read(table).select(*POPULATION_COLUMNS)


INGEST_POPULATION_ESTIMATES_SQL = """
SELECT DISTINCT * FROM population_estimates WHERE record_id IS NOT NULL
"""
