"""Loading queries: raw files into base tables, audited appends, exports and reads.

Queries that store tables write under a fresh run folder of the session's shared storage (see
``salescast.storage``) and return what was stored, read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators import predictions, split
from salescast.plans.forecasting import supervised_rows
from salescast.schemas import LINE_PREDICTIONS_SCHEMA, SUPERVISED_COLUMNS
from salescast.sources import csv_files, csv_text, ingest, landing, warehouse
from salescast.sources.audit import AuditedTable
from salescast.sources.corrections import CorrectedSales
from salescast.sources.store import TableStore
from salescast.sources.tables import read_table, table_path
from salescast.storage import join_path, new_run_folder

PREDICTIONS_SCHEMA = T.StructType(
    [
        *LINE_PREDICTIONS_SCHEMA.fields[:-1],
        T.StructField("absolute_error", T.DoubleType()),
        T.StructField("percentage_error", T.DoubleType()),
        LINE_PREDICTIONS_SCHEMA.fields[-1],
    ]
)


def ingest_sales_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, validate and deduplicate raw sales lines into a new sales base table."""
    store = TableStore(spark, new_run_folder(spark, "ingest_sales_files"))
    ingest.ingest_sales_lines(read_table(spark, base_dir, "sales_landing"), store)
    return ingest.stored_sales(store)


def ingest_population_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load population estimates with NULL record ids rejected and exact repeats kept once."""
    store = TableStore(spark, new_run_folder(spark, "ingest_population_estimates"))
    ingest.ingest_population(read_table(spark, base_dir, "population_estimates"), store)
    return ingest.stored_population(store)


def sales_csv_by_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of the current landing files, their columns matched by header name.

    Files without all sales columns are stored as rejected, with the columns they lack.
    """
    store = TableStore(spark, new_run_folder(spark, "sales_csv_by_header"))
    files = csv_text.current_files(read_table(spark, base_dir, "landing_files"))
    lines, rejected = csv_text.sales_lines(files)
    store.publish_all({"sales_lines": lines, "rejected_files": rejected})
    return store.read("sales_lines")


def sales_csv_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """First load of the sales base table from the current landing files, bound by position."""
    files = csv_text.current_files(read_table(spark, base_dir, "landing_files"))
    return _first_load(spark, "sales", *csv_text.typed_sales(files))


def population_csv_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """First load of the population base table from CSV files, bound by position."""
    files = read_table(spark, base_dir, "population_files")
    return _first_load(spark, "population", *csv_text.typed_population(files))


def _first_load(spark: SparkSession, name: str, rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Store the rows of whole files with id and load time, and the rejected files with reasons."""
    store = TableStore(spark, new_run_folder(spark, f"{name}_csv_by_position"))
    store.publish_all({name: ingest.with_audit_columns(rows), "rejected_files": rejected})
    return store.read(name).select(*rows.columns)


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every constraint each raw sales line breaks."""
    return landing.constraint_violations(read_table(spark, base_dir, "sales_landing"))


def load_warehouse_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse sales of the training window under canonical sales column names."""
    return warehouse.load_warehouse_sales(spark, table_path(base_dir, "warehouse_sales"))


def append_sales_with_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append all sales lines, batch by delivered file, to an audited table; read it back."""
    table = AuditedTable(spark, new_run_folder(spark, "append_sales_with_audit"))
    table.append(read_table(spark, base_dir, "liquor_sales"))
    return table.read()


def apply_sales_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all sales lines into a stored table; the newest versions of all invoice lines."""
    table = CorrectedSales(spark, new_run_folder(spark, "apply_sales_corrections"))
    table.merge(read_table(spark, base_dir, "liquor_sales"))
    return table.read()


def record_prediction_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append scored lines with their errors to a predictions table, batch by scoring id."""
    table = AuditedTable(
        spark, new_run_folder(spark, "record_prediction_errors"), name="predictions",
        schema=PREDICTIONS_SCHEMA, batch_col="scoring_id",
    )
    scored = predictions.prediction_errors(read_table(spark, base_dir, "line_predictions"))
    table.append(scored)
    return table.read().select(*predictions.PREDICTION_COLUMNS)


def write_validation_csv(spark: SparkSession, base_dir: str, path: str) -> T.StructType:
    """Write the validation rows of the supervised table from first day to last; their schema."""
    table = supervised_rows(spark, base_dir)
    rows = split.time_split(table, split.validation_cutoff(table))
    validation = rows.where(F.col("split") == "validation").select(*SUPERVISED_COLUMNS)
    csv_files.write_csv(validation.orderBy("ds"), path)
    return validation.schema


def export_validation_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the validation rows of the supervised table as CSV and read them back."""
    path = join_path(new_run_folder(spark, "export_validation_csv"), "validation.csv")
    return csv_files.read_csv(spark, path, write_validation_csv(spark, base_dir, path))


def chronological_validation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported validation rows, numbered by their place in the files."""
    path = join_path(new_run_folder(spark, "chronological_validation_rows"), "validation.csv")
    rows = csv_files.read_numbered(spark, path, write_validation_csv(spark, base_dir, path))
    return rows.select("position", "ds", "county", "y", "target_y")

