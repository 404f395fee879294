"""Loads, audited appends and exports against cross-check SQL and their restart rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import Rows, assert_same_rows, data_dir, duckdb_rows
from salescast.operators import predictions, split
from salescast.operators.quality import MissingColumnsError
from salescast.plans import ingestion
from salescast.schemas import LIQUOR_SALES_COLUMNS
from salescast.sources import corrections, ingest, landing, warehouse
from salescast.sources.audit import LEDGER_SCHEMA, AuditedTable
from salescast.sources.store import TableStore
from salescast.sources.tables import read_table

CASES = {
    "ingest_sales_files": (ingestion.ingest_sales_files, landing.INGEST_SALES_FILES_SQL),
    "ingest_population_estimates": (
        ingestion.ingest_population_estimates, ingest.INGEST_POPULATION_ESTIMATES_SQL),
    "constraint_violations": (ingestion.constraint_violations, landing.CONSTRAINT_VIOLATIONS_SQL),
    "load_warehouse_sales": (ingestion.load_warehouse_sales, warehouse.LOAD_WAREHOUSE_SALES_SQL),
    "record_prediction_errors": (
        ingestion.record_prediction_errors, predictions.RECORD_PREDICTION_ERRORS_SQL),
    "apply_sales_corrections": (
        ingestion.apply_sales_corrections, corrections.APPLY_SALES_CORRECTIONS_SQL),
    "export_validation_csv": (ingestion.export_validation_csv, split.VALIDATION_ROWS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_crosscheck_sql(spark, name, scale):
    query, sql = CASES[name]
    base = data_dir(scale)
    assert_same_rows(query(spark, base), duckdb_rows(sql, base))


def test_audited_append_keeps_every_row_once_with_unique_ids(spark):
    base = data_dir("odd")
    stored = ingestion.append_sales_with_audit(spark, base)
    assert stored.columns == ["id", *LIQUOR_SALES_COLUMNS, "created_at"]
    rows = stored.agg(F.count("*"), F.countDistinct("id"), F.count_if(F.col("created_at").isNull())).first()
    assert rows[0] == rows[1]
    assert rows[2] == 0
    expected = duckdb_rows("SELECT * FROM liquor_sales", base)
    assert_same_rows(stored.select(*LIQUOR_SALES_COLUMNS), expected)


def test_audited_append_survives_a_stop_inside_and_between_batches(spark, scratch_dir):
    sales = read_table(spark, data_dir("sf0.001"), "liquor_sales")
    files = [r[0] for r in sales.select("source_file").distinct().orderBy("source_file").collect()]
    first, rest = files[: len(files) // 2], files[len(files) // 2:]
    table = AuditedTable(spark, scratch_dir)
    table.append(sales.where(F.col("source_file").isin(first)))
    # A stopped load: rows written to the next load folder, no ledger rows recorded.
    partial = sales.where(F.col("source_file").isin(rest[:3])).select(
        F.lit(10**12).cast("long").alias("id"), *LIQUOR_SALES_COLUMNS,
        F.current_timestamp().alias("created_at"))
    partial.write.mode("overwrite").parquet(f"{scratch_dir}/sales/load=2")
    table.append(sales)
    table.append(sales)  # a replay appends nothing
    stored = table.read()
    assert stored.count() == sales.count()
    assert stored.select("id").distinct().count() == sales.count()
    assert_same_rows(
        stored.select(*LIQUOR_SALES_COLUMNS),
        Rows(LIQUOR_SALES_COLUMNS, [tuple(r) for r in sales.collect()]),
    )
    ledger = table.ledger()
    assert ledger.count() == len(files)
    assert ledger.agg(F.sum("rows")).first()[0] == sales.count()


def test_ingest_fails_naming_missing_columns_and_keeps_tables(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    lines = read_table(spark, data_dir("sf0.001"), "sales_landing")
    report = ingest.ingest_sales_lines(lines, store)
    before = store.current_version("sales")
    with pytest.raises(MissingColumnsError, match="store_name"):
        ingest.ingest_sales_lines(lines.drop("store_name"), store)
    assert store.current_version("sales") == before
    assert report.rows_written == store.read("sales").count()
    assert report.rows_read == lines.count()
    assert report.surplus_rows == lines.count() - lines.drop("source_file", "line_no").distinct().count()


def test_ledger_committed_in_part_gives_every_row_once(spark, scratch_dir):
    table = AuditedTable(spark, scratch_dir)
    sales = read_table(spark, data_dir("sf0.001"), "liquor_sales")
    table.append(sales)
    whole = table.ledger().orderBy("batch").collect()
    # A second table over the same data whose ledger got only half of its rows.
    half = AuditedTable(spark, scratch_dir)
    half.ledger_path = os.path.join(scratch_dir, "half_ledger")
    spark.createDataFrame(whole[::2], LEDGER_SCHEMA).write.parquet(half.ledger_path)
    half.append(sales)
    assert half.read().count() == sales.count()
    assert half.read().select(*sales.columns).exceptAll(sales).isEmpty()


def test_validation_rows_are_numbered_from_first_day_to_last(spark):
    base = data_dir("sf0.001")
    rows = ingestion.chronological_validation_rows(spark, base).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.ds for r in rows] == sorted(r.ds for r in rows)
    exported = ingestion.export_validation_csv(spark, base).select("ds", "county", "y", "target_y")
    assert sorted(tuple(r)[1:] for r in rows) == sorted(map(tuple, exported.collect()))


def test_corrections_read_the_arriving_lines_once(spark, scratch_dir):
    """However many years the lines span, they go through one job with one scan."""
    sales = read_table(spark, data_dir("odd"), "liquor_sales")
    table = corrections.CorrectedSales(spark, scratch_dir)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    table.merge(sales.mapInArrow(count, sales.schema))
    assert seen.value == sales.count()
    assert len([d for d in os.listdir(table.path) if d.startswith("arrived=")]) > 1


def test_corrected_lines_are_shuffled_once(spark, scratch_dir):
    """Neither storing lines nor telling versions apart moves whole lines a second time."""
    table = corrections.CorrectedSales(spark, scratch_dir)
    table.merge(read_table(spark, data_dir("odd"), "liquor_sales"))
    plan = table.read()._jdf.queryExecution().sparkPlan().toString()
    executed = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and executed.count("Exchange hashpartitioning") == 1


def test_order_and_repetition_of_merges_change_nothing(spark, scratch_dir):
    sales = read_table(spark, data_dir("odd"), "liquor_sales")
    results = []
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 2, 1, 0])):
        table = corrections.CorrectedSales(spark, os.path.join(scratch_dir, name))
        for part in order:
            table.merge(sales.where(f"pmod(hash(source_file, store_no), 3) = {part}"))
        results.append(table.read())
    assert results[0].exceptAll(results[1]).isEmpty() and results[1].exceptAll(results[0]).isEmpty()
