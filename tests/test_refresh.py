"""The scheduled mart refresh and the marts kept current on arrival."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from frames import Rows, assert_same_rows, data_dir
from salescast.plans.refresh import (
    MartRefresh, build_marts, refresh_at_times, refresh_from_files, refresh_marts_after_change,
)
from salescast.schemas import SALES_COLUMNS
from salescast.sources.store import TableStore
from salescast.sources.tables import read_table


def _inputs(spark, scale="sf0.001"):
    base = data_dir(scale)
    return [read_table(spark, base, t) for t in
            ("liquor_sales", "population_estimates", "file_listing", "file_manifest")]


def _actions(df):
    return {r.mart: (r.action, r.rows_written) for r in df.collect()}


def test_refresh_builds_then_skips_then_rebuilds_on_change(spark, scratch_dir):
    sales, pop, listing, manifest = _inputs(spark)
    job = MartRefresh(TableStore(spark, scratch_dir))
    first = _actions(job.run(sales, pop, listing, manifest))
    assert {a for a, _ in first.values()} == {"build"}
    expected = build_marts(sales.select(*SALES_COLUMNS).distinct(), pop.distinct())
    for name, mart in expected.items():
        assert first[name][1] == mart.count()
        stored = job.store.read(name)
        assert_same_rows(stored, Rows(mart.columns, [tuple(r) for r in mart.collect()]))
    second = _actions(job.run(sales, pop, listing, manifest))
    assert second == {m: ("none", 0) for m in first}
    touched = listing.withColumn(
        "modification_time",
        F.when(F.col("path") == listing.first()["path"], F.lit(datetime(2030, 1, 1)))
        .otherwise(F.col("modification_time")))
    third = _actions(job.run(sales, pop, touched, manifest))
    assert {a for a, _ in third.values()} == {"rebuild"}
    assert _actions(job.run(sales, pop, touched, manifest)) == second


def test_failed_run_keeps_tables_and_is_retried_as_rebuild(spark, scratch_dir):
    sales, pop, listing, manifest = _inputs(spark)
    job = MartRefresh(TableStore(spark, scratch_dir))
    job.run(sales, pop, listing, manifest)
    before = {m: job.store.current_version(m) for m in ("county_sales", "sales")}
    new_file = listing.limit(1).withColumn("path", F.lit("landing/new.csv"))
    try:
        job.run(sales.drop("store_name"), pop, listing.unionByName(new_file), manifest)
    except ValueError:
        pass
    assert {m: job.store.current_version(m) for m in before} == before
    retry = _actions(job.run(sales, pop, listing.unionByName(new_file), manifest))
    assert {a for a, _ in retry.values()} == {"rebuild"}


def _write_csv(path, rows):
    # Made-up sales file in landing format, one row per invoice line.
    header = ",".join(SALES_COLUMNS)
    with open(path, "w") as f:
        f.write(header + "\n")
        for inv, day, county, dollars in rows:
            values = dict.fromkeys(SALES_COLUMNS, "")
            values.update(invoice_id=inv, ordered_on=day, store_no="0001", store_name="S1",
                          county_fips_code="91001", county_name=county, im_desc="P1",
                          sales_dollars=dollars, sales_liters="1.0", category_name="RUM")
            f.write(",".join(values[c] for c in SALES_COLUMNS) + "\n")


def test_refresh_from_landing_files(spark, scratch_dir):
    import os
    import time

    from salescast.plans.refresh import refresh_from_landing

    landing_dir = os.path.join(scratch_dir, "landing")
    os.makedirs(landing_dir)
    _write_csv(os.path.join(landing_dir, "a.csv"), [("I1", "2024-01-05", "POLK", "10.0"),
                                                  ("I2", "2024-01-06", "POLK", "5.5")])
    _write_csv(os.path.join(landing_dir, "b.csv"), [("I3", "01/07/2024", "POLK", "2.0"),
                                                  ("I4", "2024-02-30", "POLK", "9.0")])
    pop = read_table(spark, data_dir("sf0.001"), "population_estimates")
    store_root = os.path.join(scratch_dir, "store")
    first = _actions(refresh_from_landing(spark, store_root, landing_dir, pop))
    assert {a for a, _ in first.values()} == {"build"}
    assert first["store_sales"] == ("build", 1)  # January 2024 only: I4 has no real date
    again = _actions(refresh_from_landing(spark, store_root, landing_dir, pop))
    assert {a for a, _ in again.values()} == {"none"}
    time.sleep(1.1)
    _write_csv(os.path.join(landing_dir, "b.csv"), [("I3", "01/07/2024", "POLK", "2.0"),
                                                  ("I5", "2024-03-01", "POLK", "4.0")])
    changed = _actions(refresh_from_landing(spark, store_root, landing_dir, pop))
    assert {a for a, _ in changed.values()} == {"rebuild"}
    assert changed["store_sales"] == ("rebuild", 2)
    store = TableStore(spark, store_root)
    totals = {(r.year, r.month): r.total_sales for r in store.read("store_sales").collect()}
    assert totals == {(2024, 1): 17.5, (2024, 3): 4.0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_second_run_does_nothing_and_a_deleted_file_rebuilds_once(spark, scratch_dir, scale):
    sales, pop, listing, manifest = _inputs(spark, scale)
    job = MartRefresh(TableStore(spark, scratch_dir))

    def action(files):
        return {r.action for r in job.run(sales, pop, files, manifest).collect()}

    assert action(listing) == {"build"}
    assert action(listing) == {"none"}
    fewer = listing.where(F.col("path") != listing.first()["path"])
    assert [action(fewer) for _ in range(3)] == [{"rebuild"}, {"none"}, {"none"}]


def test_stop_after_the_base_load_loses_no_later_row(spark, scratch_dir):
    sales, pop, listing, manifest = _inputs(spark)
    job = MartRefresh(TableStore(spark, scratch_dir))
    early = sales.where("ordered_on < '2024-01-01'")
    job.load_base(early, pop, listing.limit(5))
    retry = MartRefresh(TableStore(spark, scratch_dir))
    assert {r.action for r in retry.run(sales, pop, listing, manifest).collect()} == {"build"}
    assert retry.store.read("sales").count() == sales.select(*SALES_COLUMNS).distinct().count()


def test_bad_lines_and_files_of_the_landing_folder_are_kept_with_reasons(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    good = ",".join(SALES_COLUMNS) + "\n" + ",".join(
        {"invoice_id": "I1", "ordered_on": "2024-02-30", "store_no": "1", "store_name": "S"}.get(c, "")
        for c in SALES_COLUMNS)
    files = spark.createDataFrame([("a", good), ("b", "x\n1")], "path string, content string")
    listing = files.selectExpr("path", "timestamp'2024-01-01' AS modification_time", "1L AS length")
    refresh_from_files(spark, store, files, listing,
                       read_table(spark, data_dir("sf0.001"), "population_estimates"))
    kept = {r.source_file: r.reason for r in TableStore(spark, store).read("sales_quarantine").collect()}
    assert kept["a"] == "ordered_on:bad_type" and kept["b"].startswith("missing columns: invoice_id")


def test_runs_after_changes_equal_a_build_from_nothing(spark):
    base = data_dir("sf0.01")
    runs = refresh_marts_after_change(spark, base).collect()
    actions = {(r.run, r.action) for r in runs}
    assert actions == {(1, "build"), (2, "rebuild"), (3, "none")}
    fresh = refresh_at_times(
        spark, read_table(spark, base, "landing_files"),
        read_table(spark, base, "population_estimates"), ["2026-04-01 00:00:00"]).collect()
    assert {(r.mart, r.rows_written) for r in runs if r.run == 2} == {
        (r.mart, r.rows_written) for r in fresh}
