"""Stored tables that are replaced by versions: readers see the newest whole one."""

from __future__ import annotations

import os

from salescast.plans.reports import REPORT_SCHEMA, read_report, write_report
from salescast.sources.store import TableStore


def test_evaluating_a_run_again_replaces_its_rows_alone(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    assert read_report(spark, path).isEmpty()

    def report(*rows):
        return spark.createDataFrame([(r, "boosted", 30, s, "rmse", v) for r, s, v in rows], REPORT_SCHEMA)

    write_report(report((1, "train", 1.0), (1, "validation", 2.0), (2, "train", 3.0)), path)
    write_report(report((1, "train", 9.0)), path)
    found = sorted((r.run_id, r.split, r.value) for r in read_report(spark, path).collect())
    assert found == [(1, "train", 9.0), (2, "train", 3.0)]


def test_table_store_keeps_old_versions_and_reads_the_newest(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert store.create_if_absent("t", spark.createDataFrame([], "x int").schema)
    assert not store.create_if_absent("t", spark.createDataFrame([], "x int").schema)
    assert store.publish("t", spark.createDataFrame([(1,), (2,)], "x int")) == 2
    assert store.publish("t", spark.createDataFrame([(3,)], "x int")) == 1
    fresh = TableStore(spark, scratch_dir)
    assert fresh.current_version("t") == 3 and fresh.current_rows("t") == 1
    assert [r.x for r in fresh.read("t").collect()] == [3]
    assert len([d for d in os.listdir(os.path.join(scratch_dir, "t")) if d.startswith("v=")]) == 3


def test_a_failed_group_publish_switches_no_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.publish_all({"a": spark.createDataFrame([(1,)], "x int"),
                       "b": spark.createDataFrame([(1,)], "x int")})
    # A made-up failure: every row of table b raises an error while it is written.
    bad = spark.createDataFrame([(1,)], "x int").selectExpr(
        "CAST(raise_error('made-up failure') AS INT) AS x")
    try:
        store.publish_all({"a": spark.createDataFrame([(2,)], "x int"), "b": bad})
    except Exception:
        pass
    fresh = TableStore(spark, scratch_dir)
    assert fresh.versions() == {"a": 1, "b": 1}
    assert [r.x for r in fresh.read("a").collect()] == [1]
