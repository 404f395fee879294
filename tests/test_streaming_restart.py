"""Streaming jobs stopped in the middle of a micro-batch restart without loss or double counts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from frames import Rows, assert_same_rows, data_dir, duckdb_rows
from salescast.operators import series
from salescast.plans.refresh import build_marts
from salescast.schemas import SALES_COLUMNS
from salescast.sources.tables import read_table
from salescast.streaming import sink
from salescast.streaming.sales import (
    MartsOnArrival, StreamingDailySeries, StreamingSalesDedup, distinct_lines,
)


class StopAfterWrite(Exception):
    """Raised to stop a micro-batch after some of its rows are stored, before it is finished."""


def stop_once(monkeypatch, at: str):
    """Make the next write to a path that holds ``at`` store its rows and then fail."""
    append = sink.append_batch

    def stopped(df, path, batch_id, *rest):
        append(df, path, batch_id, *rest)
        if at in path:
            monkeypatch.setattr(sink, "append_batch", append)
            raise StopAfterWrite(path)

    monkeypatch.setattr(sink, "append_batch", stopped)


def test_daily_series_survives_a_stop_inside_a_batch(spark, scratch_dir, monkeypatch):
    base = data_dir("sf0.001")
    sales = read_table(spark, base, "liquor_sales")
    landing = os.path.join(scratch_dir, "landing")
    cut = sales.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    sales.where(F.col("received_at") < F.lit(cut)).write.mode("append").parquet(landing)

    job = StreamingDailySeries(spark, os.path.join(scratch_dir, "state"))
    assert job.read().isEmpty()
    job.run(landing)
    sales.where(F.col("received_at") >= F.lit(cut)).write.mode("append").parquet(landing)
    stop_once(monkeypatch, "daily_series")
    with pytest.raises(StreamingQueryException):
        job.run(landing)
    stored = sink.read_batches(spark, job.table, job.read().schema).count()
    job.run(landing)  # the stopped batch is repeated under its number
    assert sink.read_batches(spark, job.table, job.read().schema).count() > stored
    assert_same_rows(job.read(), duckdb_rows(series.DAILY_COUNTY_SERIES_SQL, base))


@pytest.mark.parametrize("stop", ["sales", "county_sales", "store_sales"])
def test_marts_on_arrival_equal_a_full_refresh_after_a_stop(spark, scratch_dir, monkeypatch, stop):
    base = data_dir("odd")
    population = read_table(spark, base, "population_estimates")
    sales = read_table(spark, base, "liquor_sales")
    # A year with returns and gift sets only: no mart row has a price in it.
    sales = sales.withColumn("sales_liters", F.when(F.year("ordered_on") != 2022, F.col("sales_liters")))
    landing = os.path.join(scratch_dir, "landing")
    job = MartsOnArrival(spark, os.path.join(scratch_dir, "state"), population)
    assert job.read().isEmpty()
    slices = [F.expr("hash(invoice_id) % 3 = 0"), F.expr("hash(invoice_id) % 3 != 0")]
    sales.where(slices[0]).write.mode("append").parquet(landing)
    job.run(landing)
    sales.where(slices[1]).write.mode("append").parquet(landing)
    stop_once(monkeypatch, stop)
    with pytest.raises(StreamingQueryException):
        job.run(landing)
    job.run(landing)

    whole = build_marts(sales.select(*SALES_COLUMNS).distinct(), population)
    for name, mart in whole.items():
        stored = job.read_mart(name).select(*mart.columns)
        assert_same_rows(stored, Rows(mart.columns, [tuple(r) for r in mart.distinct().collect()]))


def test_distinct_lines_keep_their_first_arrival_without_state(spark, scratch_dir, monkeypatch):
    sales = read_table(spark, data_dir("odd"), "liquor_sales")
    landing = os.path.join(scratch_dir, "landing")
    job = StreamingSalesDedup(spark, os.path.join(scratch_dir, "state"))
    for part in (0, 1):
        sales.where(F.expr(f"pmod(hash(source_file), 2) = {part}")).write.mode("append").parquet(landing)
        stop_once(monkeypatch, "distinct_sales")
        with pytest.raises(StreamingQueryException):
            job.run(landing)
        job.run(landing)
    first = sales.groupBy(*SALES_COLUMNS).agg(F.min(F.struct("received_at", "source_file")).alias("f"))
    expected = first.select(*SALES_COLUMNS, "f.source_file", "f.received_at")
    assert job.read().exceptAll(expected).isEmpty() and job.read().count() == expected.count()


def test_only_lines_that_share_a_digest_are_compared_as_a_whole(spark, scratch_dir, monkeypatch):
    base = data_dir("odd")
    sales = read_table(spark, base, "liquor_sales")
    job = MartsOnArrival(spark, scratch_dir, read_table(spark, base, "population_estimates"))
    years = job._store_lines(sales, 0)
    compared, frame, distinct = [], type(sales), type(sales).distinct
    with monkeypatch.context() as patch:
        patch.setattr(frame, "distinct", lambda df: (compared.append(df.count()), distinct(df))[1])
        lines = job._stored_lines(years)
    copies = sales.groupBy(*SALES_COLUMNS).count().where("count > 1").agg(F.sum("count")).first()[0]
    assert copies <= sum(compared) < sales.count()
    expected = sales.select(*SALES_COLUMNS).distinct()
    same_digest = distinct_lines(sales.withColumn("digest", F.lit(1).cast("long")))
    for found in (lines, same_digest):
        assert found.exceptAll(expected).isEmpty() and found.count() == expected.count()
