"""Forecasters on a planted signal, model round trips, and encoding against cross-check SQL."""

from __future__ import annotations

import math
import os
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir, duckdb_rows
from salescast.models import artifacts, boosted, encoding
from salescast.operators import features, split
from salescast.plans import forecasting, modeling, serving, training
from salescast.schemas import DAILY_SERIES_COLUMNS, SUPERVISED_COLUMNS
from salescast.sources.store import TableStore

START = date(2021, 1, 1)


def planted_series(spark):
    """Made-up daily sales: level + trend + weekly and yearly waves + seeded noise per county,
    and one county with a single day."""
    rnd = random.Random(7)
    rows = []
    for county, level in [("NORTH", 500.0), ("SOUTH", 300.0), ("EAST", 800.0)]:
        for i in range(3 * 365):
            ds = START + timedelta(days=i)
            y = (level + 0.2 * i + 60 * math.sin(2 * math.pi * ds.weekday() / 7)
                 + 120 * math.sin(2 * math.pi * ds.timetuple().tm_yday / 365.25)
                 + rnd.gauss(0, 10))
            rows.append((ds, county, y, 10.0, 5.0, 3))
    rows.append((START, "TINY", 42.0, 1.0, 1.0, 1))
    schema = "ds date, county string, y double, bottles double, liters double, transactions bigint"
    return spark.createDataFrame(rows, schema).select(*DAILY_SERIES_COLUMNS)


def _rmse(df, actual, predicted):
    return df.agg(F.sqrt(F.avg((F.col(actual) - F.col(predicted)) ** 2))).first()[0]


@pytest.fixture(scope="module")
def planted_split(spark):
    table = features.supervised_table(planted_series(spark))
    return split.time_split(table, split.validation_cutoff(table)).cache()


def test_boosted_beats_mean_and_survives_save_and_load(spark, planted_split, scratch_dir):
    model = boosted.fit_boosted(planted_split)
    scored = boosted.predict(model, planted_split)
    val = scored.where(F.col("split") == "validation")
    train_mean = planted_split.where(F.col("split") == "train").agg(F.avg("target_y")).first()[0]
    mean_rmse = _rmse(val.withColumn("m", F.lit(train_mean)), "target_y", "m")
    assert _rmse(val, "target_y", "prediction") < 0.5 * mean_rmse
    path = artifacts.save_model(spark, model, scratch_dir, "boosted", {"validation": {}}, 30)
    meta = artifacts.read_metadata(spark, path)
    assert meta["model_type"] == "boosted" and meta["horizon"] == 30
    assert meta["task"] == "time_series_forecasting"
    again = boosted.predict(artifacts.load_latest(spark, scratch_dir), planted_split)
    pairs = scored.select("county", "ds", F.col("prediction").alias("a")).join(
        again.select("county", "ds", F.col("prediction").alias("b")), ["county", "ds"])
    assert pairs.where(F.col("a") != F.col("b")).count() == 0
    assert pairs.count() == planted_split.count()


def test_one_hot_encodes_unseen_county_as_zeros(spark):
    rows = spark.createDataFrame(
        [("A", "train"), ("B", "train"), ("C", "train"), ("C", "validation"),
         ("Z", "validation")], "county string, split string")
    got = {r.county: r.indicators
           for r in encoding.county_indicators(rows).where(F.col("split") == "validation")
           .collect() + encoding.county_indicators(rows).where(F.col("county") == "A").collect()}
    assert got == {"A": [1, 0, 0], "C": [0, 0, 1], "Z": [0, 0, 0]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_encoding_matches_crosscheck_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(modeling.county_one_hot(spark, base),
                     duckdb_rows(encoding.COUNTY_ONE_HOT_SQL, base))
    assert_same_rows(modeling.design_matrix(spark, base),
                     duckdb_rows(encoding.DESIGN_MATRIX_SQL, base))


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_seasonal_fit_status_matches_crosscheck_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(modeling.seasonal_fit_status(spark, base),
                     duckdb_rows(split.SEASONAL_FIT_STATUS_SQL, base))


def test_queries_on_the_split_read_the_sales_table_once(spark, monkeypatch):
    reads = []
    real = forecasting.read_table
    monkeypatch.setattr(
        forecasting, "read_table", lambda *args: (reads.append(args[2]), real(*args))[1])
    for query in (modeling.design_matrix, modeling.seasonal_county_forecast,
                  forecasting.time_split, forecasting.purged_time_split, serving.request_features):
        reads.clear()
        result = query(spark, data_dir("sf0.001"))
        assert reads == ["liquor_sales"]
        # The one read happened when the series was stored; what is left starts from there.
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert "sales_dollars" not in plan


def test_training_job_stores_table_model_report_and_export(spark, scratch_dir):
    job = training.TrainingJob(spark, scratch_dir)
    settings = training.TrainingSettings(model_type="seasonal")
    report = job.run(os.path.join(data_dir("sf0.01"), "warehouse_sales.parquet"), settings)
    metrics = {(r.split, r.metric): r.value for r in report.collect()}
    assert len(metrics) == report.count() == 13
    assert metrics["validation", "r2"] > -5  # a few lines a day: hardly any signal
    table = TableStore(spark, os.path.join(scratch_dir, "tables")).read("supervised")
    assert table.columns == SUPERVISED_COLUMNS and table.count() > 0
    assert os.path.isdir(os.path.join(scratch_dir, "validation_csv"))
    assert os.path.isdir(os.path.join(scratch_dir, "models"))
