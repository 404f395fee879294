"""Small hand-made cases with expected values worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from salescast.functions.calendar import with_calendar
from salescast.functions.metrics import error_metrics
from salescast.operators import features, marts, series, split
from salescast.schemas import LIQUOR_SALES_SCHEMA, POPULATION_SCHEMA

D = date.fromisoformat


@pytest.fixture()
def sales(spark):
    # Made-up invoice lines: a return, a zero-volume gift set, a NULL county and NULL dollars.
    lines = [
        ("I1", D("2024-01-05"), "S1", "19153", "POLK", "VODKA", "P1", 2.0, 20.0, 2.0),
        ("I2", D("2024-01-05"), "S1", "19153", "POLK", "VODKA", "P1", 1.0, 30.0, 1.0),
        ("I3", D("2024-01-20"), "S2", "19153", "POLK", "VODKA", "P1", 1.0, 5.0, 0.0),
        ("I4", D("2024-02-01"), "S1", "19153", "POLK", "RUM", "P2", -1.0, -12.0, -1.0),
        ("I5", D("2025-03-31"), "S3", "19167", "SIOUX", "RUM", "P2", 4.0, 40.0, 4.0),
        ("I6", D("2024-01-05"), "S4", None, None, "RUM", "P2", 1.0, 7.0, 1.0),
        ("I7", D("2023-12-31"), "S3", "19167", "SIOUX", "RUM", "P2", 1.0, None, 1.0),
    ]
    rows = [
        (i, d, "1", store, None, None, None, fips, county, None, cat, None, None, None, prod,
         None, None, b, dol, lit, None, "f.csv", None)
        for i, d, store, fips, county, cat, prod, b, dol, lit in lines
    ]
    return spark.createDataFrame(rows, LIQUOR_SALES_SCHEMA)


@pytest.fixture()
def population(spark):
    rows = [("19153", "County", 2024, 500), ("19153", "County", 2024, 510),
            ("19153", "City", 2024, 200), ("19167", "County", 2023, 35)]
    full = [
        (f"r{i}", None, None, fips, None, kind, None, None, year, est, None, None, None, None,
         None, None, None, None, True)
        for i, (fips, kind, year, est) in enumerate(rows)
    ]
    return spark.createDataFrame(full, POPULATION_SCHEMA)


def test_county_sales_mart(sales, population):
    got = [tuple(r) for r in marts.county_sales(sales, population).collect()]
    expected = sorted([
        ("POLK", "P1", 55.0, 2024, 500), ("POLK", "P1", 55.0, 2024, 510),
        ("POLK", "P2", -12.0, 2024, 500), ("POLK", "P2", -12.0, 2024, 510),
        ("SIOUX", "P2", None, 2023, 35), ("SIOUX", "P2", 40.0, 2025, None),
        (None, "P2", 7.0, 2024, None),
    ], key=str)
    assert sorted(got, key=str) == expected


def test_store_sales_mart(sales):
    got = {tuple(r) for r in marts.store_sales(sales).collect()}
    assert got == {("S1", "P1", 50.0, 2024, 1), ("S1", "P2", -12.0, 2024, 2),
                   ("S2", "P1", 5.0, 2024, 1), ("S3", "P2", None, 2023, 12),
                   ("S3", "P2", 40.0, 2025, 3), ("S4", "P2", 7.0, 2024, 1)}


def test_price_mart_is_unweighted(sales):
    got = {tuple(r) for r in marts.county_prices(sales).collect()}
    assert got == {("POLK", 2024, 1, "VODKA", 20.0), ("SIOUX", 2023, 12, "RUM", None),
                   ("SIOUX", 2025, 3, "RUM", 10.0), (None, 2024, 1, "RUM", 7.0)}


def test_daily_series(sales):
    got = {tuple(r) for r in series.daily_series(sales).collect()}
    assert got == {(D("2023-12-31"), "SIOUX", 0.0, 1.0, 1.0, 1),
                   (D("2024-01-05"), "POLK", 50.0, 3.0, 3.0, 2),
                   (D("2024-01-20"), "POLK", 5.0, 1.0, 0.0, 1),
                   (D("2024-02-01"), "POLK", -12.0, -1.0, -1.0, 1),
                   (D("2025-03-31"), "SIOUX", 40.0, 4.0, 4.0, 1)}


def test_ramp_supervised_table_and_split(spark):
    ramp = spark.createDataFrame(
        [(D("2024-01-01") + timedelta(days=2 * i), "C", float(i + 1), 0.0, 0.0, 1)
         for i in range(70)],
        "ds date, county string, y double, bottles double, liters double, transactions bigint")
    table = features.supervised_table(ramp).orderBy("ds").cache()
    assert table.count() == 10
    first = table.first()
    assert (first.ds, first.y, first.target_y) == (D("2024-03-01"), 31.0, 61.0)
    assert (first.y_lag_1, first.y_lag_7, first.y_lag_14, first.y_lag_30) == (30, 24, 17, 1)
    assert (first.y_rolling_mean_7, first.y_rolling_mean_14, first.y_rolling_mean_30) == (
        28, 24.5, 16.5)
    assert first.y_rolling_std_7 == pytest.approx(2.160247, abs=1e-6)
    assert first.y_rolling_std_14 == pytest.approx(4.183300, abs=1e-6)
    assert first.y_rolling_std_30 == pytest.approx(8.803408, abs=1e-6)
    cutoff = split.validation_cutoff(table)
    assert cutoff.first().cutoff == D("2024-03-15")
    parts = {r.split: r["count"] for r in split.time_split(table, cutoff).groupBy("split").count().collect()}
    assert parts == {"train": 8, "validation": 2}


def test_calendar_parts(spark):
    days = spark.createDataFrame([(D("2026-06-20"),), (D("2024-12-30"),)], "ds date")
    got = {r.ds: r for r in with_calendar(days).collect()}
    assert (got[D("2026-06-20")].dayofweek, got[D("2026-06-20")].dayofyear,
            got[D("2026-06-20")].weekofyear) == (5, 171, 25)
    assert (got[D("2024-12-30")].year, got[D("2024-12-30")].weekofyear) == (2024, 1)


def test_metrics_example(spark):
    pairs = spark.createDataFrame(
        [(100.0, 110.0), (200.0, 180.0), (0.0, 10.0), (50.0, 50.0)], "y double, p double")
    m = pairs.agg(*error_metrics(F.col("y"), F.col("p"))).first()
    assert m.rmse == pytest.approx(12.247449, abs=1e-6)
    assert m.mae == pytest.approx(10.0)
    assert m.r2 == pytest.approx(0.972571, abs=1e-6)
    assert m.mape == pytest.approx(6.666667, abs=1e-6)
    assert m.smape == pytest.approx(55.012531, abs=1e-6)
