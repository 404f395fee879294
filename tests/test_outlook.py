"""Forecasts beyond the last known day, and the choice of the forecaster's settings."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from salescast.models import artifacts, boosted, tuning
from salescast.models.boosted import BoostedSettings
from salescast.operators import features, split
from salescast.plans import forecasting, modeling, outlook
from salescast.plans import tuning as tuning_plan
from salescast.schemas import SUPERVISED_COLUMNS

START = date(2024, 1, 1)
SERIES = "ds date, county string, y double, bottles double, liters double, transactions bigint"


@pytest.fixture(scope="module")
def ramps(spark):
    """Made up: one county for each length of history that matters, with y rising day by day."""
    return spark.createDataFrame(
        [(START + timedelta(days=2 * i), f"C{n}", float(i), 1.0, 1.0, 1)
         for n in (1, 30, 31, 45, 60, 61, 90) for i in range(n)], SERIES)


@pytest.fixture(scope="module")
def small_model(spark, ramps):
    table = features.supervised_table(ramps)
    rows = split.time_split(table, split.validation_cutoff(table))
    return boosted.fit_boosted(rows, settings=BoostedSettings(trees=2, depth=2))


def test_outlook_rows_are_the_ones_without_a_target(ramps):
    rows = features.outlook_rows(ramps)
    by_county = {}
    for r in rows.collect():
        by_county.setdefault(r.county, []).append((r.step, int(r.y)))
    assert {c: sorted(v) for c, v in by_county.items()} == {
        f"C{n}": [(i + 31 - n, i) for i in range(max(30, n - 30), n)] for n in (31, 45, 60, 61, 90)}
    # With the rows that have a target, they are all rows with a full history.
    known = features.supervised_table(ramps).drop("target_y")
    full = features.series_with_history(ramps).where("y_lag_30 IS NOT NULL")
    both = rows.select(*known.columns).union(known)
    assert both.select("county", "ds", "y_rolling_std_30").exceptAll(
        full.select("county", "ds", "y_rolling_std_30")).isEmpty()
    assert both.count() == full.count()
    assert set(SUPERVISED_COLUMNS) - {"target_y"} <= set(rows.columns)


def test_forecasts_are_stored_once(spark, scratch_dir, ramps, small_model):
    forecasts = outlook.next_observations(ramps, small_model)
    store = outlook.ForecastStore(spark, scratch_dir)
    half = store.add(forecasts.where("step % 2 = 0"), "run")  # a run that stopped half-way
    assert half + store.add(forecasts, "run") == forecasts.count()
    assert store.add(forecasts, "run") == 0
    assert store.add(forecasts, "later run") == forecasts.count()
    stored = store.read("run")
    assert stored.exceptAll(forecasts).isEmpty() and stored.count() == forecasts.count()
    assert stored.where("forecast IS NULL OR isnan(forecast)").isEmpty()


def test_blocks_hold_as_many_dates_and_no_fold_sees_later_ones(spark, monkeypatch):
    rows = spark.createDataFrame(
        [(START + timedelta(days=i * i), c, 1.0) for i in range(10) for c in "ab"[:1 + i % 2]],
        "ds date, county string, target_y double")
    blocked = tuning.with_date_blocks(rows)
    places = sorted((r.ds, r.block) for r in blocked.select("ds", "block").distinct().collect())
    assert [block for _, block in places] == [4 * j // 10 for j in range(10)]
    for fold in (1, 2, 3):
        found = {r.split: r for r in tuning.fold_rows(blocked, fold).groupBy("split").agg(
            F.min("ds").alias("first"), F.max("ds").alias("last")).collect()}
        assert found["train"].last < found["test"].first

    errors = {(1, 1): 5.0, (1, 2): 7.0, (1, 3): 6.0, (2, 1): 1.0, (2, 2): 9.0, (2, 3): 2.0}

    def planned(fold_rows, label, settings):
        last = fold_rows.agg(F.max("block")).first()[0]
        return errors[settings.trees, last]

    monkeypatch.setattr(tuning, "fold_error", planned)
    choice = tuning.cross_validate(
        blocked, "target_y", [BoostedSettings(trees=1), BoostedSettings(trees=2)])
    assert choice.candidate == 2 and choice.means == {1: 6.0, 2: 4.0}
    tied = tuning.cross_validate(blocked, "target_y", [BoostedSettings(trees=2)] * 2)
    assert tied.candidate == 1
    nothing = tuning.cross_validate(blocked.limit(0), "target_y", [BoostedSettings()] * 2)
    assert nothing.candidate == 1 and {r.rmse for r in nothing.results} == {None}


def test_the_winner_becomes_the_latest_model(spark):
    base = data_dir("odd")
    candidates = [BoostedSettings(trees=2, depth=2), BoostedSettings(trees=3, depth=3)]
    rows = tuning_plan.tune_forecast_model(spark, base, candidates).collect()
    assert sorted((r.candidate, r.fold) for r in rows) == [(c, k) for c in (1, 2) for k in (1, 2, 3)]
    chosen = {r.candidate for r in rows if r.chosen}
    assert len(chosen) == 1
    best = min({r.mean_rmse for r in rows})
    assert {r.mean_rmse for r in rows if r.chosen} == {best}
    train = forecasting.split_rows(spark, base).where("split = 'train'").count()
    assert max(r.fit_rows + r.test_rows for r in rows) == train
    model, path = modeling.latest_saved_model(spark, base)
    notes = artifacts.read_metadata(spark, path)
    assert notes["settings"]["trees"] == candidates[chosen.pop() - 1].trees == len(model.stages[-1].trees)
    assert notes["cross_validation_rmse"] == best and "rmse" in notes["metrics"]["validation"]
    forecasts = outlook.forecast_next_observations(spark, base)
    assert forecasts.columns == outlook.FORECAST_COLUMNS and forecasts.count() > 0


def test_forecasts_and_their_model_share_one_read_of_the_sales(spark, scratch_dir, monkeypatch):
    reads, read, fit = [], forecasting.read_table, modeling.fit_and_save
    # A copy of the table has no saved model yet. A small one is enough here.
    read(spark, data_dir("odd"), "liquor_sales").write.parquet(
        os.path.join(scratch_dir, "liquor_sales.parquet"))
    monkeypatch.setattr(modeling, "fit_and_save", lambda *args: fit(
        *args, BoostedSettings(trees=2, depth=2)))
    monkeypatch.setattr(
        forecasting, "read_table", lambda *args: (reads.append(args[2]), read(*args))[1])
    assert outlook.forecast_next_observations(spark, scratch_dir).count() > 0
    assert reads == ["liquor_sales"]
