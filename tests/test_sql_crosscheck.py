"""Each query against its cross-check SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, data_dir, duckdb_rows
from salescast.functions import calendar, transforms
from salescast.operators import evaluation as ev
from salescast.operators import (
    features, marts, predictions, quality, revisions, seasonality, series, split,
)
from salescast.plans import evaluation, forecasting, refresh, reporting
from salescast.sources import manifest
from salescast.sources.tables import read_table

CASES = {
    "county_sales_mart": (reporting.county_sales_mart, marts.COUNTY_SALES_MART_SQL),
    "current_estimate_county_mart": (
        reporting.current_estimate_county_mart, marts.CURRENT_ESTIMATE_COUNTY_MART_SQL),
    "store_sales_mart": (reporting.store_sales_mart, marts.STORE_SALES_MART_SQL),
    "county_price_mart": (reporting.county_price_mart, marts.COUNTY_PRICE_MART_SQL),
    "sales_with_population": (reporting.sales_with_population, marts.SALES_WITH_POPULATION_SQL),
    "population_fanout_check": (reporting.population_fanout_check, marts.POPULATION_FANOUT_SQL),
    "distinct_sales_rows": (reporting.distinct_sales_rows, quality.DISTINCT_SALES_ROWS_SQL),
    "duplicate_row_count": (reporting.duplicate_row_count, quality.DUPLICATE_ROW_COUNT_SQL),
    "sales_profile": (reporting.sales_profile, quality.SALES_PROFILE_SQL),
    "late_sales_by_year": (reporting.late_sales_by_year, quality.LATE_SALES_BY_YEAR_SQL),
    "store_name_changes": (reporting.store_name_changes, quality.STORE_NAME_CHANGES_SQL),
    "county_name_variants": (reporting.county_name_variants, quality.COUNTY_NAME_VARIANTS_SQL),
    "county_sales_per_capita": (
        reporting.county_sales_per_capita, marts.COUNTY_SALES_PER_CAPITA_SQL),
    "sales_revision_history": (
        reporting.sales_revision_history, revisions.SALES_REVISION_HISTORY_SQL),
    "seasonally_adjusted_sales": (
        reporting.seasonally_adjusted_sales, seasonality.SEASONALLY_ADJUSTED_SALES_SQL),
    "daily_county_series": (forecasting.daily_county_series, series.DAILY_COUNTY_SERIES_SQL),
    "warehouse_daily_series": (
        forecasting.warehouse_daily_series, series.WAREHOUSE_DAILY_SERIES_SQL),
    "calendar_features": (forecasting.calendar_features, calendar.CALENDAR_FEATURES_SQL),
    "lag_features": (forecasting.lag_features, features.LAG_FEATURES_SQL),
    "rolling_mean_features": (
        forecasting.rolling_mean_features, features.ROLLING_MEAN_FEATURES_SQL),
    "rolling_std_features": (forecasting.rolling_std_features, features.ROLLING_STD_FEATURES_SQL),
    "horizon_target": (forecasting.horizon_target, features.HORIZON_TARGET_SQL),
    "supervised_table": (forecasting.supervised_table, features.SUPERVISED_TABLE_SQL),
    "same_day_supervised_table": (
        forecasting.same_day_supervised_table, features.SAME_DAY_SUPERVISED_TABLE_SQL),
    "validation_cutoff": (forecasting.validation_cutoff, split.VALIDATION_CUTOFF_SQL),
    "time_split": (forecasting.time_split, split.TIME_SPLIT_SQL),
    "purged_time_split": (forecasting.purged_time_split, split.PURGED_TIME_SPLIT_SQL),
    "split_summary": (forecasting.split_summary, split.SPLIT_SUMMARY_SQL),
    "forecast_grid": (forecasting.forecast_grid, split.FORECAST_GRID_SQL),
    "line_interaction_features": (
        forecasting.line_interaction_features, transforms.LINE_INTERACTION_FEATURES_SQL),
    "log_target_transform": (forecasting.log_target_transform, transforms.LOG_TARGET_TRANSFORM_SQL),
    "record_prediction_errors": (
        evaluation.prediction_errors_rows, predictions.RECORD_PREDICTION_ERRORS_SQL),
    "scoring_batch_metrics": (
        evaluation.scoring_batch_metrics, predictions.SCORING_BATCH_METRICS_SQL),
    "forecast_actual_join": (evaluation.forecast_actual_join, ev.FORECAST_ACTUAL_JOIN_SQL),
    "forecast_error_metrics": (
        evaluation.forecast_error_metrics, ev.FORECAST_ERROR_METRICS_SQL),
    "overfitting_gap": (evaluation.overfitting_gap, ev.OVERFITTING_GAP_SQL),
    "changed_sources": (refresh.changed_sources, manifest.CHANGED_SOURCES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_crosscheck_sql(spark, name, scale):
    query, sql = CASES[name]
    base = data_dir(scale)
    assert_same_rows(query(spark, base), duckdb_rows(sql, base))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_evaluation_report_matches_crosscheck_sql_and_reruns_replace(spark, scale, scratch_dir):
    from salescast.plans import reports

    base = data_dir(scale)
    expected = duckdb_rows(ev.EVALUATE_FORECAST_RUNS_SQL, base)
    assert_same_rows(reports.evaluate_forecast_runs(spark, base), expected)
    path = f"{scratch_dir}/report"
    forecasts = read_table(spark, base, "model_forecasts")
    actual = series.daily_series(read_table(spark, base, "liquor_sales"))
    reports.write_report(reports.evaluation_report(forecasts, actual), path)
    one_run = forecasts.where(forecasts.run_id == forecasts.first().run_id)
    reports.write_report(reports.evaluation_report(one_run, actual), path)
    assert_same_rows(reports.read_report(spark, path), expected)
