"""Physical plans: filters reach the scan, joins and windows shuffle as intended."""

from __future__ import annotations

import contextlib
import io

import pytest

from frames import data_dir
from salescast.plans import forecasting, ingestion, modeling, reporting, serving


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_county_mart_broadcasts_filtered_population_and_prunes_sales(spark):
    plan = plan_of(reporting.county_sales_mart(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "EqualTo(geography_type,County)" in plan
    assert ("ReadSchema: struct<ordered_on:date,county_fips_code:string,county_name:string,"
            "im_desc:string,sales_dollars:double>") in plan


def test_warehouse_bounds_are_pushed_into_the_scan(spark):
    plan = plan_of(ingestion.load_warehouse_sales(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date,2024-01-01)" in plan
    assert "LessThan(date,2026-01-01)" in plan


def test_all_window_features_share_one_exchange(spark):
    plan = plan_of(forecasting.supervised_table(spark, data_dir("sf0.001")))
    exchanges = [line for line in plan.splitlines() if line.strip().startswith("+- Exchange")
                 or line.strip().startswith("Exchange")]
    # One exchange for the daily aggregate and one for the county windows.
    assert plan.count("Exchange (") == 2, exchanges
    assert plan.count("Window (") >= 1


@pytest.mark.parametrize(
    "query",
    [reporting.store_sales_mart, forecasting.supervised_table, forecasting.time_split,
     serving.request_validation, ingestion.constraint_violations],
)
def test_no_python_in_built_in_queries(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in plan


def test_only_the_seasonal_fit_runs_python(spark):
    assert "FlatMapGroupsInPandas" in plan_of(
        modeling.seasonal_coefficients(spark, data_dir("sf0.001")))
    # Forecasts start from the stored coefficients.
    assert "Pandas" not in plan_of(modeling.seasonal_county_forecast(spark, data_dir("sf0.001")))
