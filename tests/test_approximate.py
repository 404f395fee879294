"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from salescast.plans import forecasting, reporting
from salescast.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    base = data_dir(scale)
    sales = read_table(spark, base, "liquor_sales")
    got = {r.column_name: r.distinct_estimate
           for r in reporting.approx_distinct_profile(spark, base).collect()}
    assert set(got) == {"invoice_id", "store_no", "store_name", "item_no", "county_name"}
    for column, estimate in got.items():
        exact = sales.select(F.countDistinct(column)).first()[0]
        assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_cutoff_close_in_rank(spark, scale):
    base = data_dir(scale)
    table = forecasting.supervised_table(spark, base).cache()
    got = forecasting.approx_validation_cutoff(spark, base).first()
    exact = forecasting.validation_cutoff(spark, base).first()
    assert got.rows == exact.rows == table.count()
    share = table.where(F.col("ds") <= F.lit(got.cutoff)).count() / got.rows
    first_reach = table.groupBy("ds").count().orderBy("ds").collect()
    running, reach = 0, None
    for r in first_reach:
        running += r["count"]
        if running / got.rows >= 0.8:
            reach = r.ds
            break
    assert abs(share - 0.8) <= 0.01 or got.cutoff == reach
    assert table.where(F.col("ds") == F.lit(got.cutoff)).count() > 0
