"""Totals as they were known, seasonal adjustment, and changes between two states of the marts."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from salescast.operators import marts
from salescast.operators.mart_changes import mart_changes
from salescast.operators.revisions import revision_history
from salescast.operators.seasonality import monthly_sales, seasonally_adjusted
from salescast.plans.refresh import report_changes_after_refresh
from salescast.schemas import LIQUOR_SALES_SCHEMA
from salescast.sources.corrections import CorrectedSales
from salescast.sources.tables import read_table


def _lines(spark, rows):
    """Made-up sales lines; columns that a row doesn't name are NULL."""
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in LIQUOR_SALES_SCHEMA.fields) for r in rows],
        LIQUOR_SALES_SCHEMA)


def _line(invoice, day, dollars, received, file="a.csv"):
    return {"invoice_id": invoice, "ordered_on": day, "sales_dollars": dollars,
            "received_at": received, "source_file": file}


def test_history_follows_late_lines_corrections_and_moves(spark):
    jan, feb = date(2024, 1, 10), date(2024, 2, 10)
    lines = _lines(spark, [
        _line("A", jan, 100.0, datetime(2024, 1, 11)),
        _line("A", jan, 100.0, datetime(2024, 3, 5)),         # sent again, unchanged
        _line("B", jan, 50.0, datetime(2024, 1, 31, 23, 59)),
        _line("B", jan, 30.0, datetime(2024, 2, 1)),          # corrected on the next day
        _line("C", jan, None, datetime(2024, 2, 2)),          # late, without an amount
        _line("D", jan, 7.0, datetime(2024, 1, 12)),
        _line("D", feb, 7.0, datetime(2024, 3, 1)),           # moved to another month
        _line("E", date(2024, 5, 1), 1.0, datetime(2024, 3, 2)),  # ordered after the last arrival
    ])
    found = {(r.order_month.month, r.age): (r.known_lines, r.known_dollars, r.final_share)
             for r in revision_history(lines).collect()}
    assert found == {
        (1, 0): (3, 157.0, 157 / 130), (1, 1): (4, 137.0, 137 / 130), (1, 2): (3, 130.0, 1.0),
        (2, 0): (0, 0.0, 0.0), (2, 1): (1, 7.0, 1.0),
    }
    assert revision_history(lines.limit(0)).collect() == []


def test_last_known_totals_are_those_of_the_merged_corrections(spark, scratch_dir):
    sales = read_table(spark, data_dir("odd"), "liquor_sales")
    job = CorrectedSales(spark, scratch_dir)
    job.merge(sales)
    merged = job.read().groupBy(F.trunc("ordered_on", "month").alias("m")).agg(
        F.count("*").alias("n"), F.sum("sales_dollars").alias("d")).collect()
    history = revision_history(sales).groupBy("order_month").agg(
        F.max_by("known_lines", "age").alias("n"), F.max_by("known_dollars", "age").alias("d"))
    last = {r.order_month: (r.n, r.d) for r in history.collect()}
    assert {r.m: r.n for r in merged} == {m: n for m, (n, _) in last.items() if n}
    assert all(last[r.m][1] == pytest.approx(r.d or 0.0) for r in merged)


def test_seasonal_part_is_found_and_sums_to_zero(spark):
    # A made-up county that grows by 10 a month and sells 120 more each December.
    months = [date(2021 + m // 12, m % 12 + 1, 1) for m in range(36)]
    rows = [{"county_name": [" Polk", "POLK "][m % 2], "ordered_on": day,
             "sales_dollars": 1000.0 + 10 * m + 120 * (day.month == 12)}
            for m, day in enumerate(months)]
    rows += [{"county_name": "Story", "ordered_on": months[0], "sales_dollars": 5.0},
             {"county_name": "Story", "ordered_on": months[3], "sales_dollars": None},
             {"county_name": "  ", "ordered_on": months[0], "sales_dollars": 5.0},
             {"county_name": None, "ordered_on": months[0], "sales_dollars": 5.0}]
    found = seasonally_adjusted(monthly_sales(_lines(spark, rows))).orderBy("month").collect()
    polk = [r for r in found if r.county == "POLK"]
    assert [r.month for r in polk] == months
    assert [r.trend is None for r in polk] == [m < 6 or m >= 30 for m in range(36)]
    for r, m in zip(polk, range(36)):
        assert r.seasonal == pytest.approx(110.0 if r.month.month == 12 else -10.0)
        assert r.adjusted == pytest.approx(1010 + 10 * m)
        assert r.remainder is None or r.remainder == pytest.approx(0, abs=1e-9)
    story = [(r.sales, r.trend, r.seasonal, r.adjusted) for r in found if r.county == "STORY"]
    assert story == [(5.0, None, None, None)] + [(0.0, None, None, None)] * 3
    assert len(found) == 40


def _mart_rows(spark, rows):
    # Made-up rows of the county mart: county, product, population, value.
    mart = spark.createDataFrame(
        rows, "county string, product string, county_population int, total_sales double")
    return marts.in_one_table({"county_sales": mart.withColumn("year", F.lit(2025))})


def test_mart_changes_name_each_difference_once(spark):
    old = _mart_rows(spark, [
        ("A", "x", 10, 1.0), (None, "x", None, 2.0), ("B", "x", 10, 3.0), ("C", "x", 10, None),
        ("D", "x", 10, None), ("E", "x", 10, 5.0)])
    new = _mart_rows(spark, [
        ("A", "x", 10, 1.0005), (None, "x", None, 2.5), ("b", "x", 10, 3.0), ("C", "x", 10, None),
        ("D", "x", 10, 4.0), ("E", "x", 11, 5.0)])
    def found(a, b):
        return {(r.county, r.county_population, r.change, r.old_value, r.new_value)
                for r in mart_changes(a, b).collect()}

    assert found(old, new) == {
        (None, None, "revised", 2.0, 2.5), ("B", 10, "removed", 3.0, None),
        ("b", 10, "added", None, 3.0), ("D", 10, "revised", None, 4.0),
        ("E", 10, "removed", 5.0, None), ("E", 11, "added", None, 5.0)}
    turned = {"added": "removed", "removed": "added", "revised": "revised"}
    assert found(new, old) == {(c, p, turned[k], n, o) for c, p, k, o, n in found(old, new)}
    assert found(old, old) == set()


def test_refresh_report_lists_changes_of_all_marts(spark):
    changes = report_changes_after_refresh(spark, data_dir("sf0.001"))
    keys = changes.select(*marts.MART_KEYS)
    assert changes.columns == [*marts.MART_KEYS, "change", "old_value", "new_value"]
    assert keys.distinct().count() == keys.count() > 0
    assert {r.mart for r in changes.select("mart").distinct().collect()} == {
        "county_sales", "store_sales", "county_prices"}
