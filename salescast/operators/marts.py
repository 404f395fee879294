"""Reporting marts over sales lines: county sales, store sales and county unit prices.

Each mart is one hash aggregate. Spark combines partial sums on the map side before the
shuffle, so a store or county holding a large share of all lines sends one partial row per
task, not its lines. The population dimension is joined by broadcast after a size check, so
the sales side is never shuffled for the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.operators.sizing import broadcast_if_small
from salescast.schemas import LIQUOR_SALES_COLUMNS, POPULATION_COLUMNS
from salescast.storage import reliable_checkpoint

MART_KEYS = [
    "mart", "county", "store", "product", "category", "year", "month", "county_population",
]

def county_population_rows(population: DataFrame, current_only: bool = False) -> DataFrame:
    """County-level population estimates as ``(county_fips_code, estimate_year, estimate)``.

    With ``current_only`` only current annual estimates count and exact repeated rows count
    once, so revised estimates neither repeat nor double a mart total.
    """
    rows = population.where(F.col("geography_type") == "County")
    if current_only:
        rows = rows.where(F.col("is_current_annual_est")).select(*POPULATION_COLUMNS).distinct()
    return rows.select("county_fips_code", "estimate_year", "estimate")


def attach_population(
    sales: DataFrame, population: DataFrame, current_only: bool = False
) -> DataFrame:
    """Left-join each sale to the county estimates of its order year.

    A sale matches every County row with the same FIPS code (exact text; NULL matches nothing)
    and ``estimate_year = year(ordered_on)``. Unmatched sales are kept once with a NULL
    ``county_population``; a sale with k matches appears k times.
    """
    pop = broadcast_if_small(county_population_rows(population, current_only))
    joined = sales.join(
        pop,
        (sales["county_fips_code"] == pop["county_fips_code"])
        & (F.year(sales["ordered_on"]) == pop["estimate_year"]),
        "left",
    )
    return joined.select(
        *[sales[c] for c in sales.columns], pop["estimate"].alias("county_population")
    )


def county_sales(
    sales: DataFrame, population: DataFrame, current_only: bool = False
) -> DataFrame:
    """Sales dollars per county name, product, year and county population estimate.

    Returns are netted; NULL keys form their own groups; a group whose dollars are all NULL has
    a NULL total.
    """
    lines = attach_population(
        sales.select("county_fips_code", "county_name", "im_desc", "ordered_on", "sales_dollars"),
        population,
        current_only,
    )
    return (
        lines.groupBy(
            F.col("county_name").alias("county"),
            F.col("im_desc").alias("product"),
            F.year("ordered_on").alias("year"),
            F.col("county_population"),
        )
        .agg(F.sum("sales_dollars").alias("total_sales"))
        .select("county", "product", "total_sales", "year", "county_population")
    )


def sales_with_population(sales: DataFrame, population: DataFrame) -> DataFrame:
    """Every sales line with the county population estimate of its order year attached."""
    return attach_population(sales.select(*LIQUOR_SALES_COLUMNS), population)


def store_sales(sales: DataFrame) -> DataFrame:
    """Sales dollars per store name, product, year and month.

    Stores are grouped by name, not number: stores sharing a name merge and a renamed store
    splits.
    """
    return (
        sales.groupBy(
            F.col("store_name").alias("store"),
            F.col("im_desc").alias("product"),
            F.year("ordered_on").alias("year"),
            F.month("ordered_on").alias("month"),
        )
        .agg(F.sum("sales_dollars").alias("total_sales"))
        .select("store", "product", "total_sales", "year", "month")
    )


def price_per_liter(dollars: Column, liters: Column) -> Column:
    """Dollars per liter, NULL unless liters is positive."""
    return F.when(liters > 0, F.try_divide(dollars, liters))


def county_prices(sales: DataFrame) -> DataFrame:
    """Unweighted mean of per-line price per liter by county, year, month and category.

    Only lines with positive liters count; a group exists only if it has one. Lines 20/2 and
    30/1 average to 20, not the volume-weighted 16.67.
    """
    return (
        sales.where(F.col("sales_liters") > 0)
        .groupBy(
            F.col("county_name").alias("county"),
            F.year("ordered_on").alias("year"),
            F.month("ordered_on").alias("month"),
            F.col("category_name").alias("category"),
        )
        .agg(
            F.avg(price_per_liter(F.col("sales_dollars"), F.col("sales_liters"))).alias(
                "average_price_per_liter"
            )
        )
    )


def population_fanout(population: DataFrame) -> DataFrame:
    """County-years with more than one County population row.

    Such county-years repeat or double county mart totals when joined without
    ``current_only``.
    """
    return (
        population.where(F.col("geography_type") == "County")
        .groupBy("county_fips_code", "estimate_year")
        .agg(
            F.count(F.lit(1)).alias("estimate_rows"),
            F.countDistinct("estimate").alias("distinct_estimates"),
            F.count_if(F.col("is_current_annual_est")).alias("current_rows"),
        )
        .where(F.col("estimate_rows") > 1)
    )


def county_sales_per_capita(sales: DataFrame, population: DataFrame) -> DataFrame:
    """Sales dollars per resident for every county FIPS code and order year.

    Dollars are summed by FIPS code (county names vary in spelling) and year before the join,
    so the join sees one row per county-year. Only current annual estimates count, exact repeats
    once; a county-year with several distinct current estimates gets one row for each, and one
    without an estimate keeps NULL population and per-capita values.
    """
    totals = (
        sales.where(F.col("county_fips_code").isNotNull())
        .groupBy("county_fips_code", F.year("ordered_on").alias("year"))
        .agg(F.sum("sales_dollars").alias("total_sales"))
    )
    pop = broadcast_if_small(county_population_rows(population, current_only=True))
    joined = totals.join(
        pop,
        (totals["county_fips_code"] == pop["county_fips_code"])
        & (totals["year"] == pop["estimate_year"]),
        "left",
    )
    return joined.select(
        totals["county_fips_code"], "year", "total_sales",
        F.col("estimate").alias("population"),
        F.try_divide(F.col("total_sales"), F.col("estimate")).alias("sales_per_capita"),
    )


def in_one_table(marts: dict[str, DataFrame]) -> DataFrame:
    """Marts by name as one table of ``MART_KEYS`` and ``value``; keys that a mart lacks are NULL."""
    types = {"year": "int", "month": "int", "county_population": "int"}
    parts = []
    for name, mart in marts.items():
        columns = {c: F.col(c) if c in mart.columns else F.lit(None) for c in MART_KEYS}
        columns["mart"] = F.lit(name)
        value = "total_sales" if "total_sales" in mart.columns else "average_price_per_liter"
        parts.append(mart.select(
            *[column.cast(types.get(c, "string")).alias(c) for c, column in columns.items()],
            F.col(value).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def ordered_mart(mart: DataFrame, kind: str) -> DataFrame:
    """Sort a mart for presentation, NULLs placed as a relational database places them.

    Ascending keys put NULLs last and descending totals put them first. Sorting is a global
    shuffle, so it is applied only when ordered output is wanted.
    """
    asc, desc = F.asc_nulls_last, F.desc_nulls_first
    orders = {
        "county_sales": [asc("county"), asc("year"), desc("total_sales")],
        "store_sales": [asc("store"), asc("year"), asc("month"), desc("total_sales")],
        "county_prices": [asc("county"), asc("year"), asc("month"), asc("category")],
    }
    return mart.orderBy(*orders[kind])


def numbered(ordered: DataFrame) -> DataFrame:
    """Add ``position``, from 1, to a sorted DataFrame.

    Each sorted partition numbers its own rows; only the partitions' row counts are summed in one
    place, so no task sees all rows.
    """
    row, part = F.monotonically_increasing_id(), F.spark_partition_id()
    placed = reliable_checkpoint(ordered.select("*", row.alias("_row"), part.alias("_part")))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    offsets = parts.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return placed.join(offsets, "_part").select(
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("position"),
        *ordered.columns)


# Cross-check SQL for the marts, over views named after the input tables.
COUNTY_SALES_MART_SQL = """
SELECT s.county_name AS county, s.im_desc AS product, SUM(s.sales_dollars) AS total_sales,
       CAST(EXTRACT(YEAR FROM s.ordered_on) AS INTEGER) AS year, p.estimate AS county_population
FROM liquor_sales s
LEFT JOIN population_estimates p
  ON p.geography_type = 'County'
 AND s.county_fips_code = p.county_fips_code
 AND CAST(EXTRACT(YEAR FROM s.ordered_on) AS INTEGER) = p.estimate_year
GROUP BY 1, 2, 4, 5
"""

CURRENT_ESTIMATE_COUNTY_MART_SQL = """
WITH p AS (
  SELECT DISTINCT * FROM population_estimates
  WHERE geography_type = 'County' AND is_current_annual_est
)
SELECT s.county_name AS county, s.im_desc AS product, SUM(s.sales_dollars) AS total_sales,
       CAST(EXTRACT(YEAR FROM s.ordered_on) AS INTEGER) AS year, p.estimate AS county_population
FROM liquor_sales s
LEFT JOIN p
  ON s.county_fips_code = p.county_fips_code
 AND CAST(EXTRACT(YEAR FROM s.ordered_on) AS INTEGER) = p.estimate_year
GROUP BY 1, 2, 4, 5
"""

STORE_SALES_MART_SQL = """
SELECT store_name AS store, im_desc AS product, SUM(sales_dollars) AS total_sales,
       CAST(EXTRACT(YEAR FROM ordered_on) AS INTEGER) AS year,
       CAST(EXTRACT(MONTH FROM ordered_on) AS INTEGER) AS month
FROM liquor_sales
GROUP BY 1, 2, 4, 5
"""

COUNTY_PRICE_MART_SQL = """
SELECT county_name AS county,
       CAST(EXTRACT(YEAR FROM ordered_on) AS INTEGER) AS year,
       CAST(EXTRACT(MONTH FROM ordered_on) AS INTEGER) AS month,
       category_name AS category,
       AVG(sales_dollars / sales_liters) AS average_price_per_liter
FROM liquor_sales
WHERE sales_liters > 0
GROUP BY 1, 2, 3, 4
"""

SALES_WITH_POPULATION_SQL = """
SELECT s.*, p.estimate AS county_population
FROM liquor_sales s
LEFT JOIN population_estimates p
  ON p.geography_type = 'County'
 AND s.county_fips_code = p.county_fips_code
 AND CAST(EXTRACT(YEAR FROM s.ordered_on) AS INTEGER) = p.estimate_year
"""

POPULATION_FANOUT_SQL = """
SELECT county_fips_code, estimate_year,
       COUNT(*) AS estimate_rows,
       COUNT(DISTINCT estimate) AS distinct_estimates,
       COUNT(*) FILTER (WHERE is_current_annual_est) AS current_rows
FROM population_estimates
WHERE geography_type = 'County'
GROUP BY 1, 2
HAVING COUNT(*) > 1
"""

COUNTY_SALES_PER_CAPITA_SQL = """
WITH t AS (
  SELECT county_fips_code, CAST(year(ordered_on) AS INTEGER) AS year,
         SUM(sales_dollars) AS total_sales
  FROM liquor_sales WHERE county_fips_code IS NOT NULL GROUP BY 1, 2
),
p AS (
  SELECT DISTINCT * FROM population_estimates
  WHERE geography_type = 'County' AND is_current_annual_est
)
SELECT t.county_fips_code, t.year, t.total_sales, p.estimate AS population,
       CASE WHEN p.estimate <> 0 THEN t.total_sales / p.estimate END AS sales_per_capita
FROM t LEFT JOIN p ON t.county_fips_code = p.county_fips_code AND t.year = p.estimate_year
"""
