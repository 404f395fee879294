"""Monthly county sales split into trend, seasonal part and remainder.

The classical additive decomposition: the trend is a centred moving average over twelve months, the
seasonal part is the usual distance of a calendar month from it. Lines are summed by county and month
first, so everything after that works on a few hundred rows for each county.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_MONTHS = 24


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales dollars per county and month, without gaps between a county's first and last month.

    Counties are compared without case and surrounding spaces; lines without county or date are
    dropped.
    """
    county = F.upper(F.trim("county_name"))
    months = sales.where((county != "") & F.col("ordered_on").isNotNull()).groupBy(
        county.alias("county"), F.trunc("ordered_on", "month").alias("month"),
    ).agg(F.coalesce(F.sum("sales_dollars"), F.lit(0.0)).alias("sales"))
    following = F.lead("month").over(Window.partitionBy("county").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    return months.withColumn("until", until).select(
        "county", "sales",
        F.posexplode(F.expr("sequence(month, until, interval 1 month)")).alias("gap", "month"),
    ).select("county", "month",
             F.when(F.col("gap") == 0, F.col("sales")).otherwise(0.0).alias("sales"))


def seasonally_adjusted(months: DataFrame) -> DataFrame:
    """Add ``trend``, ``seasonal``, ``adjusted`` and ``remainder`` to gapless monthly sales.

    The first and last six months of a county have no trend. A county with fewer than
    ``LEAST_MONTHS`` months has no seasonal part and what follows from it.
    """
    county = Window.partitionBy("county")
    in_order = county.orderBy("month")
    year = F.sum("sales").over(in_order.rowsBetween(-5, 5))
    ends = F.lag("sales", 6).over(in_order) + F.lead("sales", 6).over(in_order)
    trended = months.select(
        "*", ((year + ends / 2) / 12).alias("trend"),
        F.row_number().over(in_order).alias("place"),
        F.count(F.lit(1)).over(county).alias("months"))
    same_month = Window.partitionBy("county", F.month("month"))
    usual = trended.withColumn(
        "usual", F.avg(F.col("sales") - F.col("trend")).over(same_month))
    # A county's first twelve rows hold each calendar month once.
    middle = F.avg(F.when(F.col("place") <= 12, F.col("usual"))).over(county)
    seasonal = F.when(F.col("months") >= LEAST_MONTHS, F.col("usual") - middle)
    return usual.withColumn("seasonal", seasonal).select(
        "county", "month", "sales", "trend", "seasonal",
        (F.col("sales") - F.col("seasonal")).alias("adjusted"),
        (F.col("sales") - F.col("seasonal") - F.col("trend")).alias("remainder"))


SEASONALLY_ADJUSTED_SALES_SQL = """
WITH sums AS (
  SELECT UPPER(TRIM(county_name)) AS county, CAST(date_trunc('month', ordered_on) AS DATE) AS month,
         COALESCE(SUM(sales_dollars), 0) AS sales
  FROM liquor_sales WHERE TRIM(county_name) <> '' GROUP BY 1, 2
),
calendar AS (
  SELECT county, CAST(UNNEST(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE)
         AS month
  FROM sums GROUP BY county
),
y AS (SELECT county, month, COALESCE(sales, 0) AS sales FROM calendar LEFT JOIN sums
      USING (county, month)),
t AS (
  SELECT a.county, a.month, ANY_VALUE(a.sales) AS sales,
         CASE WHEN COUNT(*) = 13 THEN SUM(b.sales * CASE
           WHEN abs(date_diff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
  FROM y a JOIN y b ON a.county = b.county AND abs(date_diff('month', a.month, b.month)) <= 6
  GROUP BY 1, 2
),
usual AS (SELECT county, month(month) AS m, AVG(sales - trend) AS usual FROM t GROUP BY 1, 2),
seasons AS (
  SELECT county, m, usual - AVG(usual) OVER (PARTITION BY county) AS seasonal
  FROM usual WHERE county IN (SELECT county FROM y GROUP BY 1 HAVING COUNT(*) >= 24)
)
SELECT t.county, t.month, t.sales, t.trend, s.seasonal, t.sales - s.seasonal AS adjusted,
       t.sales - s.seasonal - t.trend AS remainder
FROM t LEFT JOIN seasons s ON t.county = s.county AND month(t.month) = s.m
"""
