"""How sales totals change after the fact: late lines and corrections, month end by month end.

A version of an invoice line counts from the end of the month in which it first arrived until the
end of the month in which the next version of the same invoice line arrives. So the totals that were
known at every month end come from one pass over the lines, not from one pass for each month end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.schemas import SALES_COLUMNS


def month_number(day: Column) -> Column:
    """Months since year 0, so that differences count months."""
    return F.year(day) * 12 + F.month(day)


def in_utc(instant: Column) -> Column:
    return F.to_utc_timestamp(instant, F.current_timezone())


def version_periods(sales: DataFrame) -> DataFrame:
    """Every distinct version of each invoice line with the month ends at which it was the newest:
    from ``first_month`` to the one before ``end_month``, which is NULL for versions still current.

    Lines sent again unchanged are no new version. Ties between versions that arrived together go
    to the greatest source file, then to the greatest values, as when corrections are merged.
    """
    versions = sales.groupBy(*SALES_COLUMNS).agg(
        F.min(F.struct("received_at", "source_file")).alias("first"))
    by_age = Window.partitionBy("invoice_id").orderBy(
        "first.received_at", "first.source_file", *[c for c in SALES_COLUMNS if c != "invoice_id"])
    arrival = month_number(in_utc(F.col("first.received_at")))
    return versions.select(
        "ordered_on", "sales_dollars", arrival.alias("first_month"),
        F.lead(arrival).over(by_age).alias("end_month"))


def revision_history(sales: DataFrame) -> DataFrame:
    """Lines and dollars of each order month as known at its own end and at every later month end.

    ``age`` counts the months since the order month, up to the month of the last arrival in the
    table. ``final_share`` compares the dollars with those known at the greatest age; it is NULL if
    these are 0. An order month after the last arrival has no rows.
    """
    last = sales.agg(month_number(in_utc(F.max("received_at"))).alias("month")).scalar()
    # A few rows for each order month, however many lines there are.
    periods = version_periods(sales).groupBy(
        F.trunc("ordered_on", "month").alias("order_month"), "first_month", "end_month",
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_dollars").alias("dollars"))
    ages = last - month_number(F.col("order_month"))
    at_ages = periods.where(ages >= 0).select(
        "*", F.explode(F.sequence(F.lit(0), F.greatest(ages, F.lit(0)))).alias("age"))
    month = month_number(F.col("order_month")) + F.col("age")
    known = (F.col("first_month") <= month) & (
        F.col("end_month").isNull() | (month < F.col("end_month")))
    totals = at_ages.groupBy("order_month", "age").agg(
        F.coalesce(F.sum(F.when(known, F.col("lines"))), F.lit(0)).alias("known_lines"),
        F.coalesce(F.sum(F.when(known, F.col("dollars"))), F.lit(0.0)).alias("known_dollars"))
    final = F.max_by("known_dollars", "age").over(Window.partitionBy("order_month"))
    return totals.withColumn(
        "final_share", F.when(final != 0, F.col("known_dollars") / final))


# Applies the corrections anew for every month end, over the lines that had arrived by then.
SALES_REVISION_HISTORY_SQL = f"""
WITH versions AS (
  SELECT {", ".join(SALES_COLUMNS)}, MIN({{'r': received_at, 's': source_file}}) AS first
  FROM liquor_sales GROUP BY ALL
),
order_months AS (SELECT DISTINCT date_trunc('month', ordered_on) AS order_month FROM liquor_sales),
last AS (SELECT CAST(date_trunc('month', MAX(received_at)) AS DATE) AS month FROM liquor_sales),
month_ends AS (
  SELECT CAST(UNNEST(generate_series(
    (SELECT MIN(order_month) FROM order_months), (SELECT month FROM last), INTERVAL 1 MONTH)
  ) AS DATE) AS month
),
known AS (
  SELECT m.month, v.* FROM month_ends m JOIN versions v ON v.first.r < m.month + INTERVAL 1 MONTH
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY m.month, v.invoice_id ORDER BY v.first.r DESC, v.first.s DESC,
    {", ".join(f"v.{c} DESC NULLS LAST" for c in SALES_COLUMNS[1:])}) = 1
),
totals AS (
  SELECT CAST(o.order_month AS DATE) AS order_month,
         CAST(date_diff('month', o.order_month, m.month) AS INTEGER) AS age,
         COUNT(k.invoice_id) AS known_lines, COALESCE(SUM(k.sales_dollars), 0) AS known_dollars
  FROM order_months o JOIN month_ends m ON m.month >= o.order_month
  LEFT JOIN known k ON k.month = m.month AND date_trunc('month', k.ordered_on) = o.order_month
  GROUP BY 1, 2
)
SELECT *, known_dollars / NULLIF(LAST_VALUE(known_dollars) OVER (
  PARTITION BY order_month ORDER BY age
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS final_share
FROM totals
"""
