"""Reading one date range of a relational table in parallel slices, and appending to it.

The range ``start <= date < end`` is cut into contiguous half-open slices, one read task each.
Neighbouring slices share an edge value only as one's inclusive lower bound and the other's
exclusive upper bound, so no row is read twice or missed at a slice edge. Rows whose date is
NULL or outside the range are in no slice.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession


def date_slices(start: date, end: date, slices: int) -> list[tuple[date, date]]:
    """Contiguous ``[lo, hi)`` day ranges covering ``[start, end)``, at most ``slices`` of them."""
    days = (end - start).days
    if days <= 0:
        return []
    n = max(1, min(slices, days))
    cuts = [start + timedelta(days=round(i * days / n)) for i in range(n + 1)]
    return [(lo, hi) for lo, hi in zip(cuts[:-1], cuts[1:]) if lo < hi]


def slice_predicates(column: str, start: date, end: date, slices: int) -> list[str]:
    """One SQL predicate per slice, for ``DataFrameReader.jdbc(predicates=...)``."""
    return [
        f"{column} >= DATE '{lo.isoformat()}' AND {column} < DATE '{hi.isoformat()}'"
        for lo, hi in date_slices(start, end, slices)
    ]


def read_date_range(spark: SparkSession, url: str, table: str, column: str, start: date,
                    end: date, slices: int = 8, properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` with ``start <= column < end``, read by ``slices`` parallel tasks."""
    return spark.read.jdbc(
        url, table, predicates=slice_predicates(column, start, end, slices),
        properties=properties or {},
    )


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table, one connection per task."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})
