"""Reading free-text forecast questions: which county they name, and from which date on.

Texts are cut into parts: runs of letters and digits, and single other characters. A county's name
stands in a message where the parts of the name follow one another in those of the message, so names
are found by a join on their first part, however many counties and messages there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.sizing import broadcast_if_small

PART = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]"
ISO_DATE = r"(?<!\p{Nd})[0-9]{4}-[0-9]{2}-[0-9]{2}(?!\p{Nd})"


def county_key(name: Column) -> Column:
    """One spelling for all that differ only in case or surrounding spaces."""
    return F.upper(F.trim(name))


def parts_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PART), F.lit(0))


def first_date(text: Column) -> Column:
    """The first real date written YYYY-MM-DD with no digit next to it, else NULL."""
    written = F.regexp_extract_all(text, F.lit(ISO_DATE), F.lit(0))
    dates = F.transform(written, lambda d: F.try_to_date(d, "yyyy-MM-dd"))
    return F.get(F.filter(dates, lambda d: F.year(d) > 0), F.lit(0))


def counties_in(messages: DataFrame, counties: DataFrame) -> DataFrame:
    """``(request_id, county)`` for every message that names one of the ``counties``.

    Names are upper-case; the case of the message doesn't matter. A name counts only with no letter
    or digit next to it. Of several names the earliest wins, then the longest.
    """
    names = counties.select("county", parts_of(F.col("county")).alias("name")).withColumns(
        {"first": F.get("name", F.lit(0)), "size": F.size("name")})
    longest = names.agg(F.max("size")).first()[0] or 0
    parts = F.col("parts")
    # Each part with the one before it and as many after it as the longest name could need.
    places = messages.select("request_id", parts_of(F.upper("message")).alias("parts")).select(
        "request_id",
        F.posexplode(F.transform(parts, lambda part, i: F.struct(
            part.alias("first"), F.get(parts, i - 1).alias("before"),
            F.slice(parts, i + 1, longest + 1).alias("text")))).alias("place", "at"),
    ).select("request_id", "place", "at.*")

    def free(neighbour: Column) -> Column:
        return ~F.coalesce(neighbour.rlike(r"[\p{L}\p{Nd}]"), F.lit(False))

    found = places.join(broadcast_if_small(names), "first").where(
        (F.slice("text", F.lit(1), F.col("size")) == F.col("name"))
        & free(F.col("before")) & free(F.get("text", F.col("size"))))
    return found.groupBy("request_id").agg(
        F.min_by("county", F.struct("place", -F.length("county"))).alias("county"))
