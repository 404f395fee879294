"""What a refresh changed in the reporting marts, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.marts import MART_KEYS

# Values that differ by no more than this, as sums added up in another order do, are equal.
LEAST_DIFFERENCE = 0.001


def mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that were added, removed or revised between two states of the marts.

    Both are laid out as by ``marts.in_one_table``. Rows correspond when all their keys are equal,
    NULL being equal to NULL; both sides are compared in a single shuffle.
    """
    sides = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    is_new = F.col("is_new")
    pairs = sides.groupBy(*MART_KEYS).agg(
        F.max(F.when(~is_new, F.col("value"))).alias("old_value"),
        F.max(F.when(is_new, F.col("value"))).alias("new_value"),
        F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias("in_new"))
    before, after = F.col("old_value"), F.col("new_value")
    revised = (before.isNull() != after.isNull()) | (F.abs(before - after) > LEAST_DIFFERENCE)
    change = (F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed")
              .when(revised, "revised"))
    return pairs.withColumn("change", change).where("change IS NOT NULL").select(
        *MART_KEYS, "change", "old_value", "new_value")
