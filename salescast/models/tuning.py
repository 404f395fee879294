"""Choosing the settings of the boosted forecaster by cross-validation in time order.

The training dates are cut into consecutive blocks. Each fold fits on the blocks before one and
tests on that block, so no model sees a row dated after those that it is judged by. The county
encoder belongs to the fitted pipeline and is fitted anew in every fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.models import boosted
from salescast.models.boosted import BoostedSettings

BLOCKS = 4
CANDIDATES = (
    BoostedSettings(),
    BoostedSettings(trees=100, depth=4),
    BoostedSettings(trees=60, depth=5, learning_rate=0.2),
)
# A fit is a long row of short Spark jobs, so several of them share the cluster well.
FITS_AT_ONCE = 9


class FoldResult(NamedTuple):
    """One candidate (from 1) on one fold. ``rmse`` is None if there was nothing to fit or test."""

    candidate: int
    fold: int
    trees: int
    depth: int
    learning_rate: float
    fit_rows: int
    test_rows: int
    rmse: float | None


class Choice(NamedTuple):
    """The winning candidate (from 1), the mean error of each, and all results."""

    candidate: int
    means: dict[int, float | None]
    results: list[FoldResult]


def with_date_blocks(rows: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Rows with the ``block`` (from 0) of their date; each has about as many different dates."""
    in_order = Window.orderBy("ds")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place, number = F.row_number().over(in_order) - 1, F.count(F.lit(1)).over(everything)
    # One row per calendar day, however many counties and sales there are.
    dates = rows.select("ds").distinct().select(
        "ds", F.floor(place * blocks / number).cast("int").alias("block"))
    return rows.join(F.broadcast(dates), "ds")


def fold_rows(blocked: DataFrame, fold: int) -> DataFrame:
    """The rows that a fold fits on (``split`` train) and those that it is tested on."""
    return blocked.where(F.col("block") <= fold).withColumn(
        "split", F.when(F.col("block") < fold, "train").otherwise("test"))


def fold_error(rows: DataFrame, label: str, settings: BoostedSettings) -> float:
    """Root mean squared error on the test rows of a model fitted on the train rows."""
    model = boosted.fit_boosted(rows, label, settings)
    tested = boosted.predict(model, rows.where(F.col("split") == "test"))
    return tested.agg(F.sqrt(F.avg((F.col("prediction") - F.col(label)) ** 2))).first()[0]


def cross_validate(
    blocked: DataFrame, label: str, candidates: Sequence[BoostedSettings] = CANDIDATES,
    blocks: int = BLOCKS,
) -> Choice:
    """Try every candidate on every fold of rows that have a ``block``; the least mean error wins.

    Ties go to the candidate named first, and so does the choice if nothing could be tested.
    """
    sizes = {r["block"]: r["count"] for r in blocked.groupBy("block").count().collect()}

    def attempt(task: tuple[int, int]) -> FoldResult:
        candidate, fold = task
        settings = candidates[candidate - 1]
        fit_rows = sum(sizes.get(b, 0) for b in range(fold))
        test_rows = sizes.get(fold, 0)
        rmse = (fold_error(fold_rows(blocked, fold), label, settings)
                if fit_rows and test_rows else None)
        return FoldResult(candidate, fold, settings.trees, settings.depth, settings.learning_rate,
                          fit_rows, test_rows, rmse)

    tasks = [(c, k) for c in range(1, len(candidates) + 1) for k in range(1, blocks)]
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        results = list(pool.map(attempt, tasks))
    means: dict[int, float | None] = {}
    for candidate in range(1, len(candidates) + 1):
        known = [r.rmse for r in results if r.candidate == candidate and r.rmse is not None]
        means[candidate] = sum(known) / len(known) if known else None
    chosen = min(means, key=lambda c: (means[c] is None, means[c] or 0.0, c))
    return Choice(chosen, means, results)
