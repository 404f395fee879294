"""The tuning job: choose the boosted forecaster's settings, fit them on all training rows, save."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.models import tuning
from salescast.models.boosted import BoostedSettings
from salescast.plans.forecasting import split_rows
from salescast.plans.modeling import fit_and_save
from salescast.storage import reliable_checkpoint

RESULT_SCHEMA = "candidate int, fold int, trees int, depth int, learning_rate double, " \
                "fit_rows bigint, test_rows bigint, rmse double, mean_rmse double, chosen boolean"


def tune_forecast_model(spark: SparkSession, base_dir: str,
                        candidates: Sequence[BoostedSettings] = tuning.CANDIDATES) -> DataFrame:
    """Try each candidate on consecutive spans of the training dates; the winner becomes the latest
    saved model.

    Validation rows play no part in the choice. They only measure the saved model, whose notes also
    hold the error that it was chosen by. Returns one row per candidate and fold.
    """
    rows = reliable_checkpoint(split_rows(spark, base_dir))
    train = reliable_checkpoint(tuning.with_date_blocks(rows.where(F.col("split") == "train")))
    choice = tuning.cross_validate(train, "target_y", candidates)
    winner = candidates[choice.candidate - 1]
    if not train.isEmpty():
        fit_and_save(spark, base_dir, rows, "boosted", winner, {
            "cross_validation_rmse": choice.means[choice.candidate],
            "candidates": [asdict(c) for c in candidates]})
    return spark.createDataFrame(
        [(*r, choice.means[r.candidate], r.candidate == choice.candidate) for r in choice.results],
        RESULT_SCHEMA)
