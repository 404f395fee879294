"""Fitting forecasters of different kinds on the same rows and choosing the one with the least error.

Linear, forest and boosted models learn the value 30 observations ahead from the design features,
all counties together. The seasonal one is fitted per county on its daily history and predicts the
value of the date that lies that far ahead. All are judged by the same validation rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.models import artifacts, boosted, seasonal
from salescast.models.boosted import BoostedSettings
from salescast.models.seasonal import SeasonalSettings
from salescast.operators import evaluation, features, split
from salescast.storage import reliable_checkpoint

LABEL = "target_y"
CHOSEN_BY = "rmse"


@dataclass(frozen=True)
class LinearSettings:
    """Least squares with a slight penalty, as lags and rolling means say nearly the same."""

    penalty: float = 0.01

    def regressor(self, label_col: str) -> LinearRegression:
        return LinearRegression(featuresCol="features", labelCol=label_col, regParam=self.penalty)


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    depth: int = 8
    seed: int = 42

    def regressor(self, label_col: str) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol="features", labelCol=label_col, numTrees=self.trees, maxDepth=self.depth,
            seed=self.seed)


Settings = LinearSettings | ForestSettings | BoostedSettings | SeasonalSettings
# In order of preference: the first of equally good ones is chosen.
CANDIDATES: dict[str, Settings] = {
    "linear": LinearSettings(),
    "forest": ForestSettings(),
    "boosted": BoostedSettings(),
    "seasonal": SeasonalSettings(),
}


class Forecaster(NamedTuple):
    """A fitted model: a pipeline, or the coefficient table of the seasonal kind."""

    settings: Settings
    model: PipelineModel | DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Supervised rows, which have ``target_ds``, with a ``prediction`` of their target."""
        if isinstance(self.model, PipelineModel):
            return boosted.predict(self.model, rows)
        dates = rows.select("county", F.col("target_ds").alias("ds")).distinct()
        fitted = seasonal.predict_from_coefficients(self.model, dates, self.settings)
        return rows.join(
            fitted.withColumnRenamed("ds", "target_ds"), ["county", "target_ds"], "left")


class Trial(NamedTuple):
    forecaster: Forecaster
    metrics: dict[str, dict]  # of each split

    def error(self, name: str) -> float | None:
        """A validation error; None where it is undefined."""
        return self.metrics.get("validation", {}).get(name)


class Comparison(NamedTuple):
    """Every model type's trial, the best type, and the number of rows that they were judged by.

    ``trials`` is empty if there was nothing to learn from.
    """

    trials: dict[str, Trial]
    best: str
    test_rows: int


def fit(settings: Settings, train: DataFrame, history: DataFrame) -> Forecaster:
    """Fit on supervised ``train`` rows or, for the seasonal kind, on the daily ``history``."""
    if isinstance(settings, SeasonalSettings):
        return Forecaster(
            settings, reliable_checkpoint(seasonal.fit_coefficients(history, settings)))
    pipeline = boosted.boosted_pipeline(LABEL, settings)
    return Forecaster(settings, boosted.fit_packed(pipeline, train))


def least_error(errors: Mapping[str, float | None]) -> str:
    """The name with the least error. The first of equal ones wins, and so it does if none is known."""
    return min(errors, key=lambda name: (errors[name] is None, errors[name] or 0.0))


def compare(series: DataFrame, candidates: Mapping[str, Settings] = CANDIDATES) -> Comparison:
    """Fit every candidate on the daily series up to one cutoff date and test it on what follows.

    Training rows whose target lies after the cutoff take no part, so no model learns from a value
    that the validation rows are about. Counties without training rows aren't tested.
    """
    table = reliable_checkpoint(features.supervised_table(series, keep_target_ds=True))
    cutoff = reliable_checkpoint(split.validation_cutoff(table))
    rows = split.purged_time_split(table, cutoff)
    trained = rows.where(F.col("split") == "train").select("county").distinct()
    rows = reliable_checkpoint(rows.join(trained, "county", "left_semi"))
    sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    if not sizes:
        return Comparison({}, next(iter(candidates)), 0)
    train = rows.where(F.col("split") == "train")
    history = series.where(F.col("ds") <= cutoff.select("cutoff").scalar())

    def attempt(settings: Settings) -> Trial:
        forecaster = fit(settings, train, history)
        pairs = forecaster.predict(rows).select(
            "split", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
        return Trial(forecaster, artifacts.metrics_dict(evaluation.metrics_by(pairs, ["split"])))

    # Each fit is a row of short jobs that leave most cores idle, so they run side by side.
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        trials = dict(zip(candidates, pool.map(attempt, candidates.values())))
    best = least_error({name: trial.error(CHOSEN_BY) for name, trial in trials.items()})
    return Comparison(trials, best, sizes.get("validation", 0))
