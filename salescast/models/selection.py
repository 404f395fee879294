"""Choosing the forecaster's features: those that repeat another one are left out.

All correlations come from one distributed pass over the training rows. What follows works on a
matrix with one row per feature, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.models.boosted import BoostedSettings, fit_packed

# Two features whose correlation is above this tell a model the same.
MOST_CORRELATION = 0.95


class FeatureChoice(NamedTuple):
    """``target_correlation`` is None if it is undefined. ``repeats`` names the kept feature that
    makes this one superfluous. ``importance`` is a kept feature's share of the error reduction."""

    feature: str
    target_correlation: float | None
    kept: bool
    repeats: str | None = None
    importance: float | None = None


def correlations(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Pearson correlation of each pair of columns; NaN where undefined, as for a constant."""
    if len(rows.take(2)) < 2:
        return np.full((len(columns), len(columns)), np.nan)
    numbers = rows.select(*[F.col(c).cast("double").alias(c) for c in columns])
    vectors = VectorAssembler(inputCols=list(columns), outputCol="all").transform(numbers)
    return Correlation.corr(vectors, "all").first()[0].toArray()


def without_repeats(features: Sequence[str], matrix: np.ndarray,
                    most: float = MOST_CORRELATION) -> list[FeatureChoice]:
    """Keep features from the one that follows the target most, unless they repeat a kept one.

    ``matrix`` holds the correlations of the features and, last, of the target. Ties go by name. A
    feature whose correlation with the target is undefined isn't kept.
    """
    place = {name: i for i, name in enumerate(features)}
    target = {name: float(matrix[i, -1]) for name, i in place.items()}
    kept: list[str] = []
    choices = []
    for name in sorted(features, key=lambda f: (np.isnan(target[f]), -abs(target[f]), f)):
        if np.isnan(target[name]):
            choices.append(FeatureChoice(name, None, False))
            continue
        alike = sorted((-abs(matrix[place[name], place[k]]), k) for k in kept)
        if alike and -alike[0][0] > most:
            choices.append(FeatureChoice(name, target[name], False, alike[0][1]))
        else:
            kept.append(name)
            choices.append(FeatureChoice(name, target[name], True))
    return choices


def with_importance(choices: list[FeatureChoice], train: DataFrame, label: str,
                    settings: BoostedSettings = BoostedSettings()) -> list[FeatureChoice]:
    """Add what each kept feature contributes to a boosted model fitted on the kept ones alone."""
    kept = [c.feature for c in choices if c.kept]
    if not kept:
        return choices
    model = fit_packed(Pipeline(stages=[
        VectorAssembler(inputCols=kept, outputCol="features"), settings.regressor(label)]), train)
    shares = dict(zip(kept, model.stages[-1].featureImportances.toArray().tolist()))
    return [c._replace(importance=shares.get(c.feature)) for c in choices]


def select_features(train: DataFrame, features: Sequence[str], label: str,
                    settings: BoostedSettings = BoostedSettings()) -> list[FeatureChoice]:
    """The choice for each feature, from the one that follows ``label`` most."""
    choices = without_repeats(features, correlations(train, [*features, label]))
    return with_importance(choices, train, label, settings)
