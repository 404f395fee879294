"""Choosing features: correlations, repeats, importance, and what a training job gets."""

from __future__ import annotations

import numpy as np
import pytest

from frames import data_dir
from salescast.models import boosted, selection
from salescast.models.boosted import BoostedSettings
from salescast.models.encoding import DESIGN_FEATURES
from salescast.plans import forecasting
from salescast.plans import selection as selection_plan

SMALL = BoostedSettings(trees=3, depth=3)


def test_repeats_go_and_ties_are_settled_by_name(spark):
    # Made up: b repeats a, c is constant, d is a's mirror image, e is nearly independent.
    rows = spark.createDataFrame(
        [(float(i), 2.0 * i, 7.0, -float(i), float(i % 3), float(i + i % 2)) for i in range(40)],
        "b double, a double, c double, d double, e double, target double")
    found = {c.feature: c for c in selection.select_features(rows, list("bacde"), "target", SMALL)}
    assert [f for f in "abcde" if found[f].kept] == ["a", "e"]
    assert {f: found[f].repeats for f in "abcde"} == dict(a=None, b="a", c=None, d="a", e=None)
    assert found["c"].target_correlation is None and found["d"].target_correlation < -0.99
    assert found["a"].importance + found["e"].importance == pytest.approx(1)
    assert found["b"].importance is None
    for few in (rows.limit(0), rows.limit(1)):
        assert not any(c.kept for c in selection.select_features(few, list("bacde"), "target"))


def test_selection_of_the_forecasters_features_is_stored_for_training(spark):
    base = data_dir("sf0.001")
    rows = forecasting.split_rows(spark, base)
    assert selection_plan.selected_features(spark, base) == list(DESIGN_FEATURES)
    choices = selection_plan.select_forecast_features(spark, base, SMALL).collect()
    train = rows.where("split = 'train'").select(*DESIGN_FEATURES, "target_y").toPandas()
    expected = train.astype(float).corr()
    for c in choices:
        wanted = expected.loc[c.feature, "target_y"]
        assert (c.target_correlation is None) == bool(np.isnan(wanted))
        assert c.target_correlation is None or c.target_correlation == pytest.approx(wanted)
    kept = [c.feature for c in choices if c.kept]
    alike = expected.loc[kept, kept].abs().to_numpy() - np.eye(len(kept))
    assert alike.max() <= selection.MOST_CORRELATION
    for c in choices:
        if c.repeats:
            assert abs(expected.loc[c.feature, c.repeats]) > selection.MOST_CORRELATION
    assert sorted(c.feature for c in choices) == sorted(DESIGN_FEATURES)
    assert sum(c.importance for c in choices if c.kept) == pytest.approx(1)
    chosen = selection_plan.selected_features(spark, base)
    assert sorted(chosen) == sorted(kept)
    model = boosted.fit_boosted(rows, settings=SMALL, feature_cols=chosen)
    assert boosted.predict(model, rows).where("prediction IS NULL").isEmpty()
