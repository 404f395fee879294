"""Request features and checks against cross-check SQL; scoring answers every request once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir, duckdb_rows
from salescast.operators import requests as req
from salescast.plans import serving


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_request_features_match_crosscheck_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(serving.request_features(spark, base),
                     duckdb_rows(req.REQUEST_FEATURES_SQL, base))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_request_validation_matches_crosscheck_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(serving.request_validation(spark, base),
                     duckdb_rows(req.REQUEST_VALIDATION_SQL, base))


def test_scoring_rows_check_the_client_month_after_feature_errors(spark):
    base = data_dir("odd")
    rows = req.scoring_rows(serving._requests(spark, base), serving.sales_series(spark, base))
    features = serving.request_features(spark, base).select("request_id", F.col("error").alias("f"))
    months = serving.request_validation(spark, base).select("request_id", F.col("error").alias("m"))
    joined = rows.join(features, "request_id").join(months, "request_id")
    assert joined.count() == rows.count() == rows.select("request_id").distinct().count()
    bad = joined.where(~F.col("error").eqNullSafe(F.coalesce("f", "m")))
    assert bad.count() == 0
    assert joined.where(F.col("f").isNull() & F.col("m").isNotNull()).count() > 0


def test_serving_rerun_answers_no_request_twice(spark, scratch_dir):
    from salescast.models.boosted import BoostedSettings, fit_boosted
    from salescast.plans.forecasting import split_rows

    base = data_dir("odd")
    # A two-tree model is enough to exercise the answering path; quality is tested elsewhere.
    model = fit_boosted(split_rows(spark, base), settings=BoostedSettings(trees=2))
    results = serving.answers_table(spark, scratch_dir)
    requests = serving._requests(spark, base)
    answers = serving.score_requests(requests, serving.sales_series(spark, base), model)
    results.append(answers.where(F.col("request_id") % 2 == 0))  # a run that stopped half-way
    assert results.append(answers) > 0
    assert results.append(answers) == 0
    stored = results.read()
    distinct = requests.select("request_id").distinct().count()
    assert stored.count() == distinct == stored.select("request_id").distinct().count()
    assert stored.where(F.col("forecast").isNull() == F.col("error").isNull()).count() == 0


def test_later_runs_of_a_scoring_stream_use_the_same_history(spark, scratch_dir, monkeypatch):
    from salescast.models.boosted import BoostedSettings, fit_boosted
    from salescast.plans.forecasting import split_rows
    from salescast.streaming.requests import StreamingRequestScoring

    base = data_dir("odd")
    model = fit_boosted(split_rows(spark, base), settings=BoostedSettings(trees=2))
    built, build = [], req.HistoryIndex.build
    monkeypatch.setattr(
        req.HistoryIndex, "build", lambda series: (built.append(series), build(series))[1])
    landing = os.path.join(scratch_dir, "landing")
    job = StreamingRequestScoring(
        spark, os.path.join(scratch_dir, "state"), serving.sales_series(spark, base), model)
    requests = serving._requests(spark, base)
    for part in (0, 1):
        requests.where(F.col("request_id") % 2 == part).write.mode("append").parquet(landing)
        job.run(landing)
    assert len(built) == 1
    assert job.read().count() == requests.select("request_id").distinct().count()
