"""Answering free-text forecast questions with a county's sales outlook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.metrics import missing_to_null
from salescast.models import seasonal
from salescast.operators import series
from salescast.operators.messages import counties_in, county_key, first_date
from salescast.operators.requests import (
    MISSING_DATE, NO_HISTORY, UNKNOWN_COUNTY, distinct_requests,
)
from salescast.operators.sizing import broadcast_if_small
from salescast.sources.tables import read_table
from salescast.storage import reliable_checkpoint

OUTLOOK_DAYS = 30


def pooled_history(sales: DataFrame) -> DataFrame:
    """The daily series of every county, all spellings of its name taken together."""
    named = sales.withColumn("county_name", county_key(F.col("county_name")))
    return series.daily_series(named.where(F.col("county_name") != ""))


def outlook_answers(requests: DataFrame, history: DataFrame) -> DataFrame:
    """``(request_id, county, ds, forecast, error)``: 30 days from the date that a message names.

    A question that can't be answered gives one row with the reason. Each county's seasonal model
    is fitted once, on its whole history, and only if somebody asks for the county. Days without a
    known amount aren't learned from; a county that has too few others is expected to stay at its mean.
    """
    known = missing_to_null(F.col("y"))
    counties = reliable_checkpoint(history.groupBy("county").agg(
        F.count(F.lit(1)).alias("days"), F.coalesce(F.avg(known), F.lit(0.0)).alias("mean")))
    messages = distinct_requests(requests).select("request_id", "message")
    questions = reliable_checkpoint(
        messages.join(counties_in(messages, counties), "request_id", "left")
        .join(broadcast_if_small(counties), "county", "left")
        .select("request_id", "county", "mean", first_date(F.col("message")).alias("start"), "days")
        .withColumn("error", F.when(F.col("county").isNull(), UNKNOWN_COUNTY)
                    .when(F.col("start").isNull(), MISSING_DATE)
                    .when(F.col("days") < seasonal.MIN_TRAIN_ROWS, NO_HISTORY)))
    asked = questions.where(F.col("error").isNull())
    days = asked.withColumn("ds", F.explode(
        F.sequence("start", F.date_add("start", OUTLOOK_DAYS - 1))))
    coefficients = reliable_checkpoint(seasonal.fit_coefficients(
        history.where(known.isNotNull()).join(asked.select("county").distinct(), "county",
                                              "left_semi")))
    fitted = seasonal.predict_from_coefficients(
        coefficients, days.select("county", "ds").distinct())
    answers = days.join(fitted, ["county", "ds"], "left").select(
        "request_id", "county", "ds",
        F.coalesce(missing_to_null(F.col("prediction")), "mean").alias("forecast"), "error")
    return answers.unionByName(
        questions.where(F.col("error").isNotNull()).select("request_id", "county", "error"),
        allowMissingColumns=True)


def answer_outlook_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the messages of all logged forecast requests."""
    history = reliable_checkpoint(pooled_history(read_table(spark, base_dir, "liquor_sales")))
    return outlook_answers(read_table(spark, base_dir, "forecast_requests"), history)
