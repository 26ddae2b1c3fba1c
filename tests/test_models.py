"""Tests for data splitting, training and scoring, evaluated by accuracy on held-out rows."""

import json
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql.functions import col, lit
from tests.rows import at, table, values
from wardlens import queries, schemas
from wardlens.domain import SEVERITIES, SEVERITY_SCORES, URGENT_SEVERITIES
from wardlens.models import metrics
from wardlens.queries.learning_sql import SCORING_INPUT_CHECK

REQUEST = {
    "received_at": at(),
    "category": "POTHOLE",
    "department": "ROADS",
    "ward_code": "W001",
}
MODEL_QUERIES = [
    "train_severity",
    "train_resolution",
    "batch_predict",
    "score_into_warehouse",
    "predict_severity",
    "predict_resolution",
    "predict_chained",
    "stream_scoring",
    "severity_from_text",
    "stratified_split",
]


def requests(spark, overrides):
    rows = [
        {**REQUEST, "request_id": n, **override} for n, override in enumerate(overrides)
    ]
    return table(spark, schemas.PREDICTION_REQUESTS, rows)


def weighted_f1(actual: pd.Series, predicted: pd.Series) -> float:
    def f1(label: str) -> float:
        is_actual = actual == label
        is_predicted = predicted == label
        return (
            2
            * (is_actual & is_predicted).sum()
            / (is_actual.sum() + is_predicted.sum())
        )

    return sum(
        weight * f1(label)
        for label, weight in actual.value_counts(normalize=True).items()
    )


def f1_over_baseline(actual: pd.Series, predicted: pd.Series) -> float:
    actual = actual[actual.isin(SEVERITIES)]
    majority_baseline = pd.Series(actual.mode()[0], actual.index)
    return weighted_f1(actual, predicted[actual.index]) - weighted_f1(
        actual, majority_baseline
    )


def error_relative_to_baseline(actual: pd.Series, predicted: pd.Series) -> float:
    return (predicted - actual).abs().mean() / (actual.mean() - actual).abs().mean()


def test_metrics_match_mllib_evaluators(spark):
    predictions_df = spark.range(500).select(
        (col("id") % 4).cast("double").alias("label"),
        (col("id") % 7 % 3).cast("double").alias("prediction"),
    )
    for name, value in (
        metrics.regression_scores(predictions_df, *predictions_df.columns)
        .first()
        .asDict()
        .items()
    ):
        assert RegressionEvaluator(metricName=name).evaluate(
            predictions_df
        ) == pytest.approx(value)
    severity_df = predictions_df.select(
        *[
            lit(list(SEVERITIES))[predictions_df[c].cast("int")].alias(c)
            for c in predictions_df.columns
        ]
    )
    scores = metrics.classification_scores(severity_df, *predictions_df.columns).first()
    for name, value in zip(
        ["accuracy", "weightedPrecision", "weightedRecall", "f1"], scores
    ):
        evaluator = MulticlassClassificationEvaluator(metricName=name)
        assert evaluator.evaluate(predictions_df) == pytest.approx(value)


def test_predicts_valid_severity_for_any_text(spark, awkward_dir):
    predictions_pdf = queries.get_query("severity_from_text")(
        spark, awkward_dir
    ).toPandas()
    assert (
        len(predictions_pdf)
        and predictions_pdf["predicted_severity"].isin(SEVERITIES).all()
    )
