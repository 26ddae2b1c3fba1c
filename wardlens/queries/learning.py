"""Queries for feature engineering, model training, scoring and prediction evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens.models import metrics, tasks
from wardlens.models.scoring import Scorer, check_requests
from wardlens.models.splits import split_by_severity
from wardlens.operators import predictions
from wardlens.operators.cleaning import parse_raw_complaints
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.predictions import PREDICTED_COLUMNS
from wardlens.operators.star import category_rows
from wardlens.plans import learning
from wardlens.plans.warehouse import read_warehouse
from wardlens.queries.inputs import (
    export_csv,
    init_store,
    read_raw_lines,
    features,
    fit_and_save_models,
    staged_lines,
)
from wardlens.sources.operational import Operational
from wardlens.sources.parquet import read_table, table_path
from wardlens.sources.scratch import new_scratch_path


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature and geographic tables from raw complaints and return the features."""
    output_dir = new_scratch_path(spark, "features")
    learning.build_features(
        spark, export_csv(spark, data_dir, "raw_complaints"), output_dir
    )
    return learning.read_features(spark, f"{output_dir}/features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 split of the labelled rows, stratified by severity."""
    parsed_df = parse_raw_complaints(read_raw_lines(spark, data_dir)).dropna(
        subset="created_at"
    )
    return split_by_severity(parsed_df.select("line_no", "severity"), "line_no")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity model's scaled features and encoded label for every row."""
    return tasks.encode_severity_inputs(features(spark, data_dir, [tasks.SEVERITY]))


def train_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three severity classifiers, save the best and return all predictions."""
    return _train_and_predict(spark, data_dir, tasks.SEVERITY)


def train_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three resolution-time regressors, save the best and return all predictions."""
    return _train_and_predict(spark, data_dir, tasks.RESOLUTION_TIME)


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each candidate model against a naive baseline and write the metrics report."""
    dataset_path = table_path(data_dir, "raw_complaints")
    return learning.evaluate_models(
        features(spark, data_dir), new_scratch_path(spark, "metrics"), dataset_path
    )


def severity_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier on the valid complaints and predict the severity of each."""
    return learning.learn_severity_from_text(staged_lines(spark, data_dir))


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save both models, then score the full feature table and write the predictions."""
    work_dir = new_scratch_path(spark, "scoring")
    inputs = learning.model_inputs(features(spark, data_dir))
    learning.refit_models(inputs, f"{work_dir}/models")
    return learning.predict_batch(inputs, f"{work_dir}/models", work_dir)


def score_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training and scoring on raw complaints and return predictions from the fact table."""
    work_dir = new_scratch_path(spark, "scoring")
    csv_path = export_csv(spark, data_dir, "raw_complaints", gzip=True)
    store_dir = init_store(spark, data_dir)
    learning.score_into_warehouse(
        spark, csv_path, store_dir, f"{work_dir}/warehouse", f"{work_dir}/run"
    )
    return read_warehouse(spark, f"{work_dir}/warehouse").fact_complaints.select(
        "complaint_id",
        "severity_score",
        "resolution_time_days",
        col("predicted_severity").isNotNull().alias("scored"),
        *PREDICTED_COLUMNS,
    )


def scoring_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request against its route's rules and list any invalid fields."""
    return check_requests(read_table(spark, data_dir, "prediction_requests"))


def predict_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the severity requests with a saved classifier."""
    scored_df = _score_requests(spark, data_dir, "severity", [tasks.LINEAR_SEVERITY])
    return scored_df.select("request_id", "category", "predicted_severity")


def predict_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the resolution-time requests with a saved regressor."""
    scored_df = _score_requests(
        spark, data_dir, "resolution", [tasks.LINEAR_RESOLUTION_TIME]
    )
    return scored_df.select("request_id", "severity", "predicted_resolution_days")


def predict_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the chained requests: predict severity, then use it to predict resolution time."""
    scored_df = _score_requests(spark, data_dir, "chained", tasks.LINEAR_TASKS)
    return scored_df.select("request_id", *PREDICTED_COLUMNS)


def predict_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests using an empty model directory to force the rule-based fallback."""
    scorer = Scorer.load(spark, new_scratch_path(spark, "models"))
    scored_df = scorer.answer_requests(
        read_table(spark, data_dir, "prediction_requests")
    )
    return scored_df.select("request_id", "route", *PREDICTED_COLUMNS)


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior predictions by run date and predicted severity."""
    predictions_df = read_table(spark, data_dir, "prior_predictions")
    return predictions.severity_distribution(predictions_df, ["run_date"])


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of prior resolution-time predictions by run date."""
    predictions_df = read_table(spark, data_dir, "prior_predictions")
    return predictions.days_statistics(predictions_df, ["run_date"])


def severity_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for prior severity predictions."""
    return metrics.class_report(
        _load_predictions_with_actuals(spark, data_dir),
        "severity",
        "predicted_severity",
    )


def severity_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for prior severity predictions."""
    return metrics.confusion_matrix(
        _load_predictions_with_actuals(spark, data_dir),
        "severity",
        "predicted_severity",
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared for prior resolution-time predictions."""
    eval_df = _load_predictions_with_actuals(spark, data_dir)
    return metrics.regression_errors(
        eval_df, "actual_days", "predicted_resolution_days"
    ).drop("bias")


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the residuals of prior resolution-time predictions by category and severity."""
    categories_df = category_rows(Operational.from_folder(spark, data_dir))
    eval_df = skew_aware_join(
        _load_predictions_with_actuals(spark, data_dir),
        categories_df,
        "category_id",
        spread_by="complaint_id",
    )
    group_cols = ["category_name", "severity"]
    metrics_df = metrics.regression_errors(
        eval_df, "actual_days", "predicted_resolution_days", group_cols
    )
    return metrics_df.drop("r2")


def _train_and_predict(
    spark: SparkSession, data_dir: str, task: tasks.Task
) -> DataFrame:
    features_df = features(spark, data_dir, [task])
    training_result = learning.train_model(
        task, features_df, new_scratch_path(spark, "models")
    )
    return training_result.all_predictions().withColumn(
        "chosen_model", lit(training_result.chosen)
    )


def _score_requests(
    spark: SparkSession, data_dir: str, route: str, model_tasks: Sequence[tasks.Task]
) -> DataFrame:
    requests_df = read_table(spark, data_dir, "prediction_requests").filter(
        col("route") == route
    )
    return Scorer.load(
        spark, fit_and_save_models(spark, data_dir, model_tasks)
    ).answer_requests(requests_df)


def _load_predictions_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.join_predictions_to_actuals(
        read_table(spark, data_dir, "complaints"),
        read_table(spark, data_dir, "prior_predictions"),
    )
