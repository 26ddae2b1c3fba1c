"""Model evaluation metrics, each computed in one aggregation over the whole input or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wardlens.domain import SEVERITIES
from wardlens.functions.numbers import ratio_or_zero

WEIGHTED_MEAN = "weighted avg"

_CLASS_METRICS = ("precision", "recall", "f1")


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Count every pair of actual and predicted severity, including pairs with no rows."""

    def build_cell(actual_label: str, predicted_label: str) -> Column:
        matches = (col(actual) == actual_label) & (col(predicted) == predicted_label)
        return struct(
            lit(actual_label).alias("actual_severity"),
            lit(predicted_label).alias("predicted_severity"),
            count_if(matches).alias("complaint_count"),
        )

    cells = [
        build_cell(actual_label, predicted_label)
        for actual_label in SEVERITIES
        for predicted_label in SEVERITIES
    ]
    return df.agg(array(*cells).alias("cells")).select(inline("cells"))


def class_report(
    df: DataFrame, actual: str, predicted: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return precision, recall and F1 per severity, macro and weighted averages, and accuracy.

    Only rows where both labels are valid severities are included. A zero denominator gives 0.
    """
    actual_col = col(actual)
    predicted_col = col(predicted)

    def compute_class_metrics(label: str) -> Column:
        support = count_if(actual_col == label)
        predicted_count = count_if(predicted_col == label)
        true_positives = count_if((actual_col == label) & (predicted_col == label))
        return struct(
            lit(label).alias("label"),
            ratio_or_zero(true_positives, predicted_count).alias("precision"),
            ratio_or_zero(true_positives, support).alias("recall"),
            ratio_or_zero(2 * true_positives, support + predicted_count).alias("f1"),
            support.alias("support"),
        ).alias(label)

    aggregated = (
        df.filter(actual_col.isin(*SEVERITIES) & predicted_col.isin(*SEVERITIES))
        .groupBy(*per)
        .agg(
            *map(compute_class_metrics, SEVERITIES),
            count("*").alias("total"),
            ratio_or_zero(count_if(actual_col == predicted_col), count("*")).alias(
                "accuracy"
            ),
        )
    )
    classes = [col(label) for label in SEVERITIES]

    def average_metrics(weights: list[Column]) -> dict[str, Column]:
        return {
            name: ratio_or_zero(
                sum(c[name] * w for c, w in zip(classes, weights)), sum(weights)
            )
            for name in _CLASS_METRICS
        }

    def build_summary_row(label: str, metrics: dict[str, Column]) -> Column:
        metric_columns = [value.alias(name) for name, value in metrics.items()]
        return struct(
            lit(label).alias("label"), *metric_columns, col("total").alias("support")
        )

    macro_row = build_summary_row("macro avg", average_metrics([lit(1)] * len(classes)))
    # Weighted recall equals accuracy; reuse that value to avoid floating-point differences.
    weighted_metrics = {
        **average_metrics([c.support for c in classes]),
        "recall": col("accuracy"),
    }
    report_rows = array(
        *classes, macro_row, build_summary_row(WEIGHTED_MEAN, weighted_metrics)
    )
    return aggregated.select(*per, inline(report_rows), "accuracy")


def classification_scores(
    df: DataFrame, actual: str, predicted: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return accuracy and support-weighted precision, recall and F1."""
    averages = class_report(df, actual, predicted, per).filter(
        col("label") == WEIGHTED_MEAN
    )
    weighted_columns = [col(name).alias(f"weighted_{name}") for name in _CLASS_METRICS]
    return averages.select(*per, "accuracy", *weighted_columns)


def regression_errors(
    df: DataFrame, actual: str, predicted: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return count, bias, MAE, RMSE and R-squared over the rows where both values are non-null.

    Bias is positive when predictions overestimate. R-squared is null unless the actual values vary.
    """
    error = col(predicted) - col(actual)
    unexplained_variance_ratio = try_divide(avg(error * error), var_pop(actual))
    return (
        df.filter(error.isNotNull())
        .groupBy(*per)
        .agg(
            count("*").alias("pair_count"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            when(F.min(actual) < F.max(actual), 1 - unexplained_variance_ratio).alias(
                "r2"
            ),
        )
    )


def regression_scores(
    df: DataFrame, actual: str, predicted: str, per: Sequence[str] = ()
) -> DataFrame:
    return regression_errors(df, actual, predicted, per).select(
        *per, "mae", "rmse", "r2"
    )
