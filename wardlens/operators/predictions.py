"""Deduplicate prediction records, join them to facts and compute summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    lit,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from wardlens.functions.numbers import is_finite
from wardlens.functions.times import days_between
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.keys import keep_first
from wardlens.operators.running import total, with_running_aggregates
from wardlens.sources.scratch import materialize

PREDICTED_COLUMNS = ["predicted_severity", "predicted_resolution_days"]
MERGED_COLUMNS = [*PREDICTED_COLUMNS, "run_date"]

_QUARTILES = {"q1_days": 0.25, "median_days": 0.5, "q3_days": 0.75}


def current_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate predictions by complaint, keeping the first line of its latest run.

    This is equivalent to merging the runs in order. Non-finite predicted days become null.
    """
    valid = predictions.dropna(subset="complaint_id")
    latest = keep_first(valid, ["complaint_id"], [-unix_date("run_date"), "line_no"])
    latest = latest.withColumn("predicted_resolution_days", _finite_days())
    return latest.select("complaint_id", *MERGED_COLUMNS)


def with_predictions(facts: DataFrame, predictions: DataFrame | None) -> DataFrame:
    """Add each fact's current prediction and run date, rounding days to two decimal places."""
    if predictions is None:
        fields = zip(MERGED_COLUMNS, ["string", "double", "date"])
        return facts.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in fields}
        )
    return facts.join(_rounded_predictions(predictions), "complaint_id", "left")


def get_prediction_updates(facts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Apply predictions and return only the changed facts. Nulls also overwrite existing values."""
    incoming = _rounded_predictions(predictions).select(
        "complaint_id", struct(*MERGED_COLUMNS).alias("_sent")
    )
    changed = facts.join(incoming, "complaint_id").filter(
        col("_sent") != struct(*MERGED_COLUMNS)
    )
    changed = changed.withColumns({name: col("_sent")[name] for name in MERGED_COLUMNS})
    return changed.select(*facts.columns)


def join_predictions_to_actuals(
    complaints: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Inner join complaints to their current predictions and add unrounded ``actual_days``."""
    joined = complaints.join(current_predictions(predictions), "complaint_id")
    return joined.withColumn("actual_days", days_between("created_at", "resolved_at"))


def severity_distribution(predictions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count records by predicted severity, excluding nulls."""
    labelled = predictions.dropna(subset="predicted_severity")
    return labelled.groupBy(*per, "predicted_severity").agg(
        count("*").alias("prediction_count")
    )


def days_statistics(predictions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of finite predicted days.

    Spark's exact ``percentile`` holds all of a group's values in one task. To avoid that, distinct
    values are counted and ranked across tasks, and each quartile is linearly interpolated from
    the values at the adjacent ranks.
    """
    days = col("days")
    # A struct makes the join key null-safe, and the constant provides a key when ``per`` is empty.
    values = predictions.select(
        struct(lit(0), *per).alias("group"), _finite_days().alias("days")
    )
    moments = values.groupBy("group").agg(
        count(days).alias("value_count"),
        avg(days).alias("mean_days"),
        stddev_samp(days).alias("stddev_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )
    moments = materialize(moments, "moments")
    counts = materialize(
        values.dropna(subset="days").groupBy("group", "days").count(), "tally"
    )
    ranked = with_running_aggregates(counts, ["group"], ["days"], before=total("count"))
    ranked = skew_aware_join(
        ranked, moments, "group", spread_by="days", sample_from=counts
    )

    def value_at_rank(rank: Column) -> Column:
        contains_rank = (col("before") <= rank) & (rank < col("before") + col("count"))
        return F.max(when(contains_rank, days))

    def quantile(probability: float) -> Column:
        rank = (col("value_count") - 1) * probability
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    quartiles = ranked.groupBy("group").agg(
        *[quantile(p).alias(n) for n, p in _QUARTILES.items()]
    )
    return moments.join(quartiles, "group", "left").select(
        *[col("group")[name].alias(name) for name in per],
        "value_count",
        "mean_days",
        "stddev_days",
        "min_days",
        *_QUARTILES,
        "max_days",
    )


def _finite_days() -> Column:
    days = col("predicted_resolution_days")
    return when(is_finite(days), days)


def _rounded_predictions(predictions: DataFrame) -> DataFrame:
    days_column = "predicted_resolution_days"
    return current_predictions(predictions).withColumn(
        days_column, F.round(days_column, 2)
    )
