"""Additive aggregates (counts and sums) used to compute KPIs and priority scores.

Because they can be rolled up, a job that writes several reports pre-aggregates the facts once, by
the union of their grouping columns, and passes that small table to each report instead of the facts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, zeroifnull

from wardlens import domain
from wardlens.functions.numbers import rounded_ratio, sum_hundredths

_PREFIX = "_tally_"
# Columns whose means are reported. All have two decimal places.
_AVERAGED_COLUMNS = (
    "severity_score",
    "resolution_time_days",
    "predicted_resolution_days",
)


def tally(facts: DataFrame, *per: Column | str) -> DataFrame:
    """Aggregate flat facts, or roll up finer-grained aggregates, for use by the functions below."""
    if agg_columns := [name for name in facts.columns if name.startswith(_PREFIX)]:
        return facts.groupBy(*per).agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in agg_columns]
        )

    score = col("severity_score")
    predicted = col("predicted_severity")
    conditions = {status: col("status") == status for status in domain.STATUSES}
    conditions["urgent"] = score >= domain.SEVERITY_SCORES["HIGH"]
    conditions["critical"] = score >= domain.SEVERITY_SCORES["CRITICAL"]
    if "is_repeat_complaint" in facts.columns:
        conditions["repeat"] = col("is_repeat_complaint")
    if "predicted_severity" in facts.columns:
        conditions["predicted_urgent"] = predicted.isin(*domain.URGENT_SEVERITIES)
        conditions["predicted_critical"] = predicted == "CRITICAL"
    aggs = {"all": F.count("*")} | {
        kind: count_if(cond) for kind, cond in conditions.items()
    }
    for name in _AVERAGED_COLUMNS:
        if name in facts.columns:
            aggs |= {name: F.count(name), f"hundredths_{name}": sum_hundredths(name)}
    return facts.groupBy(*per).agg(
        *[expr.alias(_PREFIX + name) for name, expr in aggs.items()]
    )


def report(facts: DataFrame, *per: Column | str, **metrics: Column) -> DataFrame:
    """Aggregate the facts and return one row per group with the given metrics."""
    aggregated_df = tally(facts, *per)
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return aggregated_df.select(*aggregated_df.columns[: len(per)], *metric_columns)


def count(kind: str = "all", *others: str) -> Column:
    """Return the total count of the given kinds (e.g. statuses), as defined in :func:`tally`."""
    return sum(map(count, others), col(_PREFIX + kind))


def percent(*kinds: str) -> Column:
    """Return the percentage of facts of the given kinds, to two decimals; null for an empty group."""
    return rounded_ratio(count(*kinds) * 100, count(), 2)


def mean(name: str, places: int | None = None) -> Column:
    """Return a fact column's mean, rounded if ``places`` is given; null if it has no values."""
    hundredths = col(f"{_PREFIX}hundredths_{name}")
    denominator = count(name) * 100
    if places is None:
        return try_divide(hundredths, denominator)
    return rounded_ratio(hundredths, denominator, places)
