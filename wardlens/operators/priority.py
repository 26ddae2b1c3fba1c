"""Explainable priority scores: weighted sums reported alongside their factors.

Facts are aggregated once. Normalization then runs over one row per ward, or per ward and category,
so an unpartitioned window is safe here.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    zeroifnull,
)

from wardlens.functions.labels import first_matching_label
from wardlens.functions.numbers import min_max_scaled, rounded_ratio, rounded_score
from wardlens.operators import tallies
from wardlens.operators.kpis import WARD_COLUMNS, latest_growth, with_previous_month

# Factor weights for ward scores.
WARD_WEIGHTS = {
    "severity": 0.30,
    "frequency": 0.20,
    "growth": 0.15,
    "repeat": 0.15,
    "population": 0.10,
    "delay": 0.10,
}
# Factor weights for category scores, both citywide and per ward.
CATEGORY_WEIGHTS = {"severity": 0.40, "frequency": 0.30, "repeat": 0.20, "delay": 0.10}
# Minimum rounded score for each work queue level; anything lower is LOW.
PRIORITY_LEVELS = {"CRITICAL": 0.65, "HIGH": 0.60, "MEDIUM": 0.55}


def ward_scores(
    facts: DataFrame,
    *,
    fractional: bool = False,
    weights: Mapping[str, float] = WARD_WEIGHTS,
) -> DataFrame:
    """Score each ward on six factors, treating missing factors as 0.

    Volume, growth, population and delay are min-max scaled across wards. By default, the
    established formula awards volume and population points to the top ward only. Set
    ``fractional`` to award them proportionally instead.
    """
    factors = col("factors")
    score = rounded_score(
        weighted_sum({name: factors[name] for name in weights}, weights), 3
    )
    return _ward_factors(facts, fractional).select(
        *WARD_COLUMNS,
        score.alias("priority_score", metadata={"weights": dict(weights)}),
        rounded_score(factors["severity"], 3).alias("severity_score"),
        rounded_score(factors["frequency"], 3).alias("frequency_score"),
        "growth_pct",
        "repeat_rate_percent",
        rounded_score(factors["population"], 3).alias("population_score"),
        rounded_score(factors["delay"], 3).alias("delay_score"),
    )


def ward_score_parts(
    facts: DataFrame,
    *,
    fractional: bool = False,
    weights: Mapping[str, float] = WARD_WEIGHTS,
) -> DataFrame:
    """Return one row per ward and factor, with unrounded ``points`` that sum to the ward score."""
    components = [
        struct(
            lit(name).alias("factor"),
            col("factors")[name].alias("value"),
            lit(weight).alias("weight"),
        )
        for name, weight in weights.items()
    ]
    exploded = _ward_factors(facts, fractional).select(
        *WARD_COLUMNS, inline(array(*components))
    )
    return exploded.withColumn("points", col("value") * col("weight"))


def leading_wards(
    facts: DataFrame, limit: int = 10, *, fractional: bool = False
) -> DataFrame:
    """Return the top wards by priority score, breaking ties by the lowest ward code."""
    scores = ward_scores(facts, fractional=fractional)
    return scores.orderBy(desc("priority_score"), *WARD_COLUMNS).limit(limit)


def category_scores(
    facts: DataFrame, weights: Mapping[str, float] = CATEGORY_WEIGHTS
) -> DataFrame:
    """Score each category across the city."""
    return _group_scores(facts, ["category_name"], weights)


def ward_category_scores(
    facts: DataFrame, weights: Mapping[str, float] = CATEGORY_WEIGHTS
) -> DataFrame:
    """Score each ward-category pair against all pairs and add complaints per 10,000 residents."""
    keys = [*WARD_COLUMNS, "category_name", "population"]
    scores = _group_scores(facts, keys, weights)
    rate = rounded_ratio(col("complaint_count") * 10_000, col("population"), 2)
    leading_columns = [*keys, "complaint_count"]
    return scores.select(
        *leading_columns,
        rate.alias("complaints_per_10000"),
        *scores.drop(*leading_columns).columns,
    )


def work_queue(
    scores: DataFrame, levels: Mapping[str, float] = PRIORITY_LEVELS
) -> DataFrame:
    """Bucket ward-category scores into a ``priority_level``. Null scores map to LOW."""
    conditions = {
        level: col("priority_score") >= threshold for level, threshold in levels.items()
    }
    level = coalesce(first_matching_label(conditions), lit("LOW"))
    return scores.drop("population").withColumn("priority_level", level)


def weighted_sum(factors: Mapping[str, Column], weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the factors, or null if any factor is null."""
    return sum(factor * weights[name] for name, factor in factors.items())


def _ward_factors(facts: DataFrame, fractional: bool) -> DataFrame:
    """Compute each ward's ``factors`` struct, with six values between 0 and 1."""
    ward_keys = [*WARD_COLUMNS, "population"]
    monthly = tallies.tally(
        facts, *ward_keys, trunc("full_date", "month").alias("month")
    )
    monthly = with_previous_month(
        monthly.withColumn("complaint_count", tallies.count()), ward_keys
    )
    growth = {"exact_growth": latest_growth(), "growth_pct": latest_growth(places=1)}
    ward_window = Window.partitionBy(*ward_keys)
    with_growth = monthly.withColumns(
        {name: value.over(ward_window) for name, value in growth.items()}
    )
    totals = tallies.tally(with_growth, *ward_keys, *growth)

    def normalize(value: Column, top_only: bool = False) -> Column:
        scaled = min_max_scaled(
            value, _over_global_window(F.min(value)), _over_global_window(F.max(value))
        )
        return floor(scaled).cast("double") if top_only else scaled

    factors = {
        "severity": zeroifnull(tallies.mean("severity_score")),
        "frequency": normalize(tallies.count(), top_only=not fractional),
        "growth": normalize(col("exact_growth")),
        "repeat": tallies.count("repeat") / tallies.count(),
        "population": normalize(
            col("population").cast("long"), top_only=not fractional
        ),
        "delay": normalize(tallies.mean("resolution_time_days")),
    }
    return totals.select(
        *WARD_COLUMNS,
        "growth_pct",
        tallies.percent("repeat").alias("repeat_rate_percent"),
        struct(*[value.alias(name) for name, value in factors.items()]).alias(
            "factors"
        ),
    )


def _group_scores(
    facts: DataFrame, keys: Sequence[str], weights: Mapping[str, float]
) -> DataFrame:
    """Score groups, scaling volume and delay by their maxima. A null mean yields a null score."""
    count = tallies.count()
    avg_days = tallies.mean("resolution_time_days")
    factors = {
        "severity": tallies.mean("severity_score"),
        "frequency": count / _over_global_window(F.max(count)),
        "repeat": tallies.count("repeat") / count,
        "delay": try_divide(avg_days, _over_global_window(F.max(avg_days))),
    }
    return tallies.report(
        facts,
        *keys,
        complaint_count=count,
        severity_score=tallies.mean("severity_score", 3),
        repeat_rate_percent=tallies.percent("repeat"),
        avg_resolution_days=tallies.mean("resolution_time_days", 2),
        priority_score=rounded_score(weighted_sum(factors, weights), 3),
    )


def _over_global_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy())
