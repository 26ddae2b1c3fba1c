"""KPI aggregations over denormalized facts for the dashboard, the service and analysts.

Definitions of "resolved", "backlog" and "critical" vary slightly by consumer, so each function
documents which statuses and severities it counts. Functions built on :mod:`.tallies` also accept
a pre-aggregated tally in place of the facts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    datediff,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    percentile_approx,
    rank,
    rint,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from wardlens import domain
from wardlens.functions.numbers import (
    exact_mean,
    percent_change,
    ratio_or_zero,
    rounded_mean,
    sum_hundredths,
)
from wardlens.functions.times import MICROS_PER_DAY, days_between, micros_between
from wardlens.operators import tallies
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.star import category_rows, department_rows
from wardlens.sources.operational import Operational
from wardlens.sources.scratch import materialize

WARD_COLUMNS = ["ward_code", "ward_name"]

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def overview(facts: DataFrame, *per: Column | str) -> DataFrame:
    """Compute executive KPIs. Resolved means RESOLVED or CLOSED; critical means CRITICAL."""
    return tallies.report(
        facts,
        *per,
        total_complaints=tallies.count(),
        open_complaints=tallies.count("OPEN"),
        in_progress_complaints=tallies.count("IN_PROGRESS"),
        resolved_complaints=tallies.count(*domain.FINISHED_STATUSES),
        resolution_rate_percent=tallies.percent(*domain.FINISHED_STATUSES),
        avg_actual_resolution_days=tallies.mean("resolution_time_days", 2),
        avg_predicted_resolution_days=tallies.mean("predicted_resolution_days", 2),
        critical_actual_complaints=tallies.count("critical"),
        critical_predicted_complaints=tallies.count("predicted_critical"),
        high_risk_predicted_complaints=tallies.count("predicted_urgent"),
        repeat_complaint_rate_percent=tallies.percent("repeat"),
    )


def overview_trend(facts: DataFrame, grain: str = "month") -> DataFrame:
    """Compute executive KPIs by day, week, month, quarter or year of creation."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    period_start = col("full_date") if grain == "day" else trunc("full_date", grain)
    return overview(facts, period_start.alias(grain))


def city_summary(facts: DataFrame) -> DataFrame:
    """Compute the citywide summary for the service.

    Resolved means RESOLVED only; backlog means OPEN or IN_PROGRESS.
    """
    per_mille_half_even = rint(
        try_divide(tallies.count("RESOLVED") * 1000, tallies.count())
    )
    return tallies.report(
        facts,
        total_complaints=tallies.count(),
        resolved=tallies.count("RESOLVED"),
        backlog=tallies.count(*domain.UNRESOLVED_STATUSES),
        avg_resolution_days=tallies.mean("resolution_time_days", 2),
        resolution_rate_pct=per_mille_half_even / 10,
    )


def ward_summary(facts: DataFrame, ward_code: str | None = None) -> DataFrame:
    """Summarize one ward or all wards. Critical means HIGH or above; backlog means OPEN."""
    if ward_code is not None:
        facts = facts.filter(col("ward_code") == ward_code)
    return tallies.report(
        facts,
        *WARD_COLUMNS,
        complaints=tallies.count(),
        critical=tallies.count("urgent"),
        backlog=tallies.count("OPEN"),
        avg_resolution_days=tallies.mean("resolution_time_days", 1),
    )


def busiest(
    facts: DataFrame, per: Sequence[str] = WARD_COLUMNS, limit: int = 10
) -> DataFrame:
    """Return the top groups by complaint count, breaking ties by ascending grouping key."""
    counts_df = tallies.report(facts, *per, complaint_count=tallies.count())
    return counts_df.orderBy(desc("complaint_count"), *per).limit(limit)


def department_backlog(facts: DataFrame) -> DataFrame:
    """Count OPEN complaints per department, sorted descending. Omit departments with none."""
    open_df = facts.filter(
        (col("status") == "OPEN") & col("department_name").isNotNull()
    )
    counts_df = open_df.groupBy("department_name").agg(count("*").alias("backlog"))
    return counts_df.orderBy(desc("backlog"), "department_name")


def department_performance(
    facts: DataFrame,
    departments: DataFrame,
    as_of: Column,
    target_days: float = domain.TARGET_RESOLUTION_DAYS,
) -> DataFrame:
    """Compute the backlog (OPEN), resolution rate and SLA breaches for every department.

    Age is measured up to ``as_of`` for unresolved complaints and ``resolved_at`` for all others.
    """
    is_unresolved = col("status").isin(*domain.UNRESOLVED_STATUSES)
    age_micros = micros_between(
        "created_at", when(is_unresolved, as_of).otherwise(col("resolved_at"))
    )
    flagged_df = facts.withColumn(
        "breaches", age_micros > round(target_days * MICROS_PER_DAY)
    )
    metrics_df = flagged_df.groupBy("department_name").agg(
        count("*").alias("total_complaints"),
        _count_status("OPEN").alias("backlog"),
        _count_status(*domain.FINISHED_STATUSES).alias("resolved"),
        exact_mean("resolution_time_days").alias("avg_resolution_days"),
        count_if("breaches").alias("sla_breaches"),
    )
    joined_df = departments.select("department_name").join(
        metrics_df, "department_name", "left"
    )
    joined_df = joined_df.fillna(0, ["total_complaints", "backlog", "sla_breaches"])
    total = col("total_complaints")
    return joined_df.select(
        "department_name",
        "total_complaints",
        "backlog",
        ratio_or_zero(col("resolved"), total).alias("resolution_rate"),
        "avg_resolution_days",
        "sla_breaches",
        ratio_or_zero(col("sla_breaches"), total).alias("sla_breach_rate"),
    ).orderBy(desc("backlog"), "department_name")


def category_trend(
    facts: DataFrame, period_days: int = 30, as_of: Column | None = None
) -> DataFrame:
    """Compare complaint counts per category for the period ending on ``as_of`` and the prior one.

    ``as_of`` is a date and defaults to the latest complaint date.
    """
    daily_df = facts.groupBy("category_name", "full_date").count()
    if as_of is None:
        # The unpartitioned window processes one row per category and day, regardless of input size.
        as_of = F.max("full_date").over(Window.partitionBy())
    period_offset = floor(datediff("as_of", "full_date") / period_days)
    counts_df = (
        daily_df.withColumn("as_of", as_of)
        .groupBy("category_name", "as_of")
        .agg(
            F.sum(when(period_offset == 0, col("count")).otherwise(0)).alias(
                "current_count"
            ),
            F.sum(when(period_offset == 1, col("count")).otherwise(0)).alias(
                "previous_count"
            ),
        )
    )
    growth = percent_change(col("current_count"), col("previous_count"))
    return counts_df.withColumn("growth_pct", growth)


def ward_months(
    facts: DataFrame, *measures: Column, ward: Sequence[str] = WARD_COLUMNS
) -> DataFrame:
    """Count complaints per ward and month, adding the count for the previous non-empty month."""
    monthly_df = facts.groupBy(*ward, trunc("full_date", "month").alias("month")).agg(
        count("*").alias("complaint_count"), *measures
    )
    return with_previous_month(monthly_df, ward)


def with_previous_month(monthly_df: DataFrame, ward: Sequence[str]) -> DataFrame:
    previous_count = lag("complaint_count").over(
        Window.partitionBy(*ward).orderBy("month")
    )
    return monthly_df.withColumn("prev_month_count", previous_count)


def latest_growth(places: int | None = None) -> Column:
    """Return an aggregate for percent growth in a ward's latest month (0 with only one month)."""
    growth = percent_change(col("complaint_count"), col("prev_month_count"), places)
    return max_by(zeroifnull(growth), "month")


def ward_monthly_trend(facts: DataFrame) -> DataFrame:
    """Compute each ward's monthly growth and its rank by complaint count within each month."""
    rank_window = Window.partitionBy("month").orderBy(desc("complaint_count"))
    return ward_months(facts).withColumns(
        {
            "growth_pct": percent_change(
                col("complaint_count"), col("prev_month_count"), 1
            ),
            "rank_in_month": rank().over(rank_window),
        }
    )


def ward_ranking(facts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top rows of the monthly trend, ordered by month descending, then by rank."""
    return (
        ward_monthly_trend(facts)
        .orderBy(desc("month"), "rank_in_month", *WARD_COLUMNS)
        .limit(limit)
    )


def post_load_metrics(facts: DataFrame) -> DataFrame:
    """Compute post-load metrics per ward and month; ``inserted`` flags the newly loaded facts."""
    return ward_months(
        facts,
        count_if("inserted").alias("new_complaints"),
        _count_status(*domain.UNRESOLVED_STATUSES).alias("backlog"),
        count_if("is_repeat_complaint").alias("repeat_complaints"),
        count_if(_is_predicted_urgent()).alias("predicted_high_risk"),
        rounded_mean("resolution_time_days", 2).alias("avg_resolution_days"),
        ward=["ward_code"],
    ).drop("prev_month_count")


def location_density(facts: DataFrame) -> DataFrame:
    """Compute each location's complaint count and share of the ward total.

    The number of locations per ward is unbounded, so totals use a join instead of a window.
    """
    counts_df = facts.groupBy("location_id", "ward_code", "latitude", "longitude").agg(
        count("*").alias("complaint_count")
    )
    counts_df = materialize(counts_df, "density")
    totals_df = counts_df.groupBy("ward_code").agg(
        F.sum("complaint_count").alias("ward_total")
    )
    joined_df = skew_aware_join(
        counts_df,
        materialize(totals_df, "totals"),
        "ward_code",
        spread_by="location_id",
    )
    ward_share = col("complaint_count") / col("ward_total")
    return joined_df.select(*counts_df.columns, ward_share.alias("ward_share"))


def high_risk_complaints(facts: DataFrame) -> DataFrame:
    """Return unresolved complaints with a predicted severity of HIGH or CRITICAL."""
    is_unresolved = col("status").isin(*domain.UNRESOLVED_STATUSES)
    return facts.filter(is_unresolved & _is_predicted_urgent()).select(
        "complaint_id",
        "ward_code",
        "category_name",
        "status",
        "created_at",
        "predicted_severity",
        "predicted_resolution_days",
    )


def slices(facts: DataFrame) -> DataFrame:
    """Compute measures for every combination of the four dashboard filters; null means all.

    The cube expands each input row into 16, so the facts are pre-aggregated first.
    """
    dimensions = ["ward_code", "category_name", "month", "is_synthetic"]
    measures = {
        "total_complaints": count("*"),
        "open_complaints": _count_status("OPEN"),
        "resolved_complaints": _count_status(*domain.FINISHED_STATUSES),
        "critical_complaints": _count_at_least("CRITICAL"),
        "hundredths": sum_hundredths("resolution_time_days"),
        "timed": count("resolution_time_days"),
    }
    with_month_df = facts.withColumn("month", trunc("full_date", "month"))
    pre_agg_df = with_month_df.groupBy(*dimensions).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    cube_df = pre_agg_df.cube(*dimensions).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return cube_df.withColumns(
        {
            "resolution_rate": col("resolved_complaints") / col("total_complaints"),
            "avg_resolution_days": try_divide("hundredths", col("timed") * 100),
        }
    ).drop("hundredths", "timed")


def distinct_reporters(facts: DataFrame) -> DataFrame:
    """Estimate distinct citizens and locations per ward and month, plus an ``all`` ward rollup.

    HyperLogLog sketches are built once per ward and month, then merged for the rollup.
    """
    distinct_columns = {"reporters": "citizen_id", "affected_locations": "location_id"}
    monthly_df = facts.groupBy(
        "ward_code", trunc("full_date", "month").alias("month")
    ).agg(
        count("*").alias("complaint_count"),
        *[
            hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in distinct_columns.items()
        ],
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        monthly_df.withColumn("period", periods)
        .groupBy("ward_code", "period")
        .agg(
            F.sum("complaint_count").alias("complaint_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ],
        )
    )


def resolution_percentiles(source: Operational) -> DataFrame:
    """Estimate p50, p90 and p99 resolution time in days per department and category."""
    resolved_df = source.complaints.dropna(subset="resolved_at")
    resolution_days = days_between("created_at", "resolved_at")
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    for join_key, build_dimension in [
        ("department_id", department_rows),
        ("category_id", category_rows),
    ]:
        resolved_df = skew_aware_join(
            resolved_df, build_dimension(source), join_key, spread_by="complaint_id"
        )
    metrics_df = resolved_df.groupBy("department_name", "category_name").agg(
        count("*").alias("resolved_count"),
        percentile_approx(
            resolution_days, list(quantiles.values()), _PERCENTILE_ACCURACY
        ).alias("estimates"),
    )
    percentile_columns = {
        name: col("estimates")[index] for index, name in enumerate(quantiles)
    }
    return metrics_df.withColumns(percentile_columns).drop("estimates")


def _is_predicted_urgent() -> Column:
    return col("predicted_severity").isin(*domain.URGENT_SEVERITIES)


def _count_status(*statuses: str) -> Column:
    return count_if(col("status").isin(*statuses))


def _count_at_least(severity: str) -> Column:
    return count_if(col("severity_score") >= domain.SEVERITY_SCORES[severity])
