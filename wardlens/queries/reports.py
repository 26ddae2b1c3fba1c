"""Reporting queries for complaint KPIs, rankings, priority scores and history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import history, kpis, priority
from wardlens.operators.star import department_rows, facts_from_source
from wardlens.queries.inputs import facts
from wardlens.sources.operational import Operational
from wardlens.sources.parquet import read_table

log = logging.getLogger(__name__)


def ward_priority(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Return the top wards by priority score, with the contributing factors.

    The weights are logged and stored in the column metadata of ``priority_score``.
    """
    log.info("ward priority weights: %s", priority.WARD_WEIGHTS)
    return priority.leading_wards(facts(spark, data_dir, repeats=True), limit)


def ward_priority_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every ward without flooring the min-max scaled volume and population."""
    return priority.ward_scores(facts(spark, data_dir, repeats=True), fractional=True)


def priority_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each factor's weighted contribution to each ward's priority score."""
    return priority.ward_score_parts(facts(spark, data_dir, repeats=True))


def category_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each category by severity, frequency, repeat rate and resolution time."""
    return priority.category_scores(facts(spark, data_dir, repeats=True))


def ward_category_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the priority score for each (ward, category) pair."""
    return priority.ward_category_scores(facts(spark, data_dir, repeats=True))


def priority_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city's work queue by assigning a priority level to each (ward, category) pair."""
    return priority.work_queue(ward_category_priority(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPIs as a single row."""
    return kpis.overview(facts(spark, data_dir, repeats=True, predictions=True))


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPIs by month."""
    return kpis.overview_trend(facts(spark, data_dir, repeats=True, predictions=True))


def ward_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPIs by ward for the dashboard's choropleth map."""
    return kpis.overview(
        facts(spark, data_dir, repeats=True, predictions=True), *kpis.WARD_COLUMNS
    )


def kpi_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the dashboard's measures over its filter dimensions."""
    return kpis.slices(facts(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide volume, resolved count, backlog, mean resolution time and resolution rate."""
    return kpis.city_summary(facts(spark, data_dir))


def ward_summary(
    spark: SparkSession, data_dir: str, *, ward_code: str | None = None
) -> DataFrame:
    """Return volume, critical count, backlog and mean resolution time for one or all wards."""
    return kpis.ward_summary(facts(spark, data_dir), ward_code)


def department_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open complaints by department."""
    return kpis.department_backlog(facts(spark, data_dir))


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return department backlog, resolution metrics and SLA breaches as of the latest complaint."""
    tables = Operational.from_folder(spark, data_dir)
    as_of = tables.complaints.select(F.max("created_at")).scalar()
    return kpis.department_performance(
        facts_from_source(tables), department_rows(tables), as_of
    )


def top_wards(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Return the top wards by complaint count."""
    return kpis.busiest(facts(spark, data_dir), limit=limit)


def top_ward_names(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Return the top ward names by complaint count, grouping wards that share a name."""
    return kpis.busiest(facts(spark, data_dir), ["ward_name"], limit)


def ward_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's monthly complaint count, growth rate and rank within the month."""
    return kpis.ward_monthly_trend(facts(spark, data_dir))


def ward_ranking(spark: SparkSession, data_dir: str, *, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows of the monthly ward ranking, latest month first."""
    return kpis.ward_ranking(facts(spark, data_dir), limit)


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's complaint count in the last 30 days with the previous 30 days."""
    return kpis.category_trend(facts(spark, data_dir))


def location_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's complaint count and share of its ward's total for the map layer."""
    return kpis.location_density(facts(spark, data_dir))


def high_risk_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved complaints with a predicted severity of HIGH or CRITICAL."""
    return kpis.high_risk_complaints(facts(spark, data_dir, predictions=True))


def resolution_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of resolution time to inform SLA targets."""
    return kpis.resolution_percentiles(Operational.from_folder(spark, data_dir))


def distinct_reporters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reporting citizens and complaint locations by ward."""
    return kpis.distinct_reporters(facts(spark, data_dir))


def repeat_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each complaint's previous report for the same location and category and flag repeats."""
    return history.previous_reports(read_table(spark, data_dir, "complaints"))


def repeat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize complaints by location and category to identify recurring problems."""
    return history.repeat_episodes(read_table(spark, data_dir, "complaints"))


def department_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open cases in each complaint's department as of its creation time."""
    return history.open_workload(read_table(spark, data_dir, "complaints"))


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog for each ward."""
    return history.backlog_history(facts(spark, data_dir))
