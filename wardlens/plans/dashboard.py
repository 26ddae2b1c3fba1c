"""The warehouse serving layer: materialized KPI tables and SQL views."""

from collections.abc import Callable
from functools import partial
from inspect import signature
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc

from wardlens.operators import history, hotspots, kpis, priority, tallies
from wardlens.operators.star import StarSchema
from wardlens.plans.warehouse import read_warehouse
from wardlens.session import run_concurrently
from wardlens.sources.parquet import write_parquet
from wardlens.sources.scratch import materialize, scratch_scope

# Report registry. Each report takes flat facts, and some take additional parameters.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "backlog_history": history.backlog_history,
    "category_priority": priority.category_scores,
    "category_trend": kpis.category_trend,
    "city_summary": kpis.city_summary,
    "dashboard_overview": kpis.overview,
    "department_backlog": kpis.department_backlog,
    "department_performance": kpis.department_performance,
    "distinct_reporters_approx": kpis.distinct_reporters,
    "high_risk_complaints": kpis.high_risk_complaints,
    "kpi_slices": kpis.slices,
    "kpi_trend": kpis.overview_trend,
    "location_density": kpis.location_density,
    "priority_factors": priority.ward_score_parts,
    "priority_queue": lambda facts: priority.work_queue(
        priority.ward_category_scores(facts)
    ),
    "top_ward_names": partial(kpis.busiest, per=["ward_name"], limit=5),
    "top_wards": kpis.busiest,
    "ward_briefing": hotspots.ward_briefing,
    "ward_category_priority": priority.ward_category_scores,
    "ward_monthly_trend": kpis.ward_monthly_trend,
    "ward_performance": lambda facts: kpis.overview(facts, *kpis.WARD_COLUMNS),
    "ward_priority": priority.leading_wards,
    "ward_ranking": kpis.ward_ranking,
    "ward_summary": kpis.ward_summary,
}
KPI_TABLES = ("dashboard_overview", "city_summary", "top_wards", "priority_queue")
# Dashboard tables, split by whether they can be derived from ward-month aggregates.
_PREAGGREGATED_PAGES = (
    "dashboard_overview",
    "kpi_trend",
    "top_wards",
    "ward_summary",
    "ward_performance",
    "ward_priority",
)
_DETAILED_PAGES = ("location_density", "department_performance", "high_risk_complaints")
VIEWS = (
    "category_priority",
    "ward_category_priority",
    "priority_queue",
    "dashboard_overview",
)

WARD_VS_CITY_SQL = """
SELECT ward.category_name,
       ward.complaint_count,
       ward.priority_score,
       ward.priority_level,
       city.priority_score AS city_priority_score,
       (SELECT total_complaints FROM dashboard_overview) AS city_complaints
FROM priority_queue ward
JOIN category_priority city ON city.category_name = ward.category_name
WHERE ward.ward_code = :ward_code
"""


def run_report(
    name: str, warehouse: StarSchema, facts: DataFrame | None = None, **parameters: Any
) -> DataFrame:
    """Run a report by name, ignoring ``parameters`` that are None or that it does not accept.

    ``facts`` overrides the warehouse's flat facts, e.g. with pre-aggregated facts for some reports.
    Open complaint age is measured at ``as_of``, which defaults to the latest fact's ``created_at``.
    """
    if name not in REPORTS:
        raise LookupError(f"there is no report {name!r}; try {', '.join(REPORTS)}")
    report_fn = REPORTS[name]
    if name == "department_performance":
        max_created_at = warehouse.fact_complaints.select(F.max("created_at")).scalar()
        report_fn = partial(
            report_fn, departments=warehouse.dim_department, as_of=max_created_at
        )
    accepted = signature(report_fn).parameters
    kwargs = {
        key: value
        for key, value in parameters.items()
        if key in accepted and value is not None
    }
    return report_fn(warehouse.flat_facts() if facts is None else facts, **kwargs)


@scratch_scope()
def refresh_kpis(
    spark: SparkSession, warehouse_dir: str, output_dir: str
) -> dict[str, int]:
    """Overwrite the four KPI tables from one scan of the warehouse; return their row counts."""
    facts = read_warehouse(spark, warehouse_dir).flat_facts()
    aggregated_df = materialize(
        tallies.tally(facts, *kpis.WARD_COLUMNS, "population", "category_name"), "tally"
    )
    return _write_tables(
        {name: REPORTS[name](aggregated_df) for name in KPI_TABLES}, spark, output_dir
    )


@scratch_scope()
def publish_dashboard(
    complaints: DataFrame,
    warehouse_dir: str,
    output_dir: str,
    limit: int = 10,
    ward_code: str | None = None,
) -> dict[str, int]:
    """Overwrite the nine dashboard tables from one warehouse snapshot; return their row counts.

    ``limit`` caps the two rankings, and ``ward_code`` filters ``ward_summary``. Open complaint age
    is measured as of the latest record in ``complaints``, which may be absent from the fact table.
    """
    spark = complaints.sparkSession
    warehouse = read_warehouse(spark, warehouse_dir)
    facts = warehouse.flat_facts()
    month = trunc("full_date", "month").alias("full_date")
    aggregated_df = materialize(
        tallies.tally(facts, *kpis.WARD_COLUMNS, "population", month), "tally"
    )
    inputs = dict.fromkeys(_PREAGGREGATED_PAGES, aggregated_df) | dict.fromkeys(
        _DETAILED_PAGES, facts
    )
    as_of = complaints.select(F.max("created_at")).scalar()
    tables = {
        name: run_report(
            name, warehouse, df, limit=limit, ward_code=ward_code, as_of=as_of
        )
        for name, df in inputs.items()
    }
    return _write_tables(tables, spark, output_dir)


def register_views(warehouse: StarSchema) -> None:
    """Create or replace temp views for the five warehouse tables and four reports."""
    facts = warehouse.flat_facts()
    views = warehouse._asdict() | {name: REPORTS[name](facts) for name in VIEWS}
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def compare_ward_with_city(spark: SparkSession, ward_code: str) -> DataFrame:
    """Join a ward's priority queue entries to the citywide scores.

    ``ward_code`` is passed as a bind parameter, never interpolated into the SQL.
    """
    return spark.sql(WARD_VS_CITY_SQL, args={"ward_code": ward_code})


def _write_tables(
    tables: dict[str, DataFrame], spark: SparkSession, output_dir: str
) -> dict[str, int]:
    def write(name: str) -> int:
        return write_parquet(
            tables[name], f"{output_dir}/{name}", overwrite=True
        ).count()

    return dict(
        zip(tables, run_concurrently(spark, *[partial(write, name) for name in tables]))
    )
