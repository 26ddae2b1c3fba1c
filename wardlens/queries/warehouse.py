"""Queries that build, refresh, validate and publish the star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull
from pyspark.sql.types import NumericType

from wardlens.operators import corrections
from wardlens.operators.checks import check_warehouse
from wardlens.operators.predictions import MERGED_COLUMNS, PREDICTED_COLUMNS
from wardlens.plans import dashboard, operations, warehouse
from wardlens.plans.daily import DailyRun
from wardlens.queries.inputs import (
    export_csv,
    init_store,
    store_with_delivery,
    store_with_reference_files,
)
from wardlens.session import run_concurrently
from wardlens.sources.operational import Operational
from wardlens.sources.parquet import read_table
from wardlens.sources.scratch import new_scratch_path
from wardlens.sources.store import TableStore

# The unique key column of each dashboard table.
_DASHBOARD_KEYS = {
    "dashboard_overview": None,
    "kpi_trend": "month",
    "top_wards": "ward_code",
    "ward_summary": "ward_code",
    "ward_performance": "ward_code",
    "ward_priority": "ward_code",
    "location_density": "location_id",
    "department_performance": "department_name",
    "high_risk_complaints": "complaint_id",
}


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial warehouse load and return the facts with keys and dimension attributes."""
    return (
        warehouse.read_warehouse(spark, _loaded(spark, data_dir))
        .flat_facts()
        .select(
            "complaint_id",
            "complaint_key",
            "date_key",
            "location_key",
            "category_key",
            "department_key",
            "location_id",
            "ward_code",
            "category_name",
            "department_name",
            "severity_score",
            "resolution_time_days",
            *PREDICTED_COLUMNS,
            "status",
            "is_repeat_complaint",
        )
    )


def refresh_warehouse_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh before and after loading the delivery; return each fact with its refresh number."""
    warehouse_dir, store = run_concurrently(
        spark,
        lambda: _loaded(spark, data_dir, predictions=False),
        lambda: store_with_delivery(spark, data_dir),
    )
    warehouse.refresh_warehouse(Operational.from_store(store), warehouse_dir)
    return (
        warehouse.read_warehouse(spark, warehouse_dir)
        .flat_facts()
        .select(
            "complaint_id",
            "complaint_key",
            "refresh_no",
            "date_key",
            "location_id",
            "category_name",
            "severity_score",
            "resolution_time_days",
            "status",
            "is_repeat_complaint",
        )
    )


def sync_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, apply the change requests and the delivery to its source, then sync it.

    Return each fact with its change type and previous surrogate key.
    """

    def build_updated_store() -> TableStore:
        store_dir = init_store(spark, data_dir)
        operations.apply_changes(
            read_table(spark, data_dir, "complaint_requests"), store_dir
        )
        return store_with_delivery(spark, data_dir, store_dir)

    warehouse_dir, store = run_concurrently(
        spark, lambda: _loaded(spark, data_dir), build_updated_store
    )
    previous_facts = warehouse.read_warehouse(spark, warehouse_dir).fact_complaints
    warehouse.sync_warehouse(Operational.from_store(store), warehouse_dir)
    facts = warehouse.read_warehouse(spark, warehouse_dir).fact_complaints
    return facts.join(
        corrections.to_before_image(previous_facts), "complaint_id", "left"
    ).select(
        "complaint_id",
        "complaint_key",
        col("before.complaint_key").alias("previous_key"),
        corrections.change_type(),
        *corrections.REPORTED_COLUMNS,
        *PREDICTED_COLUMNS,
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from the complaint creation dates and return it."""
    store = TableStore(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load_dates(store, read_table(spark, data_dir, "complaints"))
    store.publish()
    return store.read("dim_date")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension, loaded before and after ingesting ward and location files."""
    store = TableStore(spark, new_scratch_path(spark, "warehouse"))

    def load_locations(source: Operational, load_no: int) -> None:
        warehouse.load_dimension(store, source, "location", load_no)
        store.publish()

    _, updated_store = run_concurrently(
        spark,
        lambda: load_locations(Operational.from_folder(spark, data_dir), 1),
        lambda: store_with_reference_files(spark, data_dir),
    )
    load_locations(Operational.from_store(updated_store), 2)
    lineage = updated_store.read(operations.LOCATION_SOURCES)
    locations_with_lineage = store.read("dim_location").join(
        lineage, "location_id", "left"
    )
    return locations_with_lineage.select(
        col("refresh_no").alias("load_no"),
        coalesce("line_no", "location_id").alias("source_id"),
        "location_key",
        "ward_code",
        "ward_name",
        "latitude",
        "longitude",
        "population",
    )


def merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the prediction files into unscored facts and return each fact's prediction."""
    warehouse_dir, predictions_path = run_concurrently(
        spark,
        lambda: _loaded(spark, data_dir, predictions=False),
        lambda: export_csv(spark, data_dir, "prior_predictions"),
    )
    warehouse.merge_prediction_files(spark, predictions_path, warehouse_dir)
    facts = warehouse.read_warehouse(spark, warehouse_dir).fact_complaints
    return facts.select("complaint_id", *MERGED_COLUMNS)


def warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and validate it against its source."""
    return check_warehouse(
        warehouse.read_warehouse(spark, _loaded(spark, data_dir)),
        Operational.from_folder(spark, data_dir),
        read_table(spark, data_dir, "prior_predictions"),
    )


def refresh_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI tables and return each table's row count and number of complaints covered."""
    output_dir = new_scratch_path(spark, "kpis")

    def summarize_table(name: str) -> DataFrame:
        df = spark.read.parquet(f"{output_dir}/{name}")
        count_column = (
            "total_complaints"
            if "total_complaints" in df.columns
            else "complaint_count"
        )
        return df.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(count_column)).alias("complaints_covered"),
        )

    table_names = dashboard.refresh_kpis(spark, _loaded(spark, data_dir), output_dir)
    return reduce(DataFrame.unionByName, map(summarize_table, table_names))


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard tables from a warehouse and return their measures in long format."""
    output_dir = new_scratch_path(spark, "dashboard")

    def unpivot_measures(name: str) -> DataFrame:
        df = spark.read.parquet(f"{output_dir}/{name}")
        key = _DASHBOARD_KEYS[name]
        numeric_columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        wide_df = df.select(
            lit(name).alias("table_name"),
            (col(key) if key else lit("all")).cast("string").alias("row_key"),
            *[
                col(measure).cast("double")
                for measure in numeric_columns
                if measure != key
            ],
        )
        return wide_df.unpivot(["table_name", "row_key"], None, "measure", "value")

    complaints = read_table(spark, data_dir, "complaints")
    table_names = dashboard.publish_dashboard(
        complaints, _loaded(spark, data_dir), output_dir
    )
    return reduce(DataFrame.unionByName, map(unpivot_measures, table_names))


def sql_views(
    spark: SparkSession, data_dir: str, *, ward_code: str = "W017"
) -> DataFrame:
    """Register the tables and views, then compare a ward with the city using Spark SQL."""
    dashboard.register_views(warehouse.read_warehouse(spark, _loaded(spark, data_dir)))
    return dashboard.compare_ward_with_city(spark, ward_code)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the delivery and return its metrics per ward and month."""
    delivery_path, predictions_path = run_concurrently(
        spark,
        lambda: export_csv(spark, data_dir, "raw_complaints"),
        lambda: export_csv(spark, data_dir, "prior_predictions"),
    )
    work_dir = new_scratch_path(spark, "daily")
    DailyRun(
        spark,
        delivery=delivery_path,
        store_dir=init_store(spark, data_dir),
        warehouse_dir=f"{work_dir}/warehouse",
        metrics_dir=f"{work_dir}/metrics",
        run_dir=f"{work_dir}/run",
        predictions=predictions_path,
    ).run()
    return spark.read.parquet(f"{work_dir}/metrics/ward_metrics")


def _loaded(spark: SparkSession, data_dir: str, predictions: bool = True) -> str:
    """Load a new warehouse from the tables in ``data_dir`` and return its path."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    predictions_df = (
        read_table(spark, data_dir, "prior_predictions") if predictions else None
    )
    warehouse.refresh_warehouse(
        Operational.from_folder(spark, data_dir), warehouse_dir, predictions_df
    )
    return warehouse_dir
