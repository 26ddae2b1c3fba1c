"""Queries that load and update the operational tables and process API requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from wardlens.operators import loading, reference_data, requests
from wardlens.operators.cleaning import parse_geolocated_rows
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.nearest import nearest_locations
from wardlens.plans import operations
from wardlens.queries.inputs import (
    init_store,
    read_raw_lines,
    staged_lines,
    store_with_delivery,
    store_with_reference_files,
)
from wardlens.sources.operational import Operational
from wardlens.sources.parquet import read_table
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore


def upsert_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ward file into the wards table and return each ward with its merge outcome."""
    store = TableStore(spark, init_store(spark, data_dir))
    operations.upsert_wards(store, read_table(spark, data_dir, "raw_wards"))
    store.publish()
    return store.read(operations.WARD_OUTCOMES)


def load_reference_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ward and location files and return every location with its source lineage."""
    store = store_with_reference_files(spark, data_dir)
    wards_df = store.read("wards").select(
        "ward_id", "ward_code", col("name").alias("ward_name")
    )
    lineage_df = store.read(operations.LOCATION_SOURCES)
    locations_df = store.read("locations").join(lineage_df, "location_id", "left")
    return skew_aware_join(
        locations_df, wards_df, "ward_id", "left", spread_by="location_id"
    ).select(
        when(col("line_no").isNull(), "stored").otherwise("file").alias("origin"),
        coalesce("line_no", "location_id").alias("source_id"),
        "location_id",
        "ward_code",
        "ward_name",
        "latitude",
        "longitude",
        "address",
    )


def refused_location_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location files that fail validation, each with its first invalid line."""
    wards_df, raw_wards_df = (
        read_table(spark, data_dir, name) for name in ("wards", "raw_wards")
    )
    merged_wards_df = materialize(
        reference_data.merge_wards(wards_df, raw_wards_df), "wards"
    )
    raw_locations_df = read_table(spark, data_dir, "raw_locations")
    return reference_data.refused_location_files(raw_locations_df, merged_wards_df)


def nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each geolocated raw complaint to the nearest stored location in its ward."""
    wards_df = read_table(spark, data_dir, "wards").select(
        col("ward_code").alias("ward"), "ward_id"
    )
    geolocated_df = parse_geolocated_rows(read_raw_lines(spark, data_dir))
    points_df = skew_aware_join(geolocated_df, wards_df, "ward", spread_by="line_no")
    return nearest_locations(
        points_df, read_table(spark, data_dir, "locations"), "line_no"
    )


def load_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid raw rows and return all complaints with an ``inserted`` flag."""
    store = store_with_delivery(spark, data_dir)
    return operations.with_inserted_flag(store.read("complaints"), store)


def unmatched_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staged rows that the load skips, with the reason for each."""
    tables = Operational.from_folder(spark, data_dir)
    return loading.unmatched_rows(
        loading.match_staged(staged_lines(spark, data_dir), tables)
    )


def create_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the logged POST requests and return each with its outcome and new complaint."""
    store_dir = init_store(spark, data_dir)
    operations.create_complaints(
        read_table(spark, data_dir, "complaint_requests"), store_dir
    )
    return TableStore(spark, store_dir).read(operations.SUBMISSION_LOG)


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged PATCH requests and return each complaint's state and request counts."""
    store_dir = init_store(spark, data_dir)
    operations.apply_changes(
        read_table(spark, data_dir, "complaint_requests"), store_dir
    )
    store = TableStore(spark, store_dir)
    states_df = store.read("complaints").select("complaint_id", *requests.STATE_COLUMNS)
    return requests.with_request_counts(states_df, store.read(operations.CHANGE_LOG))


def status_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit log of PATCH requests without modifying any complaints."""
    changes_df = requests.get_distinct_requests(
        read_table(spark, data_dir, "complaint_requests"), "PATCH"
    )
    replayed_df = requests.replay_changes(
        changes_df, read_table(spark, data_dir, "complaints")
    )
    return materialize(replayed_df.drop("new_severity"), "change-log")


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full request log in order and return the response to each request."""
    store_dir = init_store(spark, data_dir)
    operations.serve_requests(
        read_table(spark, data_dir, "complaint_requests"), store_dir
    )
    return TableStore(spark, store_dir).read(operations.RESPONSE_LOG)


def complaint_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the complaint for each logged GET request by ID."""
    lookups_df = requests.get_distinct_requests(
        read_table(spark, data_dir, "complaint_requests"), "GET"
    )
    return requests.answer_lookups(
        lookups_df, read_table(spark, data_dir, "complaints")
    )


def list_complaints(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str | None = "OPEN",
    limit: int = 50,
    offset: int = 50,
) -> DataFrame:
    """Return a page of complaints, newest first; defaults to page two of the open complaints."""
    return requests.list_page(
        read_table(spark, data_dir, "complaints"), status, limit, offset
    )
