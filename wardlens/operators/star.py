"""The star schema and the denormalized (flat) facts that all reports read.

Dimensions and facts are insert-only: a row keeps its surrogate key and its originally loaded
values. Flat facts carry dimension labels in place of keys. They are built from a stored star
schema or, for current-state reports, directly from the operational tables.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, month, quarter, weekday, year

from wardlens.functions.labels import severity_score
from wardlens.functions.times import date_key, rounded_days_between, utc_date
from wardlens.operators.history import with_repeat_flag
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.predictions import with_predictions
from wardlens.sources.operational import Operational
from wardlens.sources.store import TableStore


class StarSchema(NamedTuple):
    """A snapshot of the warehouse's dimension and fact tables."""

    dim_date: DataFrame
    dim_location: DataFrame
    dim_category: DataFrame
    dim_department: DataFrame
    fact_complaints: DataFrame

    @classmethod
    def from_store(cls, store: TableStore) -> Self:
        return cls(*map(store.read, cls._fields))

    def flat_facts(self) -> DataFrame:
        facts = self.fact_complaints
        for dimension, join_key, how in [
            (self.dim_location, "location_key", "inner"),
            (self.dim_category, "category_key", "inner"),
            (self.dim_department, "department_key", "left"),
        ]:
            facts = skew_aware_join(
                facts,
                dimension.drop("refresh_no"),
                join_key,
                how,
                spread_by="complaint_id",
            )
        return facts.withColumn("full_date", utc_date("created_at"))


def facts_from_source(
    source: Operational, *, repeats: bool = False, predictions: DataFrame | None = None
) -> DataFrame:
    """Build the flat facts that a fresh warehouse load would produce, without running the load.

    Repeat flags and predictions each require a shuffle, so they are opt-in.
    """
    facts = with_repeat_flag(source.complaints) if repeats else source.complaints
    if predictions is not None:
        facts = with_predictions(facts, predictions)
    return join_reference_tables(facts, source, "inner").withColumns(_measures())


def join_reference_tables(
    complaints: DataFrame, source: Operational, how: str
) -> DataFrame:
    """Enrich complaints with their location, ward, category and department.

    ``how="inner"`` keeps only valid facts: complaints whose location, ward and category exist.
    """
    enriched = skew_aware_join(
        complaints,
        source.locations.drop("address"),
        "location_id",
        how,
        spread_by="complaint_id",
        sample_from=source.complaints,
    )
    for table, join_key, join_type in [
        (source.wards.withColumnRenamed("name", "ward_name"), "ward_id", how),
        (category_rows(source), "category_id", how),
        (department_rows(source), "department_id", "left"),
    ]:
        enriched = skew_aware_join(
            enriched, table, join_key, join_type, spread_by="complaint_id"
        )
    return enriched


def date_rows(complaints: DataFrame) -> DataFrame:
    """Build one date dimension row per complaint creation date. ``day_of_week`` is 0 for Monday."""
    dates = complaints.select(utc_date("created_at").alias("full_date")).distinct()
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        dayofmonth("full_date").alias("day"),
        month("full_date").alias("month"),
        year("full_date").alias("year"),
        quarter("full_date").alias("quarter"),
        weekday("full_date").alias("day_of_week"),
        (weekday("full_date") >= 5).alias("is_weekend"),
    )


def location_rows(source: Operational) -> DataFrame:
    """Return the locations that have a known ward, denormalized with the ward's attributes."""
    wards = source.wards.withColumnRenamed("name", "ward_name")
    joined = skew_aware_join(
        source.locations, wards, "ward_id", spread_by="location_id"
    )
    return joined.select(
        "location_id", "ward_code", "ward_name", "latitude", "longitude", "population"
    )


def category_rows(source: Operational) -> DataFrame:
    return source.categories.select("category_id", col("name").alias("category_name"))


def department_rows(source: Operational) -> DataFrame:
    return source.departments.select(
        "department_id", col("name").alias("department_name")
    )


def with_dimension_keys(
    complaints: DataFrame, dimensions: dict[str, DataFrame], sample_from: DataFrame
) -> DataFrame:
    """Add measures and the surrogate keys of the location, category and department dimensions.

    Complaints without a matching location or category are dropped; the department may be null.
    """
    for dim_name, how in [
        ("location", "inner"),
        ("category", "inner"),
        ("department", "left"),
    ]:
        natural_key = f"{dim_name}_id"
        key_map = dimensions[dim_name].select(natural_key, f"{dim_name}_key")
        complaints = skew_aware_join(
            complaints,
            key_map,
            natural_key,
            how,
            spread_by="complaint_id",
            sample_from=sample_from,
        )
    return complaints.withColumns(_measures())


def _measures() -> dict[str, Column]:
    return {
        "full_date": utc_date("created_at"),
        "date_key": date_key(utc_date("created_at")),
        "severity_score": severity_score(col("severity")),
        "resolution_time_days": rounded_days_between("created_at", "resolved_at"),
    }
