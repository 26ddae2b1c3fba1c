"""Convert staged rows to complaints by resolving labels and coordinates to foreign keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from wardlens import schemas
from wardlens.functions.labels import first_matching_label
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.keys import keep_first
from wardlens.operators.nearest import nearest_locations, usable_locations
from wardlens.sources.operational import Operational


def match_staged(staged: DataFrame, tables: Operational) -> DataFrame:
    """Resolve labels to ids and add a rejection ``reason`` for rows that cannot be inserted.

    ``staged`` must have one row per complaint id. Labels must match exactly.
    """
    wards_with_locations = (
        usable_locations(tables.locations).select("ward_id").distinct()
    )
    lookups = {
        "category": tables.categories.select(
            col("name").alias("category"), "category_id"
        ),
        "department": tables.departments.select(
            col("name").alias("department"), "department_id"
        ),
        "ward": tables.wards.select(col("ward_code").alias("ward"), "ward_id"),
        "ward_id": tables.wards.join(wards_with_locations, "ward_id", "semi").select(
            "ward_id", lit(True).alias("_located")
        ),
    }
    matched = staged
    for join_key, lookup in lookups.items():
        matched = skew_aware_join(
            matched, lookup, join_key, "left", spread_by="complaint_id"
        )
    existing_ids = tables.complaints.select("complaint_id", lit(True).alias("_stored"))
    reason = first_matching_label(
        {
            "unknown_category": col("category_id").isNull(),
            "unknown_department": col("department_id").isNull(),
            "unknown_ward": col("ward_id").isNull(),
            "no_location": col("_located").isNull(),
            "already_stored": col("_stored"),
        }
    )
    matched = matched.join(existing_ids, "complaint_id", "left")
    return matched.withColumn("reason", reason).drop("_located", "_stored")


def unmatched_rows(matched: DataFrame) -> DataFrame:
    """Return the staged rows rejected by the load, with their rejection reasons."""
    rejected = matched.filter(col("reason").isNotNull())
    return rejected.select("complaint_id", "category", "department", "ward", "reason")


def deduplicate_staged(staging: DataFrame) -> DataFrame:
    """Keep the earliest staged row per complaint id.

    Only the columns needed for matching are selected, which excludes the large text columns.
    """
    columns = [
        "complaint_id",
        "category",
        "department",
        "ward",
        "latitude",
        "longitude",
    ]
    return keep_first(
        staging.select(_arrival_order(), *columns), ["complaint_id"], ["arrival"]
    )


def insertable_complaints(
    staging: DataFrame, matched: DataFrame, locations: DataFrame
) -> DataFrame:
    """Convert matched rows to complaints, assigning each the nearest location in its ward."""
    accepted = matched.filter(col("reason").isNull())
    nearest = nearest_locations(accepted, locations, "complaint_id")
    ids = accepted.select("complaint_id", "arrival", "category_id", "department_id")
    ids = ids.join(nearest, "complaint_id")
    enriched = staging.select("*", _arrival_order()).join(
        ids, ["complaint_id", "arrival"]
    )
    with_defaults = enriched.withColumns(
        {
            "citizen_id": lit(None).cast("long"),
            "status": coalesce("status", lit("OPEN")),
            "is_synthetic": coalesce("is_synthetic", lit(False)),
        }
    )
    return with_defaults.select(*schemas.COMPLAINTS.names)


def _arrival_order() -> Column:
    """Return a struct that uniquely identifies a staging row and sorts in ingestion order."""
    return struct("staged_at", "file_date", "line_no").alias("arrival")
