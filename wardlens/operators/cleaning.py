"""Parse, bulk-clean and profile raw complaint rows, without validating them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_format,
    desc,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StringType

from wardlens import schemas
from wardlens.functions.cells import is_missing, read_number, read_text, read_time
from wardlens.functions.labels import normalize_category_ascii
from wardlens.functions.sphere import is_valid_coordinate
from wardlens.functions.times import date_key, days_between, utc_date, utc_month

_COLUMN_PARSERS = {
    "created_at": read_time,
    "resolved_at": read_time,
    "latitude": read_number,
    "longitude": read_number,
}


def add_missing_columns(raw: DataFrame) -> DataFrame:
    """Add any optional columns missing from the input as typed nulls."""
    missing_fields = [
        field for field in schemas.RAW_COMPLAINTS if field.name not in raw.columns
    ]
    return raw.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def parse_column(name: str) -> Column:
    """Parse a raw column to its target type; null markers and unparseable values become null."""
    return (
        _COLUMN_PARSERS.get(name, read_text)(col(name))
        if _is_string_column(name)
        else col(name)
    )


def is_missing_value(name: str) -> Column:
    return is_missing(col(name)) if _is_string_column(name) else col(name).isNull()


def parse_raw_complaints(raw: DataFrame) -> DataFrame:
    """Parse the data columns of every raw row. Labels and text are not normalized."""
    parsed_columns = {
        name: parse_column(name) for name in schemas.COMPLAINT_DATA_COLUMNS
    }
    return add_missing_columns(raw).withColumns(parsed_columns)


def parse_geolocated_rows(raw: DataFrame) -> DataFrame:
    """Parse raw rows and keep those with valid coordinates."""
    return parse_raw_complaints(raw).filter(
        is_valid_coordinate("latitude", "longitude")
    )


def bulk_clean(raw: DataFrame) -> DataFrame:
    """Return geolocated rows with a normalized category and a ``date_key``; duplicates are kept."""
    return parse_geolocated_rows(raw).withColumns(
        {
            "category": normalize_category_ascii(col("category")),
            "date_key": date_key(utc_date("created_at")),
        }
    )


def ward_daily_summary(cleaned: DataFrame) -> DataFrame:
    """Return the complaint count and mean resolution days per ward and day, highest count first.

    Uses ``resolution_time_days`` if present, else derives it from the two timestamps.
    """
    duration_column = "resolution_time_days"
    if duration_column not in cleaned.columns:
        cleaned = cleaned.withColumn(
            duration_column, days_between("created_at", "resolved_at")
        )
    summary = cleaned.groupBy("ward", "date_key").agg(
        count("*").alias("complaint_count"),
        avg(duration_column).alias("avg_resolution_days"),
    )
    return summary.orderBy(desc("complaint_count"), "ward", "date_key")


def volume_profile(raw: DataFrame) -> DataFrame:
    """Count total and synthetic rows per category, per ward and per month in one scan."""
    dimensions = {
        "category": col("category"),
        "ward": col("ward"),
        "month": date_format(utc_month("created_at"), "yyyy-MM"),
    }
    unpivoted = (
        parse_raw_complaints(raw)
        .withColumns(dimensions)
        .unpivot("is_synthetic", list(dimensions), "dimension", "value")
    )
    return unpivoted.groupBy("dimension", "value").agg(
        count("*").alias("row_count"), count_if("is_synthetic").alias("synthetic_count")
    )


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Count missing and unparseable values per column in one scan."""

    def profile_column(name: str) -> Column:
        missing = is_missing_value(name)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(missing).alias("null_count"),
            count_if(~missing & parse_column(name).isNull()).alias("unreadable_count"),
        )

    profiles = array(*[profile_column(name) for name in schemas.COMPLAINT_DATA_COLUMNS])
    return (
        add_missing_columns(raw)
        .agg(profiles.alias("columns"))
        .select(inline("columns"))
    )


def _is_string_column(name: str) -> bool:
    return isinstance(schemas.RAW_COMPLAINTS[name].dataType, StringType)
