"""Helpers for building small test DataFrames and collecting results."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens import schemas
from wardlens.sources.operational import Operational

START = datetime(2026, 1, 1, tzinfo=UTC)

VALID_LINE = {
    "created_at": "2026-01-10 10:00:00",
    "category": "POTHOLE",
    "latitude": "12.97",
    "longitude": "77.59",
    "ward": "W001",
    "severity": "HIGH",
    "status": "OPEN",
    "department": "ROADS",
}
OPEN_COMPLAINT = {
    "category_id": 1,
    "department_id": 1,
    "location_id": 1,
    "severity": "LOW",
    "status": "OPEN",
    "is_synthetic": False,
    "created_at": START,
}


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(days, **timedelta_kwargs)


def arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, records: Iterable
) -> DataFrame:
    """Build a DataFrame from dicts or from tuples in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(arrow_table(schema, row_dicts), schema)


def delivery(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build raw complaint rows numbered from 1, applying each override to VALID_LINE."""
    rows = [
        {**VALID_LINE, "line_no": n, **override}
        for n, override in enumerate(overrides, 1)
    ]
    return table(spark, schemas.RAW_COMPLAINTS, rows)


def complaints(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build complaints numbered from 1, applying each override to OPEN_COMPLAINT."""
    rows = [
        {**OPEN_COMPLAINT, "complaint_id": n, **override}
        for n, override in enumerate(overrides, 1)
    ]
    return table(spark, schemas.COMPLAINTS, rows)


def city(spark: SparkSession, overrides: Iterable[dict]) -> Operational:
    """Build operational tables with one complaint per override.

    The lookup tables hold three wards with one location each, one category and one department.
    """
    return Operational(
        complaints=complaints(spark, overrides),
        locations=table(
            spark, schemas.LOCATIONS, [(n, n, 12.9, 77.5) for n in (1, 2, 3)]
        ),
        wards=table(
            spark,
            schemas.WARDS,
            [(n, f"W00{n}", f"N{n}", 40_000 * n) for n in (1, 2, 3)],
        ),
        categories=table(spark, schemas.CATEGORIES, [(1, "POTHOLE")]),
        departments=table(spark, schemas.DEPARTMENTS, [(1, "ROADS")]),
    )


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [
        tuple(row.values()) for row in collect_records(df.select(*columns), *columns)
    ]
