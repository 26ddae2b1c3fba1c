"""Warehouse data quality checks. Parquet enforces no constraints, so violations are counted."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardlens.operators.star import StarSchema
from wardlens.sources.operational import Operational


def check_warehouse(
    star: StarSchema, source: Operational, predictions: DataFrame | None = None
) -> DataFrame:
    """Return ``rows_checked``, ``violations`` and ``passed`` per check. Failures do not raise."""
    facts = star.fact_complaints
    results = [
        _id_checks(facts, source.complaints, predictions),
        _foreign_key_checks(star, source),
        _aggregate_checks(
            facts,
            null_department=(lit(1), col("department_key").isNull().cast("int")),
            null_severity=(lit(1), col("severity_score").isNull().cast("int")),
            negative_duration=(lit(1), (col("resolution_time_days") < 0).cast("int")),
        ),
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("violations") == 0
    )


def _id_checks(
    facts: DataFrame, complaints: DataFrame, predictions: DataFrame | None
) -> DataFrame:
    """Check for missing and duplicate complaint ids, counting ids per table in one shuffle."""
    tables = {"facts": facts, "complaints": complaints}
    fact_count = col("facts")
    has_fact = (fact_count > 0) & col("complaint_id").isNotNull()
    checks = {
        "complaint_without_fact": (
            col("complaints"),
            when(~has_fact, col("complaints")),
        ),
        "repeated_complaint_id": (fact_count, fact_count - has_fact.cast("int")),
    }
    if predictions is not None:
        tables["predictions"], prediction_count = predictions, col("predictions")
        checks["prediction_without_fact"] = (
            prediction_count,
            when(~has_fact, prediction_count),
        )
    return _aggregate_checks(_count_rows_per_key(tables, "complaint_id"), **checks)


def _foreign_key_checks(star: StarSchema, source: Operational) -> DataFrame:
    """Check referential integrity against the dimensions in one scan of the fact table."""

    def unpivot_keys(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
        pairs = [
            struct(lit(check).alias("check"), col(key).cast("long").alias("key"))
            for check, key in columns.items()
        ]
        return rows.select(inline(array(*pairs)))

    dimensions = ("date", "location", "category", "department")
    orphan_checks = {
        f"orphan_{dimension}": f"{dimension}_key" for dimension in dimensions
    }
    source_checks = {"location_without_dimension": "location_id"}
    foreign_keys = unpivot_keys(star.fact_complaints, orphan_checks).union(
        unpivot_keys(source.locations, source_checks)
    )
    dimension_keys = unpivot_keys(star.dim_location, source_checks)
    for dimension, (check, key) in zip(dimensions, orphan_checks.items()):
        dimension_keys = dimension_keys.union(
            unpivot_keys(getattr(star, f"dim_{dimension}"), {check: key})
        )

    is_unmatched = (col("held") == 0) & col("key").isNotNull()
    checked_counts = {
        name: when(col("check") == name, col("used"))
        for name in orphan_checks | source_checks
    }
    checks = {
        name: (count, when(is_unmatched, count))
        for name, count in checked_counts.items()
    }
    return _aggregate_checks(
        _count_rows_per_key(
            {"used": foreign_keys, "held": dimension_keys}, "check", "key"
        ),
        **checks,
    )


def _count_rows_per_key(tables: dict[str, DataFrame], *keys: str) -> DataFrame:
    """Count each table's rows per key. Aggregating a union avoids the hot-key skew of a join."""
    tagged = [df.select(*keys, lit(name).alias("table")) for name, df in tables.items()]
    counts = [count_if(col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged).groupBy(*keys).agg(*counts)


def _aggregate_checks(rows: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Sum the rows checked and the violations found for each check."""
    outcomes = [
        struct(
            lit(name).alias("check_name"),
            zeroifnull(F.sum(rows_checked)).alias("rows_checked"),
            zeroifnull(F.sum(violations)).alias("violations"),
        )
        for name, (rows_checked, violations) in checks.items()
    ]
    return rows.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
