"""Queries that read, validate, clean and profile the raw complaint files."""

from pyspark.sql import DataFrame, SparkSession

from wardlens import schemas
from wardlens.operators import cleaning, validation
from wardlens.plans import deliveries
from wardlens.queries.inputs import export_csv, read_raw_lines
from wardlens.sources.csv_files import read_csv
from wardlens.sources.scratch import materialize, new_scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the delivery as CSV and read it into typed columns; unparseable values become null."""
    csv_dir = export_csv(spark, data_dir, "raw_complaints")
    return cleaning.parse_raw_complaints(
        read_csv(spark, csv_dir, schemas.RAW_COMPLAINTS)
    )


def ingest_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery into an empty staging table and return that table."""
    staging_dir = new_scratch_path(spark, "staging")
    deliveries.ingest_delivery(
        spark, export_csv(spark, data_dir, "raw_complaints"), staging_dir
    )
    return spark.read.parquet(staging_dir).select(*schemas.COMPLAINT_DATA_COLUMNS)


def quarantine_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows to a quarantine table and return them with their rejection reasons."""
    rejected_df = validation.rejected_lines(
        validation.assess_lines(read_raw_lines(spark, data_dir))
    )
    quarantine_df = materialize(rejected_df, "quarantine")
    return quarantine_df.select("line_no", "complaint_id", "outcome", "reasons")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file separately; count received, valid, duplicate, invalid and incomplete rows."""
    validated_df = validation.assess_lines(
        read_raw_lines(spark, data_dir), per=["file_date"]
    )
    return validation.quality_report(validated_df, per=["file_date"])


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per validation rule, to show the data provider what to fix first."""
    return validation.rejection_causes(
        validation.assess_lines(read_raw_lines(spark, data_dir))
    )


def clean_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bulk transform's basic cleaning to the raw rows."""
    return cleaning.bulk_clean(read_raw_lines(spark, data_dir)).drop("file_date")


def transform_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bulk transform on the delivery and return its daily summary."""
    output_dir = new_scratch_path(spark, "transformed")
    deliveries.transform_delivery(
        spark, export_csv(spark, data_dir, "raw_complaints"), output_dir
    )
    return spark.read.parquet(f"{output_dir}/ward_daily_summary")


def complaint_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's total and synthetic rows by category, ward and month."""
    return cleaning.volume_profile(read_raw_lines(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable values in each column of the delivery."""
    return cleaning.missing_value_profile(read_raw_lines(spark, data_dir))
