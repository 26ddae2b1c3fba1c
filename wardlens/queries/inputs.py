"""Helpers that build job inputs (CSV files, stores, facts, models) from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import now

from wardlens.models.tasks import TASKS, Task
from wardlens.operators.features import feature_table
from wardlens.operators.sizing import repartition_if_needed
from wardlens.operators.star import facts_from_source
from wardlens.operators.validation import assess_lines, valid_lines
from wardlens.plans import learning, operations
from wardlens.session import run_concurrently
from wardlens.sources.csv_files import write_csv
from wardlens.sources.operational import Operational, adopt_operational
from wardlens.sources.parquet import read_table
from wardlens.sources.scratch import new_scratch_path
from wardlens.sources.store import TableStore


def export_csv(
    spark: SparkSession, data_dir: str, name: str, *, gzip: bool = False
) -> str:
    """Export a raw table as CSV and return the output directory."""
    csv_dir = new_scratch_path(spark, name)
    write_csv(read_raw_lines(spark, data_dir, name), csv_dir, gzip=gzip)
    return csv_dir


def read_raw_lines(
    spark: SparkSession, data_dir: str, name: str = "raw_complaints"
) -> DataFrame:
    """Read a raw table, repartitioning it if it has too few files to use all cores."""
    return repartition_if_needed(read_table(spark, data_dir, name), "line_no")


def init_store(spark: SparkSession, data_dir: str) -> str:
    """Initialize an operational store from the tables in ``data_dir`` and return its path."""
    store_dir = new_scratch_path(spark, "operational")
    adopt_operational(spark, data_dir, store_dir)
    return store_dir


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``raw_complaints`` as a single delivery and return the valid rows."""
    return valid_lines(assess_lines(read_raw_lines(spark, data_dir)))


def facts(
    spark: SparkSession,
    data_dir: str,
    *,
    repeats: bool = False,
    predictions: bool = False
) -> DataFrame:
    """Load complaints as denormalized facts, optionally with repeat flags and predictions."""
    predictions_df = (
        read_table(spark, data_dir, "prior_predictions") if predictions else None
    )
    return facts_from_source(
        Operational.from_folder(spark, data_dir),
        repeats=repeats,
        predictions=predictions_df,
    )


def store_with_reference_files(spark: SparkSession, data_dir: str) -> TableStore:
    """Load the ward and location files into a new operational store and return the store."""
    store_dir = init_store(spark, data_dir)
    wards_csv, locations_csv = run_concurrently(
        spark,
        lambda: export_csv(spark, data_dir, "raw_wards"),
        lambda: export_csv(spark, data_dir, "raw_locations"),
    )
    operations.load_reference_files(spark, wards_csv, locations_csv, store_dir)
    return TableStore(spark, store_dir)


def store_with_delivery(
    spark: SparkSession, data_dir: str, store_dir: str = ""
) -> TableStore:
    """Load the delivery into a store (initialized from ``data_dir`` by default); return the store."""
    store_dir = store_dir or init_store(spark, data_dir)
    staging_dir = new_scratch_path(spark, "staging")
    staged_lines(spark, data_dir).withColumn("staged_at", now()).write.parquet(
        staging_dir
    )
    operations.load_staging(spark, staging_dir, store_dir)
    return TableStore(spark, store_dir)


def features(
    spark: SparkSession, data_dir: str, tasks: Sequence[Task] = TASKS
) -> DataFrame:
    """Build the delivery's feature table with the columns that ``tasks`` require."""
    return feature_table(read_raw_lines(spark, data_dir), learning.columns_for(tasks))


def fit_and_save_models(
    spark: SparkSession, data_dir: str, tasks: Sequence[Task]
) -> str:
    """Fit a model for each task on the delivery and return the directory of saved models."""
    model_dir = new_scratch_path(spark, "models")
    features_df = features(spark, data_dir, tasks)
    learning.refit_models(
        learning.model_inputs(features_df) if len(tasks) > 1 else features_df,
        model_dir,
        tasks,
    )
    return model_dir
