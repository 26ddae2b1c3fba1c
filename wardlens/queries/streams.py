"""Streaming queries, each run by replaying a stored log in place of its live source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens import schemas
from wardlens.models.tasks import LINEAR_TASKS
from wardlens.operators.events import (
    EVENT_FIELDS,
    decode_events,
    encode_events,
    reconcile,
)
from wardlens.operators.requests import STATE_COLUMNS
from wardlens.queries.inputs import fit_and_save_models
from wardlens.sources import filesystem
from wardlens.sources.csv_files import append_daily_files
from wardlens.sources.operational import Operational
from wardlens.sources.parquet import read_table
from wardlens.sources.scratch import new_scratch_path
from wardlens.sources.store import TableStore
from wardlens.streaming import events, files, scoring, topics, workflow
from wardlens.streaming.replay import replay


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored complaint to a file-based topic and return the decoded messages."""
    topic_dir = new_scratch_path(spark, "topic")
    topics.publish_to_folder(
        encode_events(Operational.from_folder(spark, data_dir)), topic_dir
    )
    decoded = decode_events(
        spark.read.schema(schemas.COMPLAINT_EVENTS).parquet(topic_dir)
    )
    return decoded.select(
        *EVENT_FIELDS, col("timestamp").alias("epoch_seconds"), "payload"
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real-time staging table, which holds the first valid event per complaint."""
    output_dir = replay(
        _read_messages(spark, data_dir), ["log_offset"], events.stage_events
    )
    return (
        TableStore(spark, output_dir).read(events.REALTIME_STAGING).drop("log_offset")
    )


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table of invalid messages and their rejection reasons."""
    output_dir = replay(
        _read_messages(spark, data_dir), ["log_offset"], events.keep_rejects
    )
    return TableStore(spark, output_dir).read(events.DEAD_LETTERS)


def stream_ward_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running counts of new and urgent complaints per ward and day."""
    output_dir = replay(
        _read_messages(spark, data_dir), ["log_offset"], events.count_by_ward_and_day
    )
    return TableStore(spark, output_dir).read(events.WARD_DAILY_COUNTS)


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, keeping only the last day's IDs in state."""
    order_columns = ["logged_at", "log_offset"]
    output_dir = replay(
        _read_messages(spark, data_dir), order_columns, events.deduplicate_recent
    )
    return spark.read.parquet(output_dir)


def realtime_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streamed complaints with stored ones, flagging missing or mismatched records."""
    return reconcile(
        stream_ingest(spark, data_dir), Operational.from_folder(spark, data_dir)
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily files, validating each independently, and return the staging table."""
    work_dir = new_scratch_path(spark, "landing")
    landing_dir = f"{work_dir}/landing"
    output_dir = f"{work_dir}/output"
    checkpoint_dir = f"{work_dir}/checkpoint"
    append_daily_files(read_table(spark, data_dir, "raw_complaints"), landing_dir)
    partitions = [
        name
        for name in filesystem.list_names(spark, landing_dir)
        if name.startswith("day=")
    ]
    for batch in (partitions[::2], partitions[1::2]):
        for partition in batch:
            files.mark_ready(spark, f"{landing_dir}/{partition}")
        files.stage_files(
            spark, landing_dir, output_dir, checkpoint_dir
        ).awaitTermination()
    staging = TableStore(spark, output_dir).read(files.STAGING)
    return staging.select("file_date", "line_no", *schemas.COMPLAINT_DATA_COLUMNS)


def stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the complaints updated by the request stream."""
    complaints = read_table(spark, data_dir, "complaints")
    output_dir = replay(
        read_table(spark, data_dir, "complaint_requests"),
        ["request_id"],
        lambda stream, *dirs: workflow.track_changes(stream, complaints, *dirs),
    )
    state = TableStore(spark, output_dir).read(workflow.CURRENT_STATE)
    return state.select("complaint_id", *STATE_COLUMNS, "last_request_id")


def stream_sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay complaints in ID order and return the SLA breach alerts."""
    complaints = read_table(spark, data_dir, "complaints").drop("description")
    output_dir = replay(complaints, ["complaint_id"], workflow.raise_alerts)
    return TableStore(spark, output_dir).read(workflow.ALERTS)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of prediction requests with saved models and return the results."""
    model_dir = fit_and_save_models(spark, data_dir, LINEAR_TASKS)
    output_dir = replay(
        read_table(spark, data_dir, "prediction_requests"),
        ["request_id"],
        lambda stream, *dirs: scoring.score_requests(stream, model_dir, *dirs),
    )
    return spark.read.parquet(output_dir)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaint_events")
