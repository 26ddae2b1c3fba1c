"""Command-line interface: ``python -m wardlens COMMAND``.

Each command is a function whose first parameter is a SparkSession. The remaining parameters become
positional arguments, or options if they have a default. The return value is printed as JSON.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from wardlens import queries, schemas
from wardlens.models.candidates import MOST_CLASSIFIER_ROWS
from wardlens.models.scoring import Scorer
from wardlens.models.tasks import TASKS
from wardlens.operators import priority
from wardlens.operators.checks import check_warehouse
from wardlens.operators.events import encode_events
from wardlens.operators.predictions import PREDICTED_COLUMNS
from wardlens.plans import (
    dashboard,
    deliveries,
    hotspots,
    learning,
    operations,
    warehouse,
)
from wardlens.plans.daily import DailyRun
from wardlens.session import build_session
from wardlens.sources.database import Database
from wardlens.sources.operational import Operational, adopt_operational, creation_month
from wardlens.sources.parquet import write_parquet
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.store import TableStore
from wardlens.streaming import events, files, scoring, topics, workflow

_CONSUMERS = {
    "stage": events.stage_events,
    "rejects": events.keep_rejects,
    "count": events.count_by_ward_and_day,
    "deduplicate": events.deduplicate_recent,
}


def ingest(
    spark: SparkSession, delivery: str, staging: str, quarantine: str | None = None
):
    """Validate complaint CSV files and append the valid rows to a staging table."""
    return deliveries.ingest_delivery(spark, delivery, staging, quarantine)


def ingest_into_database(
    spark: SparkSession,
    delivery: str,
    url: str,
    table: str = "staging_complaints",
    properties_json: str | None = None,
):
    """Validate complaint CSV files and atomically append the valid rows to a JDBC table."""
    return deliveries.ingest_into_database(
        spark, delivery, _load_database_config(url, properties_json), table
    )


def handle_requests(spark: SparkSession, request_log: str, store_dir: str):
    """Process a Parquet log of submissions, updates and lookups in order."""
    requests_df = spark.read.schema(schemas.COMPLAINT_REQUESTS).parquet(request_log)
    return operations.serve_requests(requests_df, store_dir)


def extract(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    output_dir: str,
    properties_json: str | None = None,
):
    """Copy a JDBC table to Parquet. Supply credentials in a local JSON properties file."""
    return operations.extract_table(
        spark, _load_database_config(url, properties_json), table, key, output_dir
    )


def refresh(
    spark: SparkSession,
    store_dir: str,
    warehouse_dir: str,
    predictions: str | None = None,
):
    """Insert new complaints into the star schema and merge prediction files."""
    predictions_df = warehouse.read_prediction_files(spark, predictions)
    return warehouse.refresh_warehouse(
        _source(spark, store_dir), warehouse_dir, predictions_df
    )


def sync(spark: SparkSession, store_dir: str, warehouse_dir: str):
    """Upsert new and changed complaints into the star schema."""
    return warehouse.sync_warehouse(_source(spark, store_dir), warehouse_dir)


def check(
    spark: SparkSession,
    store_dir: str,
    warehouse_dir: str,
    predictions: str | None = None,
):
    """Check a warehouse's row counts, nulls and referential integrity against its source."""
    predictions_df = warehouse.read_prediction_files(spark, predictions)
    tables = warehouse.read_warehouse(spark, warehouse_dir)
    checks_df = check_warehouse(tables, _source(spark, store_dir), predictions_df)
    return [row.asDict() for row in checks_df.collect()]


def priorities(
    spark: SparkSession, warehouse_dir: str, limit: int = 10, fractional: bool = False
):
    """Rank wards by priority and report the weights and factors used in the scores."""
    facts_df = warehouse.read_warehouse(spark, warehouse_dir).flat_facts()
    ranked_df = priority.leading_wards(facts_df, limit, fractional=fractional)
    return {
        "weights": priority.WARD_WEIGHTS,
        "rankings": [r.asDict() for r in ranked_df.collect()],
    }


def report(
    spark: SparkSession,
    name: str,
    warehouse_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
    ward_code: str | None = None,
):
    """Run a named warehouse report and preview the result or write it to Parquet.

    Ranking reports accept a limit, and ward_summary accepts a ward code.
    """
    tables = warehouse.read_warehouse(spark, warehouse_dir)
    report_df = dashboard.run_report(name, tables, limit=limit, ward_code=ward_code)
    return _show_or_write(report_df, output_dir)


def export_dashboard(
    spark: SparkSession,
    store_dir: str,
    warehouse_dir: str,
    output_dir: str,
    limit: int = 10,
    ward_code: str | None = None,
):
    """Overwrite the nine dashboard tables."""
    complaints_df = _source(spark, store_dir).complaints
    return dashboard.publish_dashboard(
        complaints_df, warehouse_dir, output_dir, limit, ward_code
    )


def sql(
    spark: SparkSession,
    warehouse_dir: str,
    statement: str,
    parameters_json: str = "{}",
    output_dir: str | None = None,
):
    """Run SQL on warehouse tables and views, binding ``:name`` parameters from a JSON object."""
    dashboard.register_views(warehouse.read_warehouse(spark, warehouse_dir))
    return _show_or_write(
        spark.sql(statement, args=json.loads(parameters_json)), output_dir
    )


def daily(
    spark: SparkSession,
    delivery: str,
    store_dir: str,
    warehouse_dir: str,
    metrics_dir: str,
    run_dir: str,
    predictions: str | None = None,
):
    """Run or resume the daily pipeline, from ingestion to the metric tables."""
    directories = store_dir, warehouse_dir, metrics_dir, run_dir
    return DailyRun(spark, delivery, *directories, predictions).run()


def train(
    spark: SparkSession,
    task: Literal["severity", "resolution_time"],
    features: str,
    model_dir: str,
    forest_depth: int | None = None,
    most_classifier_rows: int = MOST_CLASSIFIER_ROWS,
):
    """Train a task's candidate models on the feature CSV and save the best one."""
    spec = next(t for t in TASKS if t.name == task)
    spec = spec.tuned(
        forest_depth=forest_depth, most_classifier_rows=most_classifier_rows
    )
    trial = learning.train_model(
        spec, learning.read_features(spark, features), model_dir
    )
    return {"chosen_model": trial.chosen, "scores": trial.scores}


def evaluate(
    spark: SparkSession,
    features: str,
    output_dir: str,
    forest_depth: int | None = None,
    most_classifier_rows: int = MOST_CLASSIFIER_ROWS,
):
    """Compare each candidate model with a naive baseline and write the metrics as JSON."""
    params = {
        "forest_depth": forest_depth,
        "most_classifier_rows": most_classifier_rows,
    }
    df = learning.read_features(spark, features)
    tasks = [task.tuned(**params) for task in TASKS]
    metrics_df = learning.evaluate_models(df, output_dir, features, tasks)
    return [row.asDict() for row in metrics_df.collect()]


def predict(spark: SparkSession, features: str, model_dir: str, output_dir: str):
    """Score the feature CSV with the saved models and write the prediction CSV."""
    features_df = learning.read_features(spark, features)
    return learning.predict_batch(features_df, model_dir, output_dir).count()


def answer(spark: SparkSession, requests: str, model_dir: str, output_dir: str):
    """Score a Parquet table of requests, falling back to fixed rules if a model is missing."""
    requests_df = spark.read.schema(schemas.PREDICTION_REQUESTS).parquet(requests)
    predictions_df = Scorer.load(spark, model_dir).answer_requests(requests_df)
    output_df = predictions_df.select("request_id", "route", *PREDICTED_COLUMNS)
    return write_parquet(output_df, output_dir).count()


def publish(
    spark: SparkSession, store_dir: str, topic: str, servers: str | None = None
):
    """Publish stored complaints to a Kafka topic, or to a directory if no servers are given."""
    payloads_df = encode_events(_source(spark, store_dir))
    if servers:
        topics.publish_to_kafka(payloads_df, servers, topic)
    else:
        topics.publish_to_folder(payloads_df, topic)


def consume(
    spark: SparkSession,
    job: Literal["stage", "rejects", "count", "deduplicate"],
    topic: str,
    output_dir: str,
    checkpoint_dir: str,
    servers: str | None = None,
    interval: str | None = None,
):
    """Consume complaint events from a Kafka topic, or from a directory if no servers are given."""
    if servers:
        messages_df = topics.read_kafka(spark, servers, topic)
    else:
        messages_df = topics.read_parquet_stream(spark, topic, schemas.COMPLAINT_EVENTS)
    _CONSUMERS[job](
        messages_df, output_dir, checkpoint_dir, interval
    ).awaitTermination()


def watch_files(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
):
    """Validate and stage complaint CSV files as they arrive in a directory."""
    files.stage_files(
        spark, folder, output_dir, checkpoint_dir, interval
    ).awaitTermination()


def watch_changes(
    spark: SparkSession,
    folder: str,
    store_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
):
    """Stream a request log from a directory and track the current state of each complaint."""
    log_df = topics.read_parquet_stream(spark, folder, schemas.COMPLAINT_REQUESTS)
    complaints_df = _source(spark, store_dir).complaints
    workflow.track_changes(
        log_df, complaints_df, output_dir, checkpoint_dir, interval
    ).awaitTermination()


def watch_targets(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
):
    """Stream complaints from a directory and alert on those that miss their resolution target."""
    complaints_df = topics.read_parquet_stream(spark, folder, schemas.COMPLAINTS)
    workflow.raise_alerts(
        complaints_df, output_dir, checkpoint_dir, interval
    ).awaitTermination()


def watch_requests(
    spark: SparkSession,
    folder: str,
    model_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
):
    """Score prediction requests as they arrive in a directory."""
    requests_df = topics.read_parquet_stream(spark, folder, schemas.PREDICTION_REQUESTS)
    stream = scoring.score_requests(
        requests_df, model_dir, output_dir, checkpoint_dir, interval
    )
    stream.awaitTermination()


def compact(spark: SparkSession, store_dir: str, table: str):
    """Compact a table's small files. Do not run while another job is writing to the table."""
    store = TableStore(spark, store_dir)
    df = store.read(table)
    row_count = store.replace(
        table, df, creation_month() if "created_at" in df.columns else None
    )
    store.publish()
    return {"rows": row_count, "folders": store.folders(table)}


def query(spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None):
    """Run a named query on a data directory and preview the result or write it to Parquet."""
    return _show_or_write(queries.get_query(name)(spark, data_dir), output_dir)


COMMANDS: dict[str, Callable[..., Any]] = {
    "adopt": adopt_operational,
    "seed": operations.seed_lookups,
    "load-reference": operations.load_reference_files,
    "ingest": ingest,
    "ingest-database": ingest_into_database,
    "transform": deliveries.transform_delivery,
    "load": operations.load_staging,
    "requests": handle_requests,
    "fetch": operations.fetch_complaint,
    "list": operations.list_complaints,
    "extract": extract,
    "refresh": refresh,
    "sync": sync,
    "merge-predictions": warehouse.merge_prediction_files,
    "check": check,
    "kpis": dashboard.refresh_kpis,
    "dashboard": export_dashboard,
    "priorities": priorities,
    "report": report,
    "sql": sql,
    "daily": daily,
    "hotspots": hotspots.detect_hotspots,
    "save-hotspots": hotspots.save_hotspots,
    "assign-hotspots": hotspots.assign_hotspots,
    "features": learning.build_features,
    "train": train,
    "evaluate": evaluate,
    "predict": predict,
    "answer": answer,
    "score": learning.score_into_warehouse,
    "publish": publish,
    "consume": consume,
    "watch-files": watch_files,
    "watch-changes": watch_changes,
    "watch-targets": watch_targets,
    "watch-requests": watch_requests,
    "compact": compact,
    "query": query,
}


def parse_command(argv: Sequence[str] | None = None) -> Callable[[SparkSession], Any]:
    """Parse the arguments and return a callable that runs the command with a SparkSession."""
    parser = argparse.ArgumentParser(prog="wardlens")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    kwargs = vars(parser.parse_args(argv))
    handler = COMMANDS[kwargs.pop("command")]
    return lambda spark: handler(spark, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    command = parse_command(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    with build_session() as spark, scratch_scope():
        result = command(spark)
    if result is not None:
        print(json.dumps(result, indent=2, ensure_ascii=False, default=str))


def _source(spark: SparkSession, store_dir: str) -> Operational:
    return Operational.from_store(TableStore(spark, store_dir))


def _load_database_config(url: str, properties_json: str | None) -> Database:
    return Database(
        url, json.loads(Path(properties_json).read_text()) if properties_json else {}
    )


def _show_or_write(df: DataFrame, output_dir: str | None) -> int | None:
    return write_parquet(df, output_dir).count() if output_dir else df.show(truncate=40)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    type_args = get_args(parameter.annotation) or [parameter.annotation]
    is_choice = get_origin(parameter.annotation) is Literal
    kwargs = {"choices": type_args} if is_choice else {"type": type_args[0]}
    if default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )
