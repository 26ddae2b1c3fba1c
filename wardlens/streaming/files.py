"""Streaming ingestion of complaint files from a landing directory.

A delivery is either a single ``NAME.csv`` file or a multipart ``NAME`` directory, which is picked
up once a ``NAME.ready`` marker appears next to it. The stream only discovers paths. Each delivery
is then loaded in full with a batch read, so results do not depend on micro-batch boundaries.
"""

import logging
from collections import defaultdict
from datetime import date
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    now,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from wardlens import schemas
from wardlens.functions.times import utc_date
from wardlens.operators.validation import (
    REQUIRED_CELLS,
    assess_lines,
    quality_report,
    valid_lines,
)
from wardlens.sources import csv_files, filesystem
from wardlens.sources.csv_files import CsvFile
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore
from wardlens.streaming.sinks import append_and_compact, start_store_sink

log = logging.getLogger(__name__)

STAGING = "staging"
QUALITY = "quality"
REJECTED_DELIVERIES = "refused_deliveries"
DELIVERIES_PER_BATCH = 1_000

_READY_MARKER = ".ready"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_RAW_COMPLAINTS_WITH_PATH = StructType(
    [*schemas.RAW_COMPLAINTS, StructField("file_path", StringType())]
)


def mark_ready(spark: SparkSession, delivery_dir: str) -> None:
    """Write the marker file that signals a multipart delivery is complete."""
    filesystem.create_text_file(
        spark, delivery_dir.rstrip("/") + _READY_MARKER, "ready\n"
    )


def stage_files(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    files_per_batch: int = DELIVERIES_PER_BATCH,
) -> StreamingQuery:
    """Validate each new delivery separately and append its valid rows to ``staging`` exactly once.

    Columns are matched by header name. If absent, ``line_no`` defaults to the row number within
    the delivery and ``file_date`` to the delivery's modification date. Each delivery gets a row
    in ``quality``, or in ``refused_deliveries`` if it is missing a required column.
    """
    landing_path = filesystem.qualify_path(spark, landing_dir)
    path_glob = (
        f"{filesystem.escape_glob(landing_path)}/*{{.csv,.csv.gz,{_READY_MARKER}}}"
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    files_df = spark.readStream.load(
        path_glob, "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    files_df = files_df.select("path", utc_date("modificationTime").alias("written_on"))

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        delivery_dates = {
            path.removesuffix(_READY_MARKER): day for path, day in batch_df.collect()
        }
        accepted, rejected = _validate_deliveries(store.spark, list(delivery_dates))
        for delivery, reason in rejected.items():
            log.warning("refused %s: %s", delivery, reason)
        if rejected:
            rejected_df = store.spark.createDataFrame(
                rejected.items(), "delivery string, reason string"
            )
            append_and_compact(store, REJECTED_DELIVERIES, rejected_df, "delivery")
        if accepted:
            _stage_deliveries(store, accepted, delivery_dates)

    return start_store_sink(
        files_df, process_batch, store_dir, checkpoint_dir, interval
    )


def _validate_deliveries(
    spark: SparkSession, deliveries: list[str]
) -> tuple[dict[str, list[CsvFile]], dict[str, str]]:
    """Return the files of each accepted delivery and the reason for each rejected one."""
    globs = {name: filesystem.escape_glob(name) for name in deliveries}
    files_by_delivery = {
        name: [] for name in deliveries if filesystem.exists(spark, globs[name])
    }
    files_by_path = {
        PurePosixPath(name): files for name, files in files_by_delivery.items()
    }
    for file in csv_files.list_files(
        spark, [globs[name] for name in files_by_delivery]
    ):
        path = PurePosixPath(file.path)
        next(
            files_by_path[prefix]
            for prefix in (path, *path.parents)
            if prefix in files_by_path
        ).append(file)

    rejected = {
        name: "there is no such folder"
        for name in deliveries
        if name not in files_by_delivery
    }
    for name, files in files_by_delivery.items():
        if reason := csv_files.refusal(
            files, _RAW_COMPLAINTS_WITH_PATH, REQUIRED_CELLS
        ):
            rejected[name] = reason
    return {
        name: files for name, files in files_by_delivery.items() if name not in rejected
    }, rejected


def _stage_deliveries(
    store: TableStore,
    deliveries: dict[str, list[CsvFile]],
    delivery_dates: dict[str, date],
) -> None:
    spark = store.spark
    origins_by_columns = defaultdict(list)
    for delivery_no, (name, files) in enumerate(deliveries.items()):
        for file in files:
            columns = frozenset(file.columns).intersection(schemas.RAW_COMPLAINTS.names)
            origins_by_columns[columns].append(
                (file, delivery_no, delivery_dates[name])
            )
    # Validate each column set separately, since the rules depend on which columns are present.
    assessed_dfs = [
        _read_and_validate_files(spark, origins)
        for origins in origins_by_columns.values() or [[]]
    ]
    assessed_df = materialize(reduce(DataFrame.unionByName, assessed_dfs), "assessed")

    valid_df = valid_lines(assessed_df).select(*schemas.RAW_COMPLAINTS.names)
    append_and_compact(
        store, STAGING, valid_df.withColumn("staged_at", now()), "complaint_id"
    )
    deliveries_df = spark.createDataFrame(
        enumerate(deliveries), "delivery_no int, delivery string"
    )
    quality_df = deliveries_df.join(
        quality_report(assessed_df, ["delivery_no"]), "delivery_no", "left"
    )
    append_and_compact(
        store, QUALITY, quality_df.drop("delivery_no").fillna(0), "delivery"
    )


def _read_and_validate_files(
    spark: SparkSession, origins: list[tuple[CsvFile, int, date]]
) -> DataFrame:
    """Read and validate files with the same columns, adding ``delivery_no`` and ``outcome``."""
    files = [file for file, _, _ in origins]
    source_columns = files[0].columns if files else []
    lines_df = csv_files.read_files(
        spark, files, _RAW_COMPLAINTS_WITH_PATH, REQUIRED_CELLS, once=True
    )

    # Both broadcast tables are small: at most one row per file in this batch.
    lines_df = lines_df.join(
        broadcast(_map_origins_to_uris(lines_df, origins)), "file_path"
    )
    if "file_date" not in source_columns:
        lines_df = lines_df.withColumn("file_date", col("written_on"))
    if "line_no" not in source_columns:
        line_offsets_df = lines_df.groupBy("delivery_no").agg(
            (F.min("line_no") - 1).alias("before")
        )
        lines_df = lines_df.join(broadcast(line_offsets_df), "delivery_no")
        lines_df = lines_df.withColumn("line_no", col("line_no") - col("before"))
    assessed_df = assess_lines(lines_df, per=["delivery_no"])
    return assessed_df.select("delivery_no", *schemas.RAW_COMPLAINTS.names, "outcome")


def _map_origins_to_uris(
    lines_df: DataFrame, origins: list[tuple[CsvFile, int, date]]
) -> DataFrame:
    """Build a lookup from each ``file_path`` in ``lines_df`` to its delivery number and date."""
    origins_df = lines_df.sparkSession.createDataFrame(
        [
            (str(PurePosixPath(file.path)), delivery_no, day)
            for file, delivery_no, day in origins
        ],
        "path string, delivery_no int, written_on date",
    )
    # Scans report file paths as URIs, where "+" is literal and must not be decoded as a space.
    decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    uris_df = materialize(lines_df.select("file_path").distinct(), "files")
    normalized_df = uris_df.withColumn("path", regexp_replace(decoded_path, "/+", "/"))
    return materialize(normalized_df.join(origins_df, "path").drop("path"), "origins")
