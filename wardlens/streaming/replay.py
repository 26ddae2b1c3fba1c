"""Replay a stored log through a streaming job, for backfills or testing on historical data."""

import math
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlens.session import get_shuffle_partitions
from wardlens.sources import filesystem
from wardlens.sources.scratch import new_scratch_path
from wardlens.streaming.topics import ROWS_PER_BATCH, read_parquet_stream

_MIN_ROWS_PER_FILE = 5_000


def replay(
    log_df: DataFrame,
    order_by: Sequence[str],
    start_job: Callable[[DataFrame, str, str], StreamingQuery],
    rows_per_batch: int = ROWS_PER_BATCH,
) -> str:
    """Run a streaming job over an entire log and return its output directory.

    ``start_job`` takes the stream, an output directory and a checkpoint directory. The log is
    range-partitioned once on ``order_by``, then replayed in order as two or more batches of up to
    roughly ``rows_per_batch`` rows. The job restarts from its checkpoint for each batch.
    """
    spark = log_df.sparkSession
    row_count = log_df.count()
    work_dir = new_scratch_path(spark, "replay")
    num_batches = max(math.ceil(row_count / rows_per_batch), 2)
    files_per_batch = min(
        row_count // num_batches // _MIN_ROWS_PER_FILE + 1,
        get_shuffle_partitions(spark),
    )
    log_df.repartitionByRange(num_batches * files_per_batch, *order_by).write.parquet(
        f"{work_dir}/log"
    )

    file_names = filesystem.list_names(spark, f"{work_dir}/log")
    part_files = [name for name in file_names if name.startswith("part-")]
    for batch_files in batched(
        sorted(part_files, key=lambda name: int(name.split("-")[1])), files_per_batch
    ):
        for name in batch_files:
            filesystem.move_to_folder(
                spark, f"{work_dir}/log/{name}", f"{work_dir}/topic"
            )
        stream_df = read_parquet_stream(
            spark, f"{work_dir}/topic", log_df.schema, files_per_batch=files_per_batch
        )
        start_job(
            stream_df, f"{work_dir}/output", f"{work_dir}/checkpoint"
        ).awaitTermination()
    return f"{work_dir}/output"
