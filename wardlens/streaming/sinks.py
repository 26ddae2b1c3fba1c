"""Streaming sinks with exactly-once semantics for each micro-batch.

Without an ``interval``, a query processes the available data and stops, which suits scheduled
jobs. With a trigger interval such as ``"30 seconds"``, it runs until stopped.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.sources import filesystem
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.store import TableStore

MOST_FOLDERS = 24

_KEY_RANGES = 32
_SLOTS_PER_SPAN = 4096


def start_parquet_sink(
    stream_df: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table using Spark's built-in file sink."""
    return _build_stream_writer(stream_df, checkpoint_dir, interval).start(
        table_dir, "parquet", queryName=name
    )


def start_store_sink(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, TableStore], None],
    store_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch to update a store's tables.

    The batch ID is committed atomically with the changes. When Spark replays a batch after a
    restart, either none of its writes are visible yet or it is already committed and is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        store = TableStore(spark, store_dir)
        last_batch_key = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        if batch_id > store.marks.get(last_batch_key, -1):
            with scratch_scope():
                process_batch(batch_df, store)
            store.marks[last_batch_key] = batch_id
            store.publish()

    return (
        _build_stream_writer(stream_df, checkpoint_dir, interval)
        .foreachBatch(commit_batch)
        .start()
    )


def append_and_compact(store: TableStore, name: str, rows: DataFrame, key: str) -> None:
    """Append a micro-batch, then compact the table if it exceeds ``MOST_FOLDERS`` directories.

    Compaction merges the smallest directories, stopping at the first that exceeds their combined
    size. Directory sizes therefore grow geometrically, so each row is rewritten only a few times.
    """
    store.append(name, rows)
    if len(store.folders(name)) > MOST_FOLDERS:
        dirs_by_size = sorted(
            (filesystem.size(store.spark, path), path) for path in store.folders(name)
        )
        dirs_to_merge, total_size = [], 0
        for size, directory in dirs_by_size:
            if len(dirs_to_merge) >= 2 and size > total_size:
                break
            dirs_to_merge.append(directory)
            total_size += size
        store.merge(name, dirs_to_merge, key)


def filter_by_batch_keys(table: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table with a materialized micro-batch on an integer key.

    Filtering on the batch's key ranges enables file skipping. The table is not shuffled if the
    batch is within the broadcast threshold.
    """
    return table.filter(build_key_range_filter(batch_df, key)).join(
        batch_df.select(key).distinct(), key, "semi"
    )


def build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate that covers all batch keys with a few ranges, split at the largest gaps.

    An outlier, such as a very old key, then adds only a narrow range to the scan instead of
    everything between it and the other keys.
    """
    min_key, max_key = (
        batch_df.select(agg_fn(key).cast("double")).scalar()
        for agg_fn in (F.min, F.max)
    )
    bucket = floor(try_divide(col(key) - min_key, max_key - min_key) * _SLOTS_PER_SPAN)
    buckets = batch_df.dropna(subset=key).withColumn("_slot", bucket).groupBy("_slot")
    bounds = sorted(row[1:] for row in buckets.agg(F.min(key), F.max(key)).collect())
    if not bounds:
        return lit(False)
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    slices = pairwise([0, *sorted(gap_indices[: _KEY_RANGES - 1]), len(bounds)])
    return reduce(
        or_,
        [
            col(key).between(bounds[start][0], bounds[end - 1][1])
            for start, end in slices
        ],
    )


def filter_new_rows(
    table: DataFrame | None, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return batch rows whose key is not in ``table``. The batch must be unique by ``key``."""
    if table is None:
        return batch_df
    batch_df = materialize(batch_df, "batch")
    return batch_df.join(
        filter_by_batch_keys(table.select(key), batch_df, key), key, "anti"
    )


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )
