"""Streaming consumers of the complaint topic, read via :mod:`wardlens.streaming.topics`."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, now, pmod, spark_partition_id, struct
from pyspark.sql.streaming import (
    StreamingQuery,
    StreamingQueryListener,
    StreamingQueryManager,
)

from wardlens.operators.events import (
    EVENT_FIELDS,
    apply_count_deltas,
    decode_events,
    event_date,
    valid_events,
)
from wardlens.operators.keys import keep_first
from wardlens.session import run_concurrently
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore
from wardlens.streaming.sinks import (
    append_and_compact,
    filter_new_rows,
    filter_by_batch_keys,
    start_store_sink,
    start_parquet_sink,
)

log = logging.getLogger(__name__)

REALTIME_STAGING = "realtime_staging"
DEAD_LETTERS = "dead_letters"
WARD_DAILY_COUNTS = "ward_daily_counts"

_COUNTED_EVENTS = "counted_events"
_REJECTED_OFFSETS = "rejected_offsets"
_SALT_BUCKETS = 1024


def stage_events(
    messages: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the earliest valid event for each complaint into ``realtime_staging``.

    Events are ordered by offset, so an out-of-order event replaces a row with a higher offset.
    Deduplicating against the table handles arbitrarily late duplicates, with no streaming state
    to expire or grow. Invalid messages are counted once, by reason, in the log and ``store.marks``.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        decoded_df = materialize(
            batch_df.select("log_offset", "reason", *EVENT_FIELDS), "decoded"
        )
        valid_df = valid_events(decoded_df).withColumn("received_at", now())
        run_concurrently(
            store.spark,
            lambda: _upsert_earliest_events(store, REALTIME_STAGING, valid_df),
            lambda: _update_reject_counts(store, decoded_df),
        )

    return start_store_sink(
        decode_events(messages), process_batch, store_dir, checkpoint_dir, interval
    )


def keep_rejects(
    messages: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each invalid message to ``dead_letters`` once, with its raw payload and reason."""
    invalid_df = decode_events(messages).dropna(subset="reason")
    rejects_df = invalid_df.select("log_offset", "reason", "payload")

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        new_rejects_df = filter_new_rows(
            store.get(DEAD_LETTERS), batch_df.distinct(), "log_offset"
        )
        append_and_compact(store, DEAD_LETTERS, new_rejects_df, "log_offset")

    return start_store_sink(
        rejects_df, process_batch, store_dir, checkpoint_dir, interval
    )


def count_by_ward_and_day(
    messages: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``ward_daily_counts``, counting each complaint once by event date.

    Counts accumulate in the table because a watermark would drop events that arrive weeks late.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        events_df = valid_events(batch_df).select(
            "log_offset", *EVENT_FIELDS, event_date()
        )
        upserted_df, replaced_df = _upsert_earliest_events(
            store, _COUNTED_EVENTS, events_df.drop("category")
        )
        counts_df = apply_count_deltas(
            store.get(WARD_DAILY_COUNTS), upserted_df, replaced_df
        )
        store.replace(WARD_DAILY_COUNTS, counts_df)

    return start_store_sink(
        decode_events(messages), process_batch, store_dir, checkpoint_dir, interval
    )


def deduplicate_recent(
    messages: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    memory: str = "24 hours",
) -> StreamingQuery:
    """Append valid events to a Parquet table, deduplicating by complaint ID within a watermark.

    ``memory`` is the watermark delay. State is bounded by the IDs in that window plus two
    micro-batches. The trade-off is that an ID that recurs later gets another row, and messages
    more than ``memory`` late are dropped and counted in the log. ``stage_events`` has neither
    limitation. A salted first pass keeps a hot ID or repeated message from overloading one task.
    """
    events_df = valid_events(decode_events(messages)).select(
        "log_offset", "logged_at", *EVENT_FIELDS
    )
    salted_df = events_df.withColumn(
        "_salt", pmod(F.hash("log_offset", spark_partition_id()), _SALT_BUCKETS)
    )
    deduplicated_df = (
        salted_df.withWatermark("logged_at", memory)
        .dropDuplicatesWithinWatermark(["complaint_id", "_salt"])
        .dropDuplicatesWithinWatermark(["complaint_id"])
        .drop("_salt")
    )
    query_name = f"deduplicate into {table_dir}"
    streams = messages.sparkSession.streams
    streams.addListener(_LateMessageListener(streams, query_name))
    return start_parquet_sink(
        deduplicated_df, table_dir, checkpoint_dir, interval, query_name
    )


class _LateMessageListener(StreamingQueryListener):
    """Logs a warning when the named query's watermark drops late messages."""

    def __init__(self, streams: StreamingQueryManager, name: str):
        self._streams = streams
        self._name = name
        self._run_id = None

    def onQueryStarted(self, event) -> None:
        if event.name == self._name and self._run_id is None:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        dropped_count = sum(
            op.numRowsDroppedByWatermark for op in event.progress.stateOperators
        )
        if dropped_count and event.progress.runId == self._run_id:
            log.warning(
                "%s: dropped %d messages that came too late", self._name, dropped_count
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self._streams.removeListener(self)


def _upsert_earliest_events(
    store: TableStore, name: str, events_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the lowest-offset event for each complaint into the table ``name``.

    Returns the upserted events and the existing rows they replaced.
    """
    key = "complaint_id"
    earliest_df = materialize(keep_first(events_df, [key], ["log_offset"]), "events")
    if name not in store:
        append_and_compact(store, name, earliest_df, key)
        return earliest_df, earliest_df.limit(0)

    existing_df = filter_by_batch_keys(store.read(name), earliest_df, key).select(
        key, struct("*").alias("held")
    )
    is_new = col("held").isNull()
    should_upsert = is_new | (col("log_offset") < col("held.log_offset"))
    upserts_df = materialize(
        earliest_df.join(existing_df, key, "left").filter(should_upsert), "winners"
    )
    updates_df = upserts_df.filter(~is_new)
    if not updates_df.isEmpty():
        store.upsert(name, updates_df.select(*events_df.columns), key)
    append_and_compact(
        store, name, upserts_df.filter(is_new).select(*events_df.columns), key
    )
    return upserts_df, updates_df.select("held.*")


def _update_reject_counts(store: TableStore, decoded_df: DataFrame) -> None:
    rejects_df = (
        decoded_df.dropna(subset="reason").select("log_offset", "reason").distinct()
    )
    new_rejects_df = filter_new_rows(
        store.get(_REJECTED_OFFSETS), rejects_df, "log_offset"
    )
    append_and_compact(
        store, _REJECTED_OFFSETS, new_rejects_df.select("log_offset"), "log_offset"
    )
    totals = store.marks.setdefault("rejected", {})
    for reason, count in new_rejects_df.groupBy("reason").count().collect():
        log.warning("dropped %d messages: %s", count, reason)
        totals[reason] = totals.get(reason, 0) + count
