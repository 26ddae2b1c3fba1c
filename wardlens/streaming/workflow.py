"""Streaming jobs that track current complaint state and alert on missed resolution targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from wardlens import domain
from wardlens.functions.times import add_days
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.requests import (
    STATE_COLUMNS,
    changed_complaints,
    replay_changes,
    get_distinct_requests,
)
from wardlens.sources.operational import creation_month
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore
from wardlens.streaming.sinks import (
    append_and_compact,
    filter_by_batch_keys,
    start_store_sink,
)

CURRENT_STATE = "current_state"
ALERTS = "alerts"

_NOT_YET_DUE = "not_yet_due"


def track_changes(
    request_log_df: DataFrame,
    complaints: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply change requests to stored complaints and upsert the results into ``current_state``.

    The stream must be ordered by ``request_id``. Duplicates of applied requests are skipped
    because their ID is at most the complaint's ``last_request_id``. Duplicates of rejected
    requests are either skipped the same way or checked against the same state and rejected again.
    """
    initial_state_df = complaints.select("complaint_id", "created_at", *STATE_COLUMNS)

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        changes_df = materialize(get_distinct_requests(batch_df, "PATCH"), "changes")
        state_df = filter_by_batch_keys(initial_state_df, changes_df, "complaint_id")
        if CURRENT_STATE in store:
            tracked_df = filter_by_batch_keys(
                store.read(CURRENT_STATE), changes_df, "complaint_id"
            )
            tracked_df = materialize(tracked_df, "state")
            last_applied_df = tracked_df.select("complaint_id", "last_request_id")
            changes_df = skew_aware_join(
                changes_df,
                last_applied_df,
                "complaint_id",
                "left",
                spread_by="request_id",
            )
            is_duplicate = col("request_id") <= col("last_request_id")
            changes_df = changes_df.filter(~is_duplicate.eqNullSafe(True)).drop(
                "last_request_id"
            )
            untracked_df = state_df.join(tracked_df, "complaint_id", "anti")
            state_df = untracked_df.unionByName(tracked_df.drop("last_request_id"))
        state_df = materialize(state_df, "state")
        updated_df = materialize(
            changed_complaints(state_df, replay_changes(changes_df, state_df)),
            "changed",
        )
        store.upsert(CURRENT_STATE, updated_df, "complaint_id", creation_month())

    return start_store_sink(
        request_log_df, process_batch, store_dir, checkpoint_dir, interval
    )


def raise_alerts(
    complaints: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    target_days: float = domain.TARGET_RESOLUTION_DAYS,
) -> StreamingQuery:
    """Append a row to ``alerts`` for each streamed complaint that misses its resolution target.

    Resolved complaints are checked for ``resolved_late`` once, on arrival. Unresolved complaints
    stay pending until event time (the latest ``created_at`` seen) passes their due time, then
    become ``overdue``. Event time is persisted in the store because a watermark would drop late
    complaints and has only millisecond precision.
    """
    with_due_at_df = complaints.withColumn(
        "due_at", add_days("created_at", target_days)
    )
    is_unresolved = col("status").isin(*domain.UNRESOLVED_STATUSES)
    is_resolved_late = col("resolved_at") > col("due_at")
    alert_kind = (
        when(is_unresolved, "overdue")
        .when(is_resolved_late, "resolved_late")
        .alias("kind")
    )
    candidates_df = with_due_at_df.select(
        "complaint_id", "department_id", "due_at", alert_kind, "created_at"
    )

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        batch_df = materialize(batch_df, "cases")
        max_event_time = greatest(
            F.max(unix_micros("created_at")), lit(store.marks.get("clock"))
        )
        event_time_micros = store.marks["clock"] = batch_df.agg(max_event_time).first()[
            0
        ]
        pending_df = batch_df.dropna(subset="kind").drop("created_at")
        if _NOT_YET_DUE in store:
            pending_df = pending_df.unionByName(store.read(_NOT_YET_DUE))
        is_due = (col("kind") == "resolved_late") | (
            unix_micros("due_at") < lit(event_time_micros)
        )
        append_and_compact(store, ALERTS, pending_df.filter(is_due), "complaint_id")
        store.replace(_NOT_YET_DUE, pending_df.filter(~is_due))

    return start_store_sink(
        candidates_df, process_batch, store_dir, checkpoint_dir, interval
    )
