"""Batch processing of complaint service requests: submit, update, look up and list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    max_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from wardlens import domain, schemas
from wardlens.functions.labels import first_matching_label
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.keys import with_surrogate_keys
from wardlens.operators.running import running_max, with_running_aggregates, with_rank
from wardlens.sources.operational import Operational
from wardlens.sources.scratch import materialize

MAX_PAGE_SIZE = 200

# Complaint fields exposed in responses; the reporter is omitted for privacy.
RESPONSE_COLUMNS = [
    "category_id",
    "location_id",
    "department_id",
    "description",
    "severity",
    "status",
    "is_synthetic",
    "created_at",
    "resolved_at",
]
STATE_COLUMNS = ["status", "severity", "resolved_at"]

_BODY_COLUMNS_BY_VERB = {
    "POST": [
        "received_at",
        "user_id",
        "category_id",
        "location_id",
        "description",
        "is_synthetic",
    ],
    "PATCH": ["received_at", "user_id", "complaint_id", "status", "severity", "note"],
    "GET": ["complaint_id"],
}
# Pages ending within this many rows use a top-k query, whose final stage runs in a single task.
_MAX_TOP_K = 100_000


def get_distinct_requests(log: DataFrame, verb: str) -> DataFrame:
    """Filter requests by HTTP verb and deduplicate them, since log delivery is at-least-once."""
    return (
        log.filter(col("verb") == verb)
        .select("request_id", *_BODY_COLUMNS_BY_VERB[verb])
        .distinct()
    )


def validate_submissions(submissions: DataFrame, source: Operational) -> DataFrame:
    """Return each submission's ``outcome``, with the new complaint's fields if ``created``."""
    joined = submissions
    for key, table in [
        ("location_id", source.locations),
        ("category_id", source.categories),
    ]:
        known_keys = table.select(key, lit(True).alias(f"known_{key}"))
        joined = skew_aware_join(
            joined,
            known_keys,
            key,
            "left",
            spread_by="request_id",
            sample_from=submissions,
        )
    too_long = length("description") > domain.MAX_DESCRIPTION_LENGTH
    outcome = first_matching_label(
        {
            "bad_body": col("category_id").isNull()
            | col("location_id").isNull()
            | too_long,
            "unknown_category": col("known_category_id").isNull(),
            "unknown_location": col("known_location_id").isNull(),
            "created": lit(True),
        }
    )
    validated = materialize(joined.withColumn("outcome", outcome), "submissions")

    is_created = col("outcome") == "created"
    keyed = with_surrogate_keys(
        validated.filter(is_created), "request_id", "complaint_id", source.complaints
    )
    created = keyed.select(
        "request_id",
        "outcome",
        "complaint_id",
        col("user_id").alias("citizen_id"),
        "category_id",
        "location_id",
        "description",
        coalesce("is_synthetic", lit(False)).alias("is_synthetic"),
        lit("OPEN").alias("status"),
        col("received_at").alias("created_at"),
    )
    rejected = validated.filter(~is_created).select("request_id", "outcome")
    return created.unionByName(rejected, allowMissingColumns=True)


def created_complaints(validated: DataFrame) -> DataFrame:
    """Convert accepted submissions to complaints with no severity, department or resolution time.

    ``created_by`` holds the id of the originating request.
    """
    missing_fields = [
        field for field in schemas.COMPLAINTS if field.name not in validated.columns
    ]
    created = validated.filter(col("outcome") == "created")
    padded = created.withColumns(
        {f.name: lit(None).cast(f.dataType) for f in missing_fields}
    )
    return padded.select(
        *schemas.COMPLAINTS.names, col("request_id").alias("created_by")
    )


def replay_changes(changes: DataFrame, complaints: DataFrame) -> DataFrame:
    """Replay changes against the stored statuses in ``request_id`` order and return the audit log.

    A closed complaint cannot be set to OPEN, so rejection depends on earlier requests. This needs
    no sequential fold: every other status is always accepted and OPEN never replaces CLOSED, so a
    complaint is closed if and only if the last requested status *other than OPEN* was CLOSED. Two
    running maxima determine every outcome, regardless of the number of requests per complaint.

    A complaint with a ``created_by`` request id is treated as unknown by earlier requests.
    """
    status = col("status")
    stored_status = col("stored_status")
    is_unknown = stored_status.isNull()
    has_bad_label = ~status.isin(*domain.STATUSES) | ~col("severity").isin(
        *domain.SEVERITIES
    )
    sets_status = status.isNotNull() & ~has_bad_label.eqNullSafe(True) & ~is_unknown
    status_update = struct("request_id", "status")

    created_by = (
        col("created_by")
        if "created_by" in complaints.columns
        else lit(None).cast("long")
    )
    initial_state = complaints.select(
        "complaint_id", status.alias("stored_status"), created_by.alias("origin")
    )
    joined = skew_aware_join(
        changes, initial_state, "complaint_id", "left", spread_by="request_id"
    )
    predates_creation = col("request_id") < col("origin")
    joined = joined.withColumn(
        "stored_status", when(predates_creation, None).otherwise(stored_status)
    )
    history = with_running_aggregates(
        materialize(joined, "changes"),
        ["complaint_id"],
        ["request_id"],
        last_sent=running_max(when(sets_status, status_update)),
        last_not_open=running_max(
            when(sets_status & (status != "OPEN"), status_update)
        ),
    )

    is_closed = coalesce("last_not_open.status", "stored_status") == "CLOSED"
    outcome = first_matching_label(
        {
            "bad_label": has_bad_label,
            "unknown_complaint": is_unknown,
            "reopen_closed": is_closed & (status == "OPEN"),
            "applied": lit(True),
        }
    )
    old_status = (
        when(is_unknown, None)
        .when(is_closed, "CLOSED")
        .otherwise(coalesce("last_sent.status", "stored_status"))
    )
    validated = history.withColumns({"outcome": outcome, "old_status": old_status})
    is_applied = col("outcome") == "applied"
    return validated.select(
        "request_id",
        "complaint_id",
        col("user_id").alias("updated_by"),
        "outcome",
        "old_status",
        coalesce(when(is_applied, status), "old_status").alias("new_status"),
        "note",
        col("received_at").alias("created_at"),
        when(is_applied, col("severity")).alias("new_severity"),
        *changes.drop("request_id", *_BODY_COLUMNS_BY_VERB["PATCH"]).columns,
    )


def replay_requests(log: DataFrame, complaints: DataFrame) -> DataFrame:
    """Replay changes and lookups together via :func:`replay_changes`, retaining each ``verb``.

    A lookup is replayed as a no-op change.
    """
    changes, lookups = (
        get_distinct_requests(log, verb).withColumn("verb", lit(verb))
        for verb in ("PATCH", "GET")
    )
    replayed = replay_changes(
        changes.unionByName(lookups, allowMissingColumns=True), complaints
    )
    is_found = (col("verb") == "GET") & (col("outcome") == "applied")
    return replayed.withColumn(
        "outcome", when(is_found, "found").otherwise(col("outcome"))
    )


def build_responses(
    submitted: DataFrame, replayed: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Return each request's ``outcome`` and, on success, the complaint's state right after it.

    ``complaints`` must hold each complaint's state before the first ``replayed`` request.
    """
    updates = {"severity": col("new_severity"), "resolved_at": _resolution_timestamp()}
    versioned = {
        name: struct("request_id", expr.alias("value"))
        for name, expr in updates.items()
    }
    latest = {
        f"earlier_{n}": running_max(when(updates[n].isNotNull(), versioned[n]))
        for n in updates
    }
    is_success = col("outcome").isin("applied", "found")
    accepted = replayed.filter(is_success)
    history = with_running_aggregates(
        accepted, ["complaint_id"], ["request_id"], **latest
    )
    forward_filled = {
        name: coalesce(updates[name], f"earlier_{name}.value") for name in updates
    }
    state = struct(
        col("new_status").alias("status"),
        *[v.alias(n) for n, v in forward_filled.items()],
    )

    request_columns = ["request_id", "verb", "outcome", "complaint_id"]
    states = history.select(*request_columns, state.alias("state"))
    snapshots = skew_aware_join(
        states, complaints, "complaint_id", spread_by="request_id", sample_from=replayed
    )
    snapshots = snapshots.withColumns(
        {name: coalesce(f"state.{name}", name) for name in STATE_COLUMNS}
    )
    posts = submitted.withColumn("verb", lit("POST"))
    responses = snapshots.select(*request_columns, *RESPONSE_COLUMNS)
    for df in (
        posts.drop("citizen_id"),
        replayed.filter(~is_success).select(*request_columns),
    ):
        responses = responses.unionByName(df, allowMissingColumns=True)
    return responses


def changed_complaints(complaints: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the final state of each complaint that has an applied request in the log.

    ``resolved_at`` is set only on a transition to RESOLVED and is never cleared.
    ``last_request_id`` identifies the last applied request.
    """

    def last_non_null(value):
        return max_by(value, when(value.isNotNull(), col("request_id")))

    final_state = struct(
        last_non_null(col("new_status")).alias("status"),
        last_non_null(col("new_severity")).alias("severity"),
        last_non_null(_resolution_timestamp()).alias("resolved_at"),
    )
    updates = (
        change_log.filter(col("outcome") == "applied")
        .groupBy("complaint_id")
        .agg(final_state.alias("_final"), F.max("request_id").alias("last_request_id"))
    )
    changed = complaints.join(updates, "complaint_id")
    state = {name: coalesce(col("_final")[name], name) for name in STATE_COLUMNS}
    return changed.withColumns(state).drop("_final")


def with_request_counts(complaints: DataFrame, change_log: DataFrame) -> DataFrame:
    """Add counts of ``applied`` and ``refused`` change requests to each complaint."""
    is_applied = col("outcome") == "applied"
    counts = change_log.groupBy("complaint_id").agg(
        count_if(is_applied).alias("applied"), count_if(~is_applied).alias("refused")
    )
    return complaints.join(counts, "complaint_id", "left").fillna(
        0, ["applied", "refused"]
    )


def answer_lookups(lookups: DataFrame, complaints: DataFrame) -> DataFrame:
    """Left join lookups to complaints; ``found`` is false for unmatched lookups."""
    projected = complaints.select(
        "complaint_id", lit(True).alias("found"), *RESPONSE_COLUMNS
    )
    responses = skew_aware_join(
        lookups, projected, "complaint_id", "left", spread_by="request_id"
    )
    return responses.fillna(False, ["found"]).select("request_id", *projected.columns)


def list_page(
    complaints: DataFrame, status: str | None = None, limit: int = 50, offset: int = 0
) -> DataFrame:
    """Return one page of complaints, newest first, with a 1-based ``list_position``.

    Ties are broken by the lowest id, so consecutive pages have no overlaps or gaps.
    """
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be from 1 to {MAX_PAGE_SIZE}")
    if offset < 0:
        raise ValueError("offset must not be negative")

    filtered = (
        complaints if status is None else complaints.filter(col("status") == status)
    )
    filtered = filtered.withColumn("_age", -unix_micros("created_at"))
    order_by = ["_age", "complaint_id"]
    if offset + limit <= _MAX_TOP_K:
        rank = row_number().over(Window.orderBy(*order_by)) - 1
        ranked = (
            filtered.orderBy(*order_by).limit(offset + limit).withColumn("_rank", rank)
        )
    else:
        ranked = with_rank(filtered, [], order_by, "_rank")
    page = ranked.filter(col("_rank").between(offset, offset + limit - 1))
    position = (col("_rank") + 1).cast("long").alias("list_position")
    return page.select("complaint_id", position, *RESPONSE_COLUMNS).orderBy(
        "list_position"
    )


def _resolution_timestamp() -> Column:
    """Return an audit log row's timestamp if it is a transition to RESOLVED, otherwise null."""
    is_resolution = (col("new_status") == "RESOLVED") & (
        col("old_status") != "RESOLVED"
    )
    return when(is_resolution, col("created_at"))
