"""JSON serialization, validation and reconciliation of complaint events.

Encoding and decoding support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    from_json,
    get,
    inline,
    lit,
    md5,
    size,
    struct,
    timestamp_seconds,
    to_json,
    unix_micros,
    when,
)

from wardlens import domain
from wardlens.functions.labels import first_matching_label, is_one_of, pad_ward_code
from wardlens.functions.times import utc_date
from wardlens.operators.star import join_reference_tables
from wardlens.sources.operational import Operational

EVENT_FIELDS = ["complaint_id", "category", "ward", "severity"]

_EVENT_SCHEMA = """
    complaint_id bigint, category string, ward string, severity string, timestamp double,
    _unparsed string
"""
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
# Upper bound for a valid event timestamp: 2100-01-01 00:00:00 UTC.
_MAX_EPOCH_SECONDS = 4_102_444_800


def encode_events(source: Operational) -> DataFrame:
    """Serialize each stored complaint to a JSON ``payload``, keeping null fields."""
    epoch_seconds = unix_micros("created_at").cast("decimal(20)") / 1_000_000
    event = struct(
        "complaint_id",
        col("category_name").alias("category"),
        col("ward_code").alias("ward"),
        "severity",
        epoch_seconds.cast("decimal(20,6)").alias("timestamp"),
    )
    enriched = join_reference_tables(source.complaints, source, "left")
    return enriched.select(
        to_json(event, {"ignoreNullFields": "false"}).alias("payload")
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into columns and add a rejection ``reason`` (null if valid)."""
    payload = col("payload")
    decoded = messages.withColumn(
        "_event", from_json(payload, _EVENT_SCHEMA, _STRICT_JSON)
    )
    # Fast path: most payloads parse cleanly and end at their only "}", so skip the full check.
    is_flat_object = col("_event._unparsed").isNull() & payload.rlike(r"\A\{[^}]*+\}\z")
    reason = first_matching_label(
        {
            "malformed": ~(
                is_flat_object.eqNullSafe(True) | _is_single_json_object(payload)
            ),
            "complaint_id": col("_event.complaint_id").isNull(),
            "severity": ~is_one_of(col("_event.severity"), domain.SEVERITIES),
            "category": col("_event.category").isNull(),
            "ward": col("_event.ward").isNull(),
        }
    )
    # The generator blocks predicate pushdown, so downstream filters cannot re-parse the payload.
    event_fields = inline(array(struct("_event.*", reason.alias("reason"))))
    return decoded.select(*messages.columns, event_fields).drop("_unparsed")


def valid_events(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("reason").isNull()).drop("payload", "reason")


def event_date() -> Column:
    """Return the event's UTC date, using ``logged_at`` if its timestamp is null or out of range."""
    is_valid_timestamp = col("timestamp").between(0, _MAX_EPOCH_SECONDS)
    event_time = when(is_valid_timestamp, timestamp_seconds(floor("timestamp")))
    return utc_date(coalesce(event_time, "logged_at")).alias("event_date")


def apply_count_deltas(
    counts: DataFrame | None, added: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Apply added and retracted events to the total and urgent counts per ward and event date."""
    is_urgent = col("severity").isin(*domain.URGENT_SEVERITIES)
    measures = {"complaint_count": lit(1), "urgent_count": is_urgent.cast("int")}

    def to_deltas(events: DataFrame, sign: int) -> DataFrame:
        signed_measures = [
            (value * sign).alias(name) for name, value in measures.items()
        ]
        return events.select("ward", "event_date", *signed_measures)

    combined = to_deltas(added, +1).unionByName(to_deltas(retracted, -1))
    if counts is not None:
        combined = combined.unionByName(counts)
    totals = combined.groupBy("ward", "event_date").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return totals.filter(col("complaint_count") > 0)


def reconcile(streamed: DataFrame, source: Operational) -> DataFrame:
    """Check whether each streamed complaint is stored and, if so, whether its labels match."""
    stored = join_reference_tables(source.complaints, source, "left").select(
        "complaint_id", struct("category_name", "severity", "ward_code").alias("stored")
    )
    is_stored = col("stored").isNotNull()
    comparisons = {
        "same_category": col("category").eqNullSafe(col("stored.category_name")),
        "same_severity": col("severity").eqNullSafe(col("stored.severity")),
        "same_ward": pad_ward_code(col("ward")).eqNullSafe(col("stored.ward_code")),
    }
    return streamed.join(stored, "complaint_id", "left").select(
        "complaint_id",
        is_stored.alias("is_stored"),
        *[
            when(is_stored, is_match).alias(name)
            for name, is_match in comparisons.items()
        ],
    )


def _is_single_json_object(payload: Column) -> Column:
    """Check that the payload is exactly one JSON object with no trailing content.

    Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    payload in an array with a sentinel (its MD5 hash) that must parse as the second element.
    """
    sentinel = md5(payload)
    wrapped = concat(lit("["), payload, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = from_json(wrapped, "array<struct<seal: string>>", _STRICT_JSON)
    is_valid = (
        (size(parsed) == 2)
        & get(parsed, 0).isNotNull()
        & (get(parsed, 1).seal == sentinel)
    )
    return coalesce(is_valid, lit(False))
