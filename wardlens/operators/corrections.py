"""Change detection between stored facts and their source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from wardlens.operators.history import (
    get_lookahead_complaints,
    get_lookback_complaints,
    with_repeat_flag,
)
from wardlens.operators.predictions import MERGED_COLUMNS
from wardlens.sources.scratch import materialize

# A fact is reported as updated only if one of these columns changes.
REPORTED_COLUMNS = [
    "date_key",
    "severity_score",
    "resolution_time_days",
    "status",
    "is_repeat_complaint",
]
# Columns that are not derived from the fact's own source complaint.
_PRESERVED_COLUMNS = [
    "complaint_key",
    *MERGED_COLUMNS,
    "is_repeat_complaint",
    "refresh_no",
]
_REPEAT_KEY_COLUMNS = ["location_key", "category_key", "created_at"]
_REPEAT_FLAG_COLUMN = "is_repeat_complaint"


def get_changed_facts(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new and changed facts, each with its ``stored`` row in a ``before`` struct.

    ``current`` holds every complaint with its dimension keys and measures. A new fact has nulls for
    its key and predictions. Repeat flags are recomputed only for changed facts and for those that
    closely follow a fact that is new or whose repeat key changed, using only ids and repeat keys.
    """
    before = col("before")
    source_columns = [name for name in stored.columns if name not in _PRESERVED_COLUMNS]
    joined = current.select(*source_columns).join(
        to_before_image(stored), "complaint_id", "left"
    )
    changed = joined.filter(_has_changed(source_columns)).withColumns(
        {name: before[name] for name in _PRESERVED_COLUMNS}
    )
    changed = materialize(changed, "stale")

    key_changes = changed.filter(_has_changed(_REPEAT_KEY_COLUMNS))
    previous_rows = key_changes.dropna(subset="before").select("before.*")
    affected_keys = key_changes.select(*_REPEAT_KEY_COLUMNS).union(
        previous_rows.select(*_REPEAT_KEY_COLUMNS)
    )
    unchanged = stored.select(
        "complaint_id",
        *_REPEAT_KEY_COLUMNS,
        col(_REPEAT_FLAG_COLUMN).alias("was_repeat")
    )
    unchanged = unchanged.join(changed.select("complaint_id"), "complaint_id", "anti")
    unchanged = _to_repeat_input(materialize(unchanged, "steady"))
    lookahead_rows = materialize(
        get_lookahead_complaints(_to_repeat_input(affected_keys), unchanged),
        "followers",
    )

    to_recompute = _to_repeat_input(
        changed.select("complaint_id", *_REPEAT_KEY_COLUMNS, lit(True).alias("stale"))
    )
    to_recompute = to_recompute.unionByName(lookahead_rows, allowMissingColumns=True)
    flagged = with_repeat_flag(
        to_recompute, get_lookback_complaints(to_recompute, unchanged)
    )
    flag_updates = flagged.filter(
        ~col(_REPEAT_FLAG_COLUMN).eqNullSafe(col("was_repeat"))
    )
    flags = materialize(
        flag_updates.select("complaint_id", "stale", _REPEAT_FLAG_COLUMN), "flags"
    )

    source_changes = changed.drop(_REPEAT_FLAG_COLUMN).join(
        flags.filter("stale"), "complaint_id"
    )
    flag_only_changes = to_before_image(stored).join(
        flags.filter(col("stale").isNull()), "complaint_id"
    )
    projection = [
        col(name) if name == _REPEAT_FLAG_COLUMN else before[name].alias(name)
        for name in stored.columns
    ]
    return source_changes.select(*stored.columns, before).unionByName(
        flag_only_changes.select(*projection, before)
    )


def to_before_image(facts: DataFrame) -> DataFrame:
    return facts.select("complaint_id", struct(*facts.columns).alias("before"))


def change_type() -> Column:
    """Classify a fact as ``inserted``, ``updated`` or ``unchanged`` relative to ``before``."""
    update_status = when(_has_changed(REPORTED_COLUMNS), "updated").otherwise(
        "unchanged"
    )
    return (
        when(col("before").isNull(), "inserted")
        .otherwise(update_status)
        .alias("change")
    )


def _has_changed(columns: list[str]) -> Column:
    previous_values = struct(*[col("before")[name].alias(name) for name in columns])
    return struct(*columns) != previous_values


def _to_repeat_input(facts: DataFrame) -> DataFrame:
    """Rename dimension keys to source id columns; the two are equivalent for repeat detection."""
    return facts.withColumnsRenamed(
        {"location_key": "location_id", "category_key": "category_id"}
    )
