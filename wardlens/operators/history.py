"""Metrics derived from complaint history: repeats, episodes, open workload and backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wardlens import domain
from wardlens.functions.times import MICROS_PER_DAY, epoch_day, micros_between, utc_date
from wardlens.operators.joins import detect_hot_keys, skew_aware_join
from wardlens.operators.running import running_max, total, with_running_aggregates
from wardlens.sources.scratch import materialize

_PROBLEM_KEY = ["location_id", "category_id"]
_REPORT_KEY = [*_PROBLEM_KEY, "created_at"]
_TIMELINE_ORDER = ["micros", "turn", "complaint_id"]


def with_repeat_flag(
    complaints: DataFrame,
    history: DataFrame | None = None,
    window_days: int = domain.REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """Add the ``is_repeat_complaint`` flag.

    A complaint is a repeat if ``complaints`` or ``history`` has a strictly earlier one with the
    same problem key (location and category) within ``window_days``. Most keys use a single window
    function. Hot keys that are too large for one task are pre-aggregated by period instead, and
    every complaint that does not start an episode is flagged as a repeat.
    """
    reports = complaints.withColumn("_asked", lit(True))
    if history is not None:
        historical_reports = history.select("complaint_id", *_REPORT_KEY)
        reports = reports.unionByName(historical_reports, allowMissingColumns=True)
    hot_keys = detect_hot_keys(reports, _PROBLEM_KEY)
    if hot_keys is None:
        flagged = _flag_by_window(reports, window_days)
    else:
        flagged = _flag_by_window(reports.filter(~hot_keys.matches), window_days)
        flagged = flagged.unionByName(
            _flag_by_period(reports.filter(hot_keys.matches), window_days)
        )
    return flagged.filter("_asked").select(*complaints.columns, "is_repeat_complaint")


def get_lookback_complaints(
    new_complaints: DataFrame,
    complaints: DataFrame,
    window_days: int = domain.REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """Return the ``complaints`` that could make a new complaint a repeat.

    The result may include a few extra rows. A late-arriving complaint only pulls in a bounded
    range of history for its own problem key.
    """
    return _filter_to_adjacent_periods(new_complaints, complaints, window_days, -1)


def get_lookahead_complaints(
    new_complaints: DataFrame,
    complaints: DataFrame,
    window_days: int = domain.REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """Return the ``complaints`` that could repeat a new one, possibly with a few extra rows."""
    return _filter_to_adjacent_periods(new_complaints, complaints, window_days, +1)


def repeat_episodes(
    complaints: DataFrame, window_days: int = domain.REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Sessionize complaints by problem key and return episodes with at least two complaints.

    A gap longer than ``window_days`` starts a new episode.
    """
    running_window = Window.partitionBy(*_PROBLEM_KEY).orderBy("period")
    periods = _aggregate_by_period(
        complaints,
        window_days,
        count("*").alias("complaint_count"),
        count_if(col("status").isin(*domain.UNRESOLVED_STATUSES)).alias(
            "unresolved_count"
        ),
    )
    episodes = (
        periods.withColumn("episode", count_if("opens_episode").over(running_window))
        .groupBy(*_PROBLEM_KEY, "episode")
        .agg(
            F.min("first_created_at").alias("first_created_at"),
            F.max("last_created_at").alias("last_created_at"),
            F.sum("complaint_count").alias("complaint_count"),
            F.sum("unresolved_count").alias("unresolved_count"),
        )
    )
    return episodes.filter(col("complaint_count") > 1).drop("episode")


def previous_reports(
    complaints: DataFrame, window_days: int = domain.REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Return each complaint's repeat flag and the previous report time for its problem key."""
    created = col("created_at")
    events = _explode_timeline(
        complaints, _PROBLEM_KEY, [(created, None), (created, created)]
    )
    with_previous = with_running_aggregates(
        events, _PROBLEM_KEY, _TIMELINE_ORDER, previous_created_at=running_max("effect")
    )
    gap_micros = col("micros") - unix_micros("previous_created_at")
    is_repeat = coalesce(gap_micros <= window_days * MICROS_PER_DAY, lit(False))
    return with_previous.filter(col("effect").isNull()).select(
        "complaint_id", "previous_created_at", is_repeat.alias("is_repeat_complaint")
    )


def open_workload(complaints: DataFrame) -> DataFrame:
    """Count the department's open cases at each complaint's creation time (null if unassigned).

    A case is open between ``created_at`` and ``resolved_at``, with both bounds exclusive.
    """
    created = col("created_at")
    resolved = col("resolved_at")
    was_open = resolved.isNull() | (resolved > created)
    is_assigned = col("department_id").isNotNull()
    events = _explode_timeline(
        complaints.filter(is_assigned),
        ["department_id"],
        [(when(was_open, resolved), -1), (created, None), (when(was_open, created), 1)],
    )
    running_totals = with_running_aggregates(
        events, ["department_id"], _TIMELINE_ORDER, open_workload=total("effect")
    )
    arrivals = running_totals.filter(col("effect").isNull())
    unassigned = complaints.filter(~is_assigned).select("complaint_id", "department_id")
    return arrivals.select(*unassigned.columns, "open_workload").unionByName(
        unassigned, allowMissingColumns=True
    )


def backlog_history(facts: DataFrame) -> DataFrame:
    """Compute opened, ended and end-of-day backlog counts per ward for each day with activity."""
    opened_on = col("full_date")
    resolved_on = utc_date("resolved_at")
    ended_on = when(resolved_on.isNotNull(), greatest(resolved_on, opened_on))
    event = posexplode(array(opened_on, ended_on)).alias("ends", "full_date")
    events = facts.select("ward_code", event)
    daily = (
        events.dropna(subset="full_date")
        .groupBy("ward_code", "full_date")
        .agg(F.sum(1 - col("ends")).alias("opened"), F.sum("ends").alias("ended"))
    )
    running_window = Window.partitionBy("ward_code").orderBy("full_date")
    return daily.withColumn(
        "backlog", F.sum(col("opened") - col("ended")).over(running_window)
    )


def _period(window_days: int) -> Column:
    return floor(epoch_day("created_at") / window_days).alias("period")


def _filter_to_adjacent_periods(
    new_complaints: DataFrame, complaints: DataFrame, window_days: int, offset: int
) -> DataFrame:
    """Keep complaints with a new complaint's problem key, in its period or the one at ``offset``."""
    period = _period(window_days)
    target_periods = new_complaints.select(
        *_PROBLEM_KEY, explode(array(period, period + offset)).alias("period")
    )
    target_periods = materialize(target_periods.distinct(), "periods")
    # Unlike the join, this lower bound is pushed down to the scan and enables file skipping.
    lower_bound = timestamp_micros(F.min("period") * (window_days * MICROS_PER_DAY))
    recent = complaints.filter(
        col("created_at") >= target_periods.select(lower_bound).scalar()
    )
    join_keys = [*_PROBLEM_KEY, "period"]
    matched = skew_aware_join(
        recent.select("*", period),
        target_periods,
        join_keys,
        "semi",
        spread_by="complaint_id",
    )
    return matched.select(*complaints.columns)


def _flag_by_window(reports: DataFrame, window_days: int) -> DataFrame:
    time_window = Window.partitionBy(*_PROBLEM_KEY).orderBy(unix_micros("created_at"))
    prev_created_at = F.max("created_at").over(
        time_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_repeat = (
        micros_between(prev_created_at, "created_at") <= window_days * MICROS_PER_DAY
    )
    return reports.withColumn("is_repeat_complaint", is_repeat.eqNullSafe(True))


def _flag_by_period(reports: DataFrame, window_days: int) -> DataFrame:
    periods = _aggregate_by_period(reports, window_days).withColumnRenamed(
        "first_created_at", "created_at"
    )
    episode_starts = periods.filter("opens_episode").select(
        *_REPORT_KEY, "opens_episode"
    )
    episode_starts = materialize(episode_starts, "openings")
    joined = skew_aware_join(
        reports, episode_starts, _REPORT_KEY, "left", spread_by="complaint_id"
    )
    is_repeat = col("opens_episode").isNull()
    return joined.select(*reports.columns, is_repeat.alias("is_repeat_complaint"))


def _aggregate_by_period(
    complaints: DataFrame, window_days: int, *measures: Column
) -> DataFrame:
    """Aggregate complaints by problem key into tumbling periods of ``window_days`` days.

    Gaps within a period cannot exceed ``window_days``, so only its earliest complaints can start
    an episode. The window function processes about 12 rows per key per year, even for hot keys.
    """
    periods = complaints.groupBy(*_PROBLEM_KEY, _period(window_days)).agg(
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        *measures,
    )
    prev_created_at = lag("last_created_at").over(
        Window.partitionBy(*_PROBLEM_KEY).orderBy("period")
    )
    exceeds_window = (
        micros_between(prev_created_at, "first_created_at")
        > window_days * MICROS_PER_DAY
    )
    return periods.withColumn("opens_episode", coalesce(exceeds_window, lit(True)))


def _explode_timeline(
    complaints: DataFrame,
    keys: list[str],
    events: list[tuple[Column, Column | int | None]],
) -> DataFrame:
    """Explode each complaint into one row per ``(timestamp, effect)`` event.

    A null effect marks a row that reads the running aggregate without changing it. Timestamp ties
    are broken by list order, and events with a null timestamp are dropped.
    """
    event_structs = [
        struct(
            unix_micros(timestamp).alias("micros"),
            lit(index).alias("turn"),
            lit(effect).alias("effect"),
        )
        for index, (timestamp, effect) in enumerate(events)
    ]
    exploded = complaints.select("complaint_id", *keys, inline(array(*event_structs)))
    return exploded.dropna(subset="micros")
