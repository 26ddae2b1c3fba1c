"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

import json
import time
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import rand

from tests.comparison import run_sql
from tests.rows import VALID_LINE, at, city, complaints, table, values
from wardlens import schemas
from wardlens.operators.events import encode_events
from wardlens.queries import streams
from wardlens.queries.streams_sql import STREAM_INGEST
from wardlens.sources.store import TableStore
from wardlens.streaming import events, files, scoring, sinks, topics, workflow
from wardlens.streaming.replay import replay


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows to a file-based topic, runs a job and returns its store.

    The helper deletes the last checkpoint commit to simulate a crash right after the write,
    so the next run replays that batch.
    """

    def append_and_run(start_job, df):
        df.coalesce(1).write.parquet(f"{tmp_path}/topic", "append")
        stream_df = topics.read_parquet_stream(spark, f"{tmp_path}/topic", df.schema)
        for _ in range(2):
            start_job(
                stream_df, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
            ).awaitTermination()
        last_commit = max(
            (tmp_path / "checkpoint" / "commits").glob("[0-9]*"),
            key=lambda p: int(p.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
        return TableStore(spark, f"{tmp_path}/out")

    return append_and_run


def event(complaint_id, severity="HIGH", day=0):
    fields = {"complaint_id": complaint_id, "category": "POTHOLE", "ward": "W1"}
    return json.dumps(
        {**fields, "severity": severity, "timestamp": at(day).timestamp()}
    )


def make_events_df(spark, payloads: dict):
    return table(
        spark, schemas.COMPLAINT_EVENTS, [(n, at(50), p) for n, p in payloads.items()]
    )


# Sample payloads keyed by offset. The second batch redelivers an offset and adds a very late event.
FIRST_BATCH = {
    1: event(1, "high"),
    3: event(1, "LOW"),
    2: event(1, day=40),
    4: '{"complaint_id":',
}
SECOND_BATCH = {4: FIRST_BATCH[4], 5: event(1, "LOW"), 6: event(2, "LOW", day=-400)}


def test_dedup_keeps_first_valid_event_across_restarts(spark, feed):
    feed(events.stage_events, make_events_df(spark, FIRST_BATCH))
    store = feed(events.stage_events, make_events_df(spark, SECOND_BATCH))
    staged_df = store.read(events.REALTIME_STAGING).dropna(subset="received_at")
    assert values(staged_df, "complaint_id", "severity") == [(1, "HIGH"), (2, "LOW")]
    assert store.marks["rejected"] == {"severity": 1, "malformed": 1}


def test_dedup_keeps_lowest_offset_even_from_later_batch(spark, feed):
    feed(
        events.stage_events,
        make_events_df(spark, {9: event(1, "LOW"), 8: event(2, "LOW")}),
    )
    store = feed(
        events.stage_events,
        make_events_df(spark, {3: event(1), 10: event(2), 11: event(3)}),
    )
    staged_rows = values(
        store.read(events.REALTIME_STAGING), "complaint_id", "severity"
    )
    assert staged_rows == [(1, "HIGH"), (2, "LOW"), (3, "HIGH")]


def test_superseded_event_is_retracted_from_counts(spark, feed):
    feed(
        events.count_by_ward_and_day, make_events_df(spark, {9: event(1, "LOW", day=5)})
    )
    store = feed(events.count_by_ward_and_day, make_events_df(spark, {3: event(1)}))
    counts_df = store.read(events.WARD_DAILY_COUNTS)
    assert values(counts_df, "event_date", "complaint_count", "urgent_count") == [
        (at().date(), 1, 1)
    ]


def test_compaction_bounds_folder_count_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MOST_FOLDERS", 4)
    store = TableStore(spark, str(tmp_path))
    for batch_id in range(14):
        batch_df = spark.range(batch_id * 500, batch_id * 500 + 500, 1, 1)
        sinks.append_and_compact(store, "ids", batch_df, "id")
        assert len(store.folders("ids")) <= 4
    assert values(store.read("ids"), "id") == values(spark.range(7000), "id")


def test_key_range_filter_skips_gap_after_outlier_key(spark):
    batch_df = table(spark, "id long", zip([None, 7, *range(9000, 9100)]))
    assert (
        spark.range(10_000).filter(sinks.build_key_range_filter(batch_df, "id")).count()
        == 101
    )


def test_redelivered_invalid_event_is_dead_lettered_once(spark, feed):
    feed(events.keep_rejects, make_events_df(spark, FIRST_BATCH))
    dead_letters_df = feed(
        events.keep_rejects, make_events_df(spark, SECOND_BATCH)
    ).read(events.DEAD_LETTERS)
    assert values(dead_letters_df, "log_offset", "reason") == [
        (1, "severity"),
        (4, "malformed"),
    ]


def test_late_event_is_counted_by_event_date(spark, feed):
    feed(events.count_by_ward_and_day, make_events_df(spark, FIRST_BATCH))
    store = feed(events.count_by_ward_and_day, make_events_df(spark, SECOND_BATCH))
    counts = values(
        store.read(events.WARD_DAILY_COUNTS),
        "event_date",
        "complaint_count",
        "urgent_count",
    )
    assert counts == [(at(-400).date(), 1, 0), (at(40).date(), 1, 1)]


def test_rejects_invalid_transitions_and_ignores_duplicates_across_batches(spark, feed):
    def start_tracking(stream_df, *dirs):
        return workflow.track_changes(stream_df, complaints(spark, [{}, {}]), *dirs)

    def make_updates_df(statuses):
        rows = [
            {
                "request_id": n,
                "received_at": at(n),
                "verb": "PATCH",
                "complaint_id": 1,
                "status": s,
            }
            for n, s in statuses.items()
        ]
        return table(spark, schemas.COMPLAINT_REQUESTS, rows)

    feed(start_tracking, make_updates_df({1: "RESOLVED", 2: "CLOSED"}))
    state_df = feed(start_tracking, make_updates_df({1: "RESOLVED", 3: "OPEN"})).read(
        workflow.CURRENT_STATE
    )
    assert values(state_df, "status", "resolved_at", "last_request_id") == [
        ("CLOSED", at(1), 2)
    ]


def test_alert_is_raised_once_after_event_time_passes_deadline(spark, feed):
    def run_alerts(*overrides):
        store = feed(workflow.raise_alerts, complaints(spark, overrides))
        return values(store.read(workflow.ALERTS), "complaint_id", "kind")

    resolved_late = {"status": "CLOSED", "resolved_at": at(7, microseconds=1)}
    assert run_alerts({}, resolved_late, {"created_at": at(7)}) == [
        (2, "resolved_late")
    ]
    created_after_deadline = {"complaint_id": 4, "created_at": at(7, microseconds=1)}
    assert run_alerts(created_after_deadline) == [(1, "overdue"), (2, "resolved_late")]
    assert run_alerts({"complaint_id": 5, "created_at": at(-90)})[2:] == [
        (5, "overdue")
    ]


def test_scores_requests_exactly_once_and_drops_invalid_ones(spark, feed, tmp_path):
    def start_scoring(stream_df, *dirs):
        return scoring.score_requests(stream_df, f"{tmp_path}/no-models", *dirs)

    request = {
        "received_at": at(),
        "route": "severity",
        "category": "POTHOLE",
        "ward_code": "W1",
    }
    for repeat_counts in ([5, -1], [2]):
        rows = [{**request, "request_id": n, "repeat_count": n} for n in repeat_counts]
        feed(start_scoring, table(spark, schemas.PREDICTION_REQUESTS, rows))
    predictions_df = spark.read.parquet(f"{tmp_path}/out")
    assert values(predictions_df, "request_id", "predicted_severity") == [
        (2, "HIGH"),
        (5, "CRITICAL"),
    ]


def make_csv_bytes(
    *lines: tuple[int, str], cells=schemas.COMPLAINT_DATA_COLUMNS, line_end="\n"
) -> bytes:
    """Build CSV content with a header and one valid row per (complaint ID, description) pair."""
    records = [
        {
            **VALID_LINE,
            "complaint_id": str(key),
            "description": text,
            "is_synthetic": "True",
        }
        for key, text in lines
    ]
    rows = [[record.get(column, "") for column in cells] for record in records]
    return "".join(",".join(row) + line_end for row in [cells, *rows]).encode()


def test_paths_are_url_decoded_per_file_not_per_row(spark, tmp_path, written_plans):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a b.csv").write_bytes(make_csv_bytes((1, "a1"), (2, "a2")))
    dirs = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
    files.stage_files(spark, *dirs).awaitTermination()
    decode_plans = [plan for plan in written_plans if "UrlCodec" in plan]
    assert decode_plans and not any("complaint_id" in plan for plan in decode_plans)
    assert TableStore(spark, dirs[1]).read(files.STAGING).count() == 2


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_each_delivery_is_validated_as_a_unit_and_staged_once(
    spark, tmp_path, files_per_batch
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "day").mkdir(parents=True)

    def run_staging() -> TableStore:
        dirs = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
        files.stage_files(
            spark, *dirs, files_per_batch=files_per_batch
        ).awaitTermination()
        return TableStore(spark, dirs[1])

    (landing_dir / "a+b 1.csv").write_bytes(
        make_csv_bytes((1, "a1"), (1, "a2"), line_end="\r\n")
    )
    (landing_dir / "day" / "1.csv").write_bytes(make_csv_bytes((1, "d1")))
    assert values(run_staging().read(files.STAGING), "description") == [("a1",)]

    (landing_dir / "day" / "2.csv").write_bytes(make_csv_bytes((1, "d2"), (2, "d3")))
    files.mark_ready(spark, f"{landing_dir}/day")
    (landing_dir / "c.csv").write_bytes(
        make_csv_bytes((1, "c1"), cells=schemas.COMPLAINT_DATA_COLUMNS[::-1])
    )
    (landing_dir / "short.csv").write_bytes(
        make_csv_bytes((1, "s1"), cells=schemas.COMPLAINT_DATA_COLUMNS[:5])
    )
    (landing_dir / "void.csv").write_bytes(make_csv_bytes())
    store = run_staging()

    staged_rows = values(
        store.read(files.STAGING), "description", "line_no", "is_synthetic"
    )
    assert staged_rows == [
        ("a1", 1, True),
        ("c1", 1, True),
        ("d1", 1, True),
        ("d3", 3, True),
    ]
    counts = values(
        store.read(files.QUALITY), "delivery", "received", "valid", "duplicates"
    )
    assert [row[1:] for row in counts] == [(2, 1, 1), (1, 1, 0), (3, 2, 1), (0, 0, 0)]
    ((reason,),) = values(store.read(files.REJECTED_DELIVERIES), "reason")
    assert reason.endswith("short.csv lacks the columns ward")


def test_published_complaints_reach_consumer(spark, tmp_path):
    for severity in ("LOW", "HIGH"):
        payloads_df = encode_events(
            city(spark, [{"severity": severity}, {"severity": None}])
        )
        topics.publish_to_folder(payloads_df, f"{tmp_path}/topic")
    assert json.loads(values(payloads_df, "payload")[1][0]) == {
        "complaint_id": 2,
        "category": "POTHOLE",
        "ward": "W001",
        "severity": None,
        "timestamp": at().timestamp(),
    }
    stream_df = topics.read_parquet_stream(
        spark, f"{tmp_path}/topic", schemas.COMPLAINT_EVENTS
    )
    events.stage_events(
        stream_df, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    staged_df = TableStore(spark, f"{tmp_path}/out").read(events.REALTIME_STAGING)
    assert values(staged_df, "complaint_id", "severity") == [(1, "LOW")]


def test_kafka_records_get_distinct_offsets_in_partition_order(spark):
    records = [
        (partition, offset, at(), "é".encode())
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    offsets, payloads = zip(
        *topics.kafka_records_to_messages(table(spark, schema, records))
        .drop("logged_at")
        .collect()
    )
    assert list(offsets) == sorted(set(offsets)) and set(payloads) == {"é"}


def test_bounded_dedup_keeps_every_id_without_duplicates_within_24_hours(
    spark, awkward_dir
):
    deduped_rows = values(
        streams.stream_dedup_bounded(spark, awkward_dir), "complaint_id", "logged_at"
    )
    valid_ids = run_sql(STREAM_INGEST, awkward_dir)["complaint_id"].to_pylist()
    assert {complaint_id for complaint_id, _ in deduped_rows} == set(valid_ids)
    for (prev_id, prev_ts), (curr_id, curr_ts) in pairwise(deduped_rows):
        assert prev_id != curr_id or curr_ts - prev_ts >= timedelta(hours=24)


def test_batched_replay_evicts_expired_ids_and_bounds_state_size(spark):
    rows = [(n, at(hours=n), event(n % 300)) for n in range(600)]
    events_df = table(spark, schemas.COMPLAINT_EVENTS, rows).orderBy(rand(1))
    queries = []

    def start_dedup(*args):
        queries.append(events.deduplicate_recent(*args))
        return queries[-1]

    assert (
        spark.read.parquet(
            replay(events_df, ["logged_at"], start_dedup, rows_per_batch=150)
        ).count()
        == 600
    )
    state_metrics = [
        progress.stateOperators
        for query in queries
        for progress in query.recentProgress
    ]
    assert (
        0
        < max(
            operator.numRowsTotal
            for operators in state_metrics
            for operator in operators
        )
        < 250
    )


def test_logs_late_messages_dropped_by_watermark(spark, tmp_path, caplog):
    for row in [(1, at(9), event(1)), (2, at(0), event(2))]:
        table(spark, schemas.COMPLAINT_EVENTS, [row]).write.parquet(
            f"{tmp_path}/topic", "append"
        )
        stream_df = topics.read_parquet_stream(
            spark, f"{tmp_path}/topic", schemas.COMPLAINT_EVENTS
        )
        events.deduplicate_recent(
            stream_df, f"{tmp_path}/out", f"{tmp_path}/state"
        ).awaitTermination()
    deadline = time.monotonic() + 30
    while "dropped 1 messages" not in caplog.text and time.monotonic() < deadline:
        time.sleep(0.1)
    assert caplog.text.count("dropped 1 messages") == 1
