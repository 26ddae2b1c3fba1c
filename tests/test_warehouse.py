"""Tests for surrogate keys, reruns and crash recovery in the warehouse load jobs."""

import pytest
from pyspark.sql.functions import expr

from tests.rows import at, complaints, table, values
from wardlens import cli, queries
from wardlens.operators.history import get_lookback_complaints
from wardlens.sources.store import TableStore


class SimulatedCrash(Exception):
    """Raised to simulate a driver crash during a job."""


def test_late_complaint_lookback_is_limited_by_location_category_and_time(spark):
    unrelated = [{"location_id": 2}, {"category_id": 2}, {"created_at": at(-70)}]
    existing_df = complaints(
        spark, [{"created_at": at(-30)}, *unrelated, {"created_at": at(100)}]
    )
    new_df = complaints(spark, [{}, {"created_at": at(400)}])
    assert values(get_lookback_complaints(new_df, existing_df), "complaint_id") == [
        (1,)
    ]


@pytest.mark.parametrize(
    ("name", "key", "is_new"),
    [
        ("upsert_wards", "ward_id", "outcome = 'inserted'"),
        ("load_reference_data", "location_id", "origin = 'file'"),
        ("dim_location", "location_key", "load_no = 2"),
    ],
)
def test_new_surrogate_keys_are_unique_and_exceed_existing(
    spark, awkward_dir, name, key, is_new
):
    result_df = queries.get_query(name)(spark, awkward_dir).withColumn(
        "is_new", expr(is_new)
    )
    keys, is_new_flags = zip(*values(result_df, key, "is_new"))
    assert len(set(keys)) == len(keys)
    assert (
        list(is_new_flags) == sorted(is_new_flags)
        and is_new_flags[0] != is_new_flags[-1]
    )


def test_pipeline_bootstraps_from_csv_and_resumes_after_crash_at_each_stage(
    spark, tmp_path, monkeypatch
):
    def run_cli(command, *paths):
        return cli.parse_command([command, *[str(tmp_path / path) for path in paths]])(
            spark
        )

    (tmp_path / "wards.csv").write_text(
        "ward_code,name,population\nW001,Old,1\nW001,North,500\n"
    )
    (tmp_path / "places.csv").write_text(
        "ward_code,latitude,longitude,address\nW001,12.9,77.5,A\n"
    )
    (tmp_path / "day.csv").write_text(
        "complaint_id,created_at,category,latitude,longitude,ward,severity,status,department\n"
        "1,2026-01-01 08:00:00,pothole,12.9,77.5,W001,HIGH,OPEN,ROADS\n"
        "2,2026-01-02 08:00:00,POTHOLE,12.9,77.6,W001,HIGH,OPEN,ROADS\n"
        "3,2026-01-02 08:00:00,POTHOLE,12.9,77.6,W002,HIGH,OPEN,ROADS\n"
    )
    run_cli("seed", "store")
    run_cli("load-reference", "wards.csv", "places.csv", "store")

    original_publish = TableStore.publish
    crashed_stages = []

    def crash_before_stage_commit(store):
        if store.root.endswith("/run") and list(store.marks)[-1] not in crashed_stages:
            crashed_stages.append(list(store.marks)[-1])
            raise SimulatedCrash
        original_publish(store)

    monkeypatch.setattr(TableStore, "publish", crash_before_stage_commit)
    daily_args = ("daily", "day.csv", "store", "warehouse", "metrics", "run")
    for _ in range(5):
        with pytest.raises(SimulatedCrash):
            run_cli(*daily_args)
    assert (
        list(run_cli(*daily_args))
        == crashed_stages
        == ["ingest", "load", "refresh", "check", "measure"]
    )

    metrics_df = spark.read.parquet(f"{tmp_path}/metrics/ward_metrics")
    assert values(
        metrics_df, "complaint_count", "new_complaints", "repeat_complaints"
    ) == [(2, 2, 1)]
    (top_ward,) = run_cli("priorities", "warehouse")["rankings"]
    assert (top_ward["ward_name"], top_ward["priority_score"]) == ("North", 0.3)
