"""End-to-end CLI tests that run commands in sequence on one city dataset, as an operator would."""

import json
import uuid

import pytest

from tests.comparison import assert_matches_sql, get_queries_with_reference_sql
from tests.rows import values
from wardlens import cli, schemas
from wardlens.plans.dashboard import REPORTS
from wardlens.queries.inputs import export_csv
from wardlens.sources.store import TableStore

QUERIES_WITH_SQL = get_queries_with_reference_sql()


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: cli.parse_command([str(arg) for arg in args])(spark)


@pytest.fixture(scope="module")
def home(run, awkward_dir, tmp_path_factory, spark):
    """Return a directory containing an operational store and the warehouse loaded from it."""
    base_dir = tmp_path_factory.mktemp("city")
    run("adopt", awkward_dir, base_dir / "store")
    predictions_path = export_csv(spark, awkward_dir, "prior_predictions")
    run(
        "refresh",
        base_dir / "store",
        base_dir / "warehouse",
        "--predictions",
        predictions_path,
    )
    return base_dir


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_command([command, "--help"])
    assert exc_info.value.code == 0 and f"wardlens {command}" in capsys.readouterr().out


@pytest.mark.parametrize("name", [name for name in REPORTS if name in QUERIES_WITH_SQL])
def test_warehouse_report_matches_reference_sql_on_source(
    spark, run, home, awkward_dir, tmp_path, name
):
    run("report", name, home / "warehouse", "--output-dir", tmp_path / "rows")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/rows").toArrow(),
        QUERIES_WITH_SQL[name][1],
        awkward_dir,
    )


def test_report_and_dashboard_apply_limit_and_ward_options(run, home, tmp_path):
    options = ["--limit", 2, "--ward-code", "W017"]
    expected_counts = {"top_wards": 2, "ward_priority": 2, "ward_summary": 1}
    for name, row_count in expected_counts.items():
        output_args = ["--output-dir", tmp_path / name]
        assert (
            run("report", name, home / "warehouse", *output_args, *options) == row_count
        )
    written_counts = run(
        "dashboard", home / "store", home / "warehouse", tmp_path, *options
    )
    assert (
        len(written_counts) == 9 and expected_counts.items() <= written_counts.items()
    )


def test_lists_and_fetches_complaints(run, home):
    first, second = run(
        "list", home / "store", "--status", "OPEN", "--limit", 2, "--offset", 1
    )
    assert (
        first.pop("list_position") == 2 and first["created_at"] >= second["created_at"]
    )
    assert run("fetch", home / "store", first["complaint_id"]) == {
        **first,
        "found": True,
    }
    assert run("fetch", home / "store", 777777) == {
        "complaint_id": 777777,
        "found": False,
    }


def test_saves_hotspots_with_custom_radius_and_assigns_new_points(spark, run, tmp_path):
    (tmp_path / "known.csv").write_text("latitude,longitude\n10,70\n10.02,70\n11,70\n")
    (tmp_path / "new.csv").write_text("latitude,longitude\n10.04,70\n10.06,70\n")
    save_args = [
        "save-hotspots",
        tmp_path / "known.csv",
        tmp_path / "saved",
        "--min-samples",
        2,
    ]
    with pytest.raises(ValueError):
        run(*save_args, "--eps-km", 0)
    run(*save_args, "--eps-km", 3)
    (report_path,) = tmp_path.glob("saved/report/*.json")
    document = json.loads(report_path.read_text())
    assert document["parameters"] == {"eps_km": 3, "min_samples": 2}
    assert (document["noise_points"], document["hotspots"][0]["complaint_count"]) == (
        1,
        2,
    )

    run("assign-hotspots", tmp_path / "new.csv", tmp_path / "saved", tmp_path)
    assignments_df = spark.read.parquet(f"{tmp_path}/assignments")
    assert values(assignments_df, "line_no", "cluster", "hotspot_size") == [
        (1, 0, 2),
        (2, -1, None),
    ]


def test_sql_accepts_bound_parameters(run, home, capsys):
    statement = "SELECT DISTINCT ward_name FROM priority_queue WHERE ward_code = :ward"
    run("sql", home / "warehouse", statement, "--parameters-json", '{"ward": "W017"}')
    assert "É" in capsys.readouterr().out


def test_valid_load_passes_integrity_checks(run, home):
    checks = run("check", home / "store", home / "warehouse")
    integrity_checks = [
        c for c in checks if c["check_name"].startswith(("orphan", "repeated"))
    ]
    assert len(integrity_checks) == 5 and all(
        check["passed"] for check in integrity_checks
    )


def test_requests_update_store_and_compaction_preserves_rows(
    spark, run, awkward_dir, tmp_path
):
    run("adopt", awkward_dir, tmp_path)
    initial_count = TableStore(spark, str(tmp_path)).read("complaints").count()
    summary = run("requests", f"{awkward_dir}/complaint_requests.parquet", tmp_path)
    updated_df = TableStore(spark, str(tmp_path)).read("complaints")
    assert (
        updated_df.select("complaint_id").distinct().count()
        == initial_count + summary["submissions"]["created"]
    )

    assert run("compact", tmp_path, "complaints")["rows"] == updated_df.count()
    assert updated_df.exceptAll(
        TableStore(spark, str(tmp_path)).read("complaints")
    ).isEmpty()


def test_files_staged_by_stream_load_idempotently(run, awkward_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "day.csv").write_text(
        f"{','.join(schemas.COMPLAINT_DATA_COLUMNS)}\n"
        "777777,2026-01-10 10:00:00,POTHOLE,12.9,77.5,W017,,LOW,OPEN,ROADS,,false\n"
    )
    run("adopt", awkward_dir, tmp_path / "store")
    run("watch-files", tmp_path / "landing", tmp_path / "staged", tmp_path / "progress")
    load_results = [
        run("load", tmp_path / "staged", tmp_path / "store") for _ in range(2)
    ]
    assert [result["inserted"] for result in load_results] == [1, 0]


def test_rejects_unknown_query_and_report_names(run, home, awkward_dir):
    for args in [
        ("query", "_loaded", awkward_dir),
        ("report", "nothing", home / "warehouse"),
    ]:
        with pytest.raises(LookupError):
            run(*args)
