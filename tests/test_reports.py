"""Tests for priority scores, KPIs, complaint history and error bounds of approximate reports."""

import math

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import run_sql
from tests.rows import at, city, complaints, delivery, collect_records, values
from wardlens.operators import history, kpis, priority
from wardlens.operators.star import facts_from_source
from wardlens.queries import reports
from wardlens.queries.inputs_sql import ELAPSED_DAYS, facts_cte

AROUND_THIRTY_DAYS = [at(0), at(0), at(30), at(30, seconds=1), at(60, seconds=2)]


@pytest.fixture(scope="module")
def three_wards(spark):
    """Return facts for wards with rising, flat and falling volume and 20%, 50% and 0% repeats."""
    rows = []
    for ward_id, monthly_counts, severity, resolution_days in [
        (1, (4, 6), "MEDIUM", 2),
        (2, (10, 10), "HIGH", 4),
        (3, (20, 10), "LOW", None),
    ]:
        created_days = [0] * monthly_counts[0] + [40] * monthly_counts[1]
        rows += [
            {
                "location_id": ward_id,
                "citizen_id": citizen_id,
                "severity": severity,
                "created_at": at(created_day),
                "resolved_at": resolution_days and at(created_day + resolution_days),
            }
            for citizen_id, created_day in enumerate(created_days)
        ]
    is_repeat = col("citizen_id") < lit([0, 2, 10, 0])[col("location_id")]
    return facts_from_source(city(spark, rows)).withColumn(
        "is_repeat_complaint", is_repeat
    )


@pytest.mark.parametrize("weights", [priority.WARD_WEIGHTS, priority.CATEGORY_WEIGHTS])
def test_weights_sum_to_one(weights):
    assert sum(weights.values()) == pytest.approx(1)


@pytest.mark.parametrize(("fractional", "middle"), [(False, 0.475), (True, 0.625)])
def test_ward_scores(three_wards, fractional, middle):
    scores_df = priority.leading_wards(three_wards, fractional=fractional)
    actual = [
        (row["ward_code"], row["priority_score"]) for row in collect_records(scores_df)
    ]
    assert actual == [("W002", middle), ("W003", 0.375), ("W001", 0.33)]
    assert (
        scores_df.schema["priority_score"].metadata["weights"] == priority.WARD_WEIGHTS
    )


def test_ward_category_without_resolutions_has_null_score_and_low_priority(three_wards):
    queue_df = priority.work_queue(priority.ward_category_scores(three_wards))
    assert values(queue_df, "ward_code", "priority_score", "priority_level") == [
        ("W001", 0.39, "LOW"),
        ("W002", 0.7, "CRITICAL"),
        ("W003", None, "LOW"),
    ]


def test_city_summary_rounds_average_half_up_and_rate_half_even(spark):
    resolved = [
        {"resolved_at": at(1), "status": "RESOLVED"},
        {"resolved_at": at(1, seconds=432)},
    ]
    summary_df = kpis.city_summary(facts_from_source(city(spark, resolved + [{}] * 14)))
    assert values(summary_df, "avg_resolution_days", "resolution_rate_pct") == [
        (1.01, 6.2)
    ]


def test_empty_facts_give_zero_counts_and_null_averages(spark):
    summary_df = kpis.city_summary(facts_from_source(city(spark, [])))
    assert values(summary_df, *summary_df.columns) == [(0, 0, 0, None, None)]


def test_ward_summary_filters_by_exact_ward_code(three_wards):
    assert values(kpis.ward_summary(three_wards, "W002"), "complaints", "critical") == [
        (20, 20)
    ]
    assert kpis.ward_summary(three_wards, "W2").isEmpty()


def test_category_trend_uses_given_period_and_end_date(three_wards):
    trend_df = kpis.category_trend(three_wards, 25, lit(at(40).date()))
    assert values(trend_df, "current_count", "previous_count") == [(26, 34)]


def test_repeat_window_includes_thirty_day_boundary_and_excludes_same_timestamp(spark):
    complaints_df = complaints(spark, [{"created_at": ts} for ts in AROUND_THIRTY_DAYS])
    for flagged_df in (
        history.with_repeat_flag(complaints_df),
        history.previous_reports(complaints_df),
    ):
        actual = [
            row["is_repeat_complaint"]
            for row in collect_records(flagged_df, "complaint_id")
        ]
        assert actual == [False, False, True, True, False]


def test_approx_percentiles_have_rank_error_within_half_a_percent(spark, data_dir):
    sql = f"""
        SELECT d.name AS department, k.name AS category, list_sort(list({ELAPSED_DAYS})) AS days
        FROM complaints JOIN departments d USING (department_id)
        JOIN categories k USING (category_id)
        WHERE resolved_at IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    result_df = reports.resolution_percentiles_approx(spark, data_dir)
    estimates = collect_records(result_df, "department_name", "category_name")
    for row, days in zip(
        estimates, run_sql(sql, data_dir)["days"].to_pylist(), strict=True
    ):
        assert row["resolved_count"] == len(days)
        for quantile in (0.5, 0.9, 0.99):
            min_rank = max(math.floor((quantile - 0.005) * len(days)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(days))
            assert (
                days[min_rank - 1]
                <= row[f"p{quantile * 100:.0f}_days"]
                <= days[max_rank - 1]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        WITH {facts_cte()}
        SELECT ward_code, period, count(*) AS complaint_count,
            count(DISTINCT citizen_id) AS reporters,
            count(DISTINCT location_id) AS affected_locations
        FROM (SELECT *, unnest([strftime(month, '%Y-%m'), 'all']) AS period FROM facts)
        GROUP BY ALL ORDER BY ALL"""
    estimates = collect_records(
        reports.distinct_reporters_approx(spark, data_dir), "ward_code", "period"
    )
    for row, exact in zip(estimates, run_sql(sql, data_dir).to_pylist(), strict=True):
        for column in ("reporters", "affected_locations"):
            assert row.pop(column) == pytest.approx(exact.pop(column), rel=0.05, abs=2)
        assert row == exact


def test_backlog_report_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, capsys
):
    reports.department_backlog(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(status,OPEN)" in plan
    assert "description" not in plan and "created_at" not in plan
