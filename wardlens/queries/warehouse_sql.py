"""DuckDB SQL for the results of :mod:`wardlens.queries.warehouse`, less the surrogate keys."""

from wardlens.queries import reports_sql
from wardlens.queries.inputs_sql import (
    LOADED_COMPLAINTS,
    facts_cte,
    mean_from_hundredths,
    utc_day,
)
from wardlens.queries.operations_sql import REFERENCE_FILES, REPLAYED_CHANGES

_FACT_COLUMNS = """date_key, location_id, category_name, severity_score, resolution_time_days,
    status, is_repeat_complaint"""

REFRESH_WAREHOUSE = f"""
WITH {facts_cte()}
SELECT complaint_id, ward_code, department_name, predicted_severity, predicted_resolution_days,
    {_FACT_COLUMNS}
FROM facts"""

REFRESH_WAREHOUSE_INCREMENTAL = f"""
(WITH {facts_cte()} SELECT complaint_id, 1 AS refresh_no, {_FACT_COLUMNS} FROM facts)
UNION ALL
(WITH {LOADED_COMPLAINTS}, {facts_cte("loaded")}
 SELECT complaint_id, 2, {_FACT_COLUMNS} FROM facts WHERE inserted)"""

_SYNCED_COLUMNS = (
    "date_key, severity_score, resolution_time_days, status, is_repeat_complaint"
)

SYNC_WAREHOUSE = f"""
WITH RECURSIVE {REPLAYED_CHANGES}, {LOADED_COMPLAINTS},
changed AS (
    SELECT l.* REPLACE (coalesce(f.status, l.status) AS status,
        coalesce(f.severity, l.severity) AS severity,
        coalesce(f.resolved_at, l.resolved_at) AS resolved_at)
    FROM loaded l LEFT JOIN final_states f USING (complaint_id)),
earlier AS (WITH {facts_cte()} SELECT complaint_id, struct_pack({_SYNCED_COLUMNS}) AS was FROM facts),
later AS (WITH {facts_cte("changed")} SELECT * FROM facts)
SELECT complaint_id, {_SYNCED_COLUMNS},
    CASE WHEN inserted THEN 'inserted' WHEN was IS DISTINCT FROM struct_pack({_SYNCED_COLUMNS})
         THEN 'updated' ELSE 'unchanged' END AS change,
    if(inserted, NULL, predicted_severity) AS predicted_severity,
    if(inserted, NULL, predicted_resolution_days) AS predicted_resolution_days
FROM later LEFT JOIN earlier USING (complaint_id)"""

DIM_DATE = f"""
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date,
    day(full_date)::INTEGER AS day, month(full_date)::INTEGER AS month,
    year(full_date)::INTEGER AS year, quarter(full_date)::INTEGER AS quarter,
    (isodow(full_date) - 1)::INTEGER AS day_of_week, isodow(full_date) > 5 AS is_weekend
FROM (SELECT DISTINCT {utc_day("created_at")} AS full_date FROM complaints)"""

DIM_LOCATION = f"""
WITH {REFERENCE_FILES}
SELECT 1 AS load_no, location_id AS source_id, ward_code, name AS ward_name, latitude, longitude,
    population
FROM locations JOIN wards USING (ward_id)
UNION ALL
SELECT 2, line_no, ward_code, name, latitude, longitude, population FROM accepted_lines"""

MERGE_PREDICTIONS = f"""
WITH {facts_cte()}
SELECT complaint_id, predicted_severity, predicted_resolution_days, run_date FROM facts"""

WAREHOUSE_CHECKS = f"""
WITH {facts_cte()},
fact_checks AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(DISTINCT complaint_id) AS repeated_complaint_id,
        0 AS orphan_date, 0 AS orphan_location, 0 AS orphan_category, 0 AS orphan_department,
        count(*) - count(department_name) AS null_department,
        count(*) - count(severity_score) AS null_severity,
        count(*) FILTER (day_cents < 0) AS negative_duration
    FROM facts)
SELECT *, violations = 0 AS passed FROM (
    SELECT check_name, rows_checked, violations FROM (
        UNPIVOT fact_checks ON COLUMNS(* EXCLUDE rows_checked)
        INTO NAME check_name VALUE violations)
    UNION ALL
    SELECT 'complaint_without_fact', count(*), count(*) - count(ward_code)
    FROM complaints LEFT JOIN facts USING (complaint_id)
    UNION ALL
    SELECT 'location_without_dimension', count(*), count(*) - count(ward_code)
    FROM locations LEFT JOIN wards USING (ward_id)
    UNION ALL
    SELECT 'prediction_without_fact', count(*), count(*) - count(ward_code)
    FROM prior_predictions LEFT JOIN facts USING (complaint_id))"""

REFRESH_KPIS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
        coalesce(sum({count_column}), 0)::BIGINT AS complaints_covered
    FROM ({query})"""
    for name, count_column, query in [
        ("dashboard_overview", "total_complaints", reports_sql.DASHBOARD_OVERVIEW),
        ("city_summary", "total_complaints", reports_sql.CITY_SUMMARY),
        ("top_wards", "complaint_count", reports_sql.TOP_WARDS),
        ("priority_queue", "complaint_count", reports_sql.PRIORITY_QUEUE),
    ]
)

# ``high_risk_complaints`` has one measure; elsewhere, all columns but keys and labels are measures.
PUBLISH_DASHBOARD = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, * FROM (
        SELECT {key}::VARCHAR AS row_key, COLUMNS({measures})::DOUBLE
        FROM ({getattr(reports_sql, name.upper())})
    ) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE row_key)))"""
    for name, key, measures in [
        ("dashboard_overview", "'all'", "*"),
        ("kpi_trend", "month", "* EXCLUDE month"),
        ("top_wards", "ward_code", "* EXCLUDE (ward_code, ward_name)"),
        ("ward_summary", "ward_code", "* EXCLUDE (ward_code, ward_name)"),
        ("ward_performance", "ward_code", "* EXCLUDE (ward_code, ward_name)"),
        ("ward_priority", "ward_code", "* EXCLUDE (ward_code, ward_name)"),
        ("location_density", "location_id", "* EXCLUDE (location_id, ward_code)"),
        ("department_performance", "department_name", "* EXCLUDE department_name"),
        ("high_risk_complaints", "complaint_id", "'predicted_resolution_days'"),
    ]
)

SQL_VIEWS = f"""
SELECT category_name, ward.complaint_count, ward.priority_score, priority_level,
    city.priority_score AS city_priority_score,
    (SELECT total_complaints FROM ({reports_sql.CITY_SUMMARY})) AS city_complaints
FROM ({reports_sql.PRIORITY_QUEUE}) ward
JOIN ({reports_sql.CATEGORY_PRIORITY}) city USING (category_name)
WHERE ward_code = 'W017'"""

DAILY_RUN = f"""
WITH {LOADED_COMPLAINTS}, {facts_cte("loaded")}
SELECT ward_code, month, count(*) AS complaint_count, count(*) FILTER (inserted) AS new_complaints,
    count(*) FILTER (status IN ('OPEN', 'IN_PROGRESS')) AS backlog,
    count(*) FILTER (is_repeat_complaint) AS repeat_complaints,
    count(*) FILTER (predicted_severity IN ('HIGH', 'CRITICAL')) AS predicted_high_risk,
    {mean_from_hundredths("day_cents", 2)} AS avg_resolution_days
FROM facts GROUP BY ward_code, month"""
