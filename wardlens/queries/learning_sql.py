"""DuckDB SQL for those results of :mod:`wardlens.queries.learning` that need no fitted model."""

from wardlens.queries.inputs_sql import (
    CURRENT_PREDICTIONS,
    ELAPSED_DAYS,
    LOADED_COMPLAINTS,
    SEVERITY_LIST,
    THIRTY_DAYS_MICROS,
    PARSED_LINES,
    facts_cte,
)

_NUMERIC_FEATURES = (
    "repeat_count category_30d_count ward_30d_count ward_workload description_length hour_of_day"
).split()

_WITH_PAIRS = f"""
WITH {CURRENT_PREDICTIONS},
pairs AS (
    SELECT *, {ELAPSED_DAYS} AS actual, predicted_days - actual AS error
    FROM complaints JOIN predicted USING (complaint_id)),
graded AS (
    SELECT * FROM pairs
    WHERE severity IN {SEVERITY_LIST} AND predicted_severity IN {SEVERITY_LIST}),
severities AS (SELECT unnest(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL']) AS label)"""


def _prior_count(partition_keys: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_keys} ORDER BY created_at, line_no) - 1)"


def _recent_count(partition_key: str) -> str:
    expired_frame = (
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {THIRTY_DAYS_MICROS} PRECEDING"
    )
    return f"{_prior_count(partition_key)} - count(*) OVER (PARTITION BY {partition_key} ORDER BY micros {expired_frame})"


BUILD_FEATURES = f"""
WITH {PARSED_LINES},
dated AS (
    SELECT *, epoch_us(created_at) AS micros, make_timestamp(micros) AS clock
    FROM cells WHERE created_at IS NOT NULL)
SELECT line_no, complaint_id, created_at, category, description, ward, department, severity, status,
    resolved_at, {_prior_count("ward, category")} AS repeat_count, repeat_count AS ward_category_count,
    {_recent_count("category")} AS category_30d_count, {_recent_count("ward")} AS ward_30d_count,
    coalesce(length(description), 0)::INTEGER AS description_length,
    hour(clock)::INTEGER AS hour_of_day, (isodow(clock) - 1)::INTEGER AS day_of_week,
    month(clock)::INTEGER AS month, {_prior_count("ward")} AS ward_workload,
    {ELAPSED_DAYS} AS resolution_time_days, latitude, longitude
FROM dated"""

_SCALED_FEATURES = ", ".join(
    f"{name} / coalesce(nullif((SELECT stddev_pop({name}) FROM fitted), 0), 1)"
    for name in _NUMERIC_FEATURES
)

ENCODE_FEATURES = f"""
WITH described AS ({BUILD_FEATURES}),
fitted AS (SELECT * FROM described WHERE severity IN {SEVERITY_LIST}),
indicators AS (
    SELECT v.category, stddev_pop((f.category IS NOT DISTINCT FROM v.category)::INTEGER) AS spread
    FROM (SELECT DISTINCT category FROM fitted) v, fitted f GROUP BY v.category)
SELECT line_no,
    list_position((SELECT list_sort(list(DISTINCT severity)) FROM fitted), severity) - 1
        AS label_code,
    list_concat(
        (SELECT list((i.category IS NOT DISTINCT FROM d.category)::INTEGER
            / coalesce(nullif(spread, 0), 1) ORDER BY i.category NULLS LAST) FROM indicators i),
        [{_SCALED_FEATURES}]) AS features
FROM described d"""

SCORE_INTO_WAREHOUSE = f"""
WITH {LOADED_COMPLAINTS}, {facts_cte("loaded")}
SELECT complaint_id, severity_score, resolution_time_days,
    EXISTS (SELECT 1 FROM cells c
            WHERE c.complaint_id = f.complaint_id AND c.created_at IS NOT NULL) AS scored
FROM facts f"""

SCORING_INPUT_CHECK = f"""
SELECT request_id, route, errors = '' AS accepted, errors FROM (
    SELECT *, if(route NOT IN ('severity', 'resolution', 'chained'), 'route', concat_ws(',',
        if(category IS NULL, 'category', NULL),
        if(route <> 'severity' AND department IS NULL, 'department', NULL),
        if(route <> 'resolution' OR severity IN {SEVERITY_LIST}, NULL, 'severity'),
        if(ward_code IS NULL, 'ward_code', NULL),
        if(repeat_count < 0, 'repeat_count', NULL),
        if(route <> 'resolution' AND category_30d_count < 0, 'category_30d_count', NULL),
        if(route <> 'resolution' AND ward_30d_count < 0, 'ward_30d_count', NULL),
        if(ward_workload < 0, 'ward_workload', NULL),
        if(description_length < 0, 'description_length', NULL),
        if(hour_of_day NOT BETWEEN 0 AND 23, 'hour_of_day', NULL),
        if(route <> 'severity' AND day_of_week NOT BETWEEN 0 AND 6, 'day_of_week', NULL),
        if(route <> 'severity' AND month NOT BETWEEN 1 AND 12, 'month', NULL))) AS errors
    FROM prediction_requests)"""

PREDICT_FALLBACK = f"""
SELECT request_id, r.route,
    CASE WHEN r.route = 'resolution' THEN NULL WHEN repeat_count >= 5 THEN 'CRITICAL'
         WHEN repeat_count >= 2 THEN 'HIGH' ELSE 'MEDIUM' END AS predicted_severity,
    CASE CASE r.route WHEN 'resolution' THEN severity WHEN 'chained' THEN predicted_severity END
        WHEN 'LOW' THEN 3 WHEN 'MEDIUM' THEN 6 WHEN 'HIGH' THEN 10 WHEN 'CRITICAL' THEN 15
    END::DOUBLE AS predicted_resolution_days
FROM prediction_requests r JOIN ({SCORING_INPUT_CHECK}) USING (request_id) WHERE accepted"""

PREDICTION_DISTRIBUTION = """
SELECT run_date, predicted_severity, count(*) AS prediction_count
FROM prior_predictions WHERE predicted_severity IS NOT NULL GROUP BY ALL"""

PREDICTION_STATS = """
SELECT run_date, count(days) AS value_count, avg(days) AS mean_days,
    stddev_samp(days) AS stddev_days, min(days) AS min_days, quantile_cont(days, 0.25) AS q1_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS q3_days,
    max(days) AS max_days
FROM (SELECT run_date,
        if(isfinite(predicted_resolution_days), predicted_resolution_days, NULL) AS days
      FROM prior_predictions)
GROUP BY run_date"""

SEVERITY_CLASS_REPORT = f"""
{_WITH_PAIRS},
classes AS (
    SELECT label,
        coalesce((SELECT avg((severity = label)::INTEGER) FROM graded
                  WHERE predicted_severity = label), 0) AS p,
        coalesce((SELECT avg((predicted_severity = label)::INTEGER) FROM graded
                  WHERE severity = label), 0) AS r,
        (SELECT count(*) FROM graded WHERE severity = label) AS n
    FROM severities),
scored AS (SELECT label, p, r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, n FROM classes)
SELECT label, p AS precision, r AS recall, f AS f1, n::BIGINT AS support,
    coalesce((SELECT avg((severity = predicted_severity)::INTEGER) FROM graded), 0) AS accuracy
FROM (
    SELECT * FROM scored
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM scored
    UNION ALL SELECT 'weighted avg', sum(p * n) / greatest(sum(n), 1),
        sum(r * n) / greatest(sum(n), 1), sum(f * n) / greatest(sum(n), 1), sum(n) FROM scored)"""

SEVERITY_CONFUSION = f"""
{_WITH_PAIRS}
SELECT a.label AS actual_severity, p.label AS predicted_severity,
    (SELECT count(*) FROM graded g WHERE g.severity = a.label AND g.predicted_severity = p.label)
        AS complaint_count
FROM severities a, severities p"""

REGRESSION_METRICS = f"""
{_WITH_PAIRS}
SELECT count(*) AS pair_count, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    if(count(DISTINCT actual) > 1, 1 - sum(error * error) / sum(deviation * deviation), NULL) AS r2
FROM (SELECT *, actual - avg(actual) OVER () AS deviation FROM pairs WHERE error IS NOT NULL)"""

RESIDUAL_SUMMARY = f"""
{_WITH_PAIRS}
SELECT name AS category_name, severity, count(*) AS pair_count, avg(error) AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM pairs JOIN categories USING (category_id) WHERE error IS NOT NULL GROUP BY ALL"""
