"""DuckDB SQL for the final tables of :mod:`wardlens.queries.streams`, less times of writing."""

from wardlens.queries.inputs_sql import SEVERITY_LIST, validated_lines_cte, utc_day
from wardlens.queries.operations_sql import REPLAYED_CHANGES

# CTEs: ``decoded`` (deduplicated messages with any rejection reason) and ``first_events``
# (the first valid event per complaint).
DECODED_EVENTS = f"""
parsed AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM (SELECT DISTINCT * FROM complaint_events)),
decoded AS (
    SELECT log_offset, logged_at, payload,
        if(json_type(body, '$.complaint_id') IN ('BIGINT', 'UBIGINT'),
            try_cast(body ->> '$.complaint_id' AS BIGINT), NULL) AS complaint_id,
        body ->> '$.category' AS category, body ->> '$.ward' AS ward,
        body ->> '$.severity' AS severity,
        if(json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(body ->> '$.timestamp' AS DOUBLE), NULL) AS seconds,
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
             WHEN complaint_id IS NULL THEN 'complaint_id'
             WHEN severity IS NULL OR severity NOT IN {SEVERITY_LIST} THEN 'severity'
             WHEN category IS NULL THEN 'category' WHEN ward IS NULL THEN 'ward' END AS reason
    FROM parsed),
first_events AS (
    SELECT * FROM decoded WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY log_offset) = 1)"""

PUBLISH_EVENTS = """
SELECT complaint_id, categories.name AS category, ward_code AS ward, severity,
    epoch_us(created_at) / 1000000 AS epoch_seconds
FROM complaints
LEFT JOIN categories USING (category_id)
LEFT JOIN locations USING (location_id)
LEFT JOIN wards USING (ward_id)"""

STREAM_INGEST = f"""
WITH {DECODED_EVENTS}
SELECT complaint_id, category, ward, severity FROM first_events"""

STREAM_REJECTS = f"""
WITH {DECODED_EVENTS}
SELECT log_offset, reason, payload FROM decoded WHERE reason IS NOT NULL"""

STREAM_WARD_DAILY = f"""
WITH {DECODED_EVENTS}
SELECT ward,
    if(seconds BETWEEN 0 AND 4102444800, DATE '1970-01-01' + floor(seconds / 86400)::INTEGER,
        {utc_day("logged_at")}) AS event_date,
    count(*) AS complaint_count, count(*) FILTER (severity IN ('HIGH', 'CRITICAL')) AS urgent_count
FROM first_events GROUP BY ALL"""

REALTIME_RECONCILE = f"""
SELECT complaint_id, s.epoch_seconds IS NOT NULL AS is_stored,
    if(is_stored, coalesce(e.category = s.category, false), NULL) AS same_category,
    if(is_stored, coalesce(e.severity = s.severity, false), NULL) AS same_severity,
    if(is_stored, coalesce(s.ward = if(regexp_full_match(e.ward, 'W[0-9][0-9]?'),
        'W' || lpad(e.ward[2:], 3, '0'), e.ward), false), NULL) AS same_ward
FROM ({STREAM_INGEST}) e LEFT JOIN ({PUBLISH_EVENTS}) s USING (complaint_id)"""

STREAM_FILE_INGEST = (
    f"WITH {validated_lines_cte('file_date, complaint_id')} SELECT * FROM staged"
)

STREAM_UPDATES = f"""
WITH RECURSIVE {REPLAYED_CHANGES}
SELECT * EXCLUDE (applied, refused) FROM final_states WHERE applied > 0"""

STREAM_SLA_ALERTS = """
SELECT complaint_id, department_id, created_at + INTERVAL 168 HOURS AS due_at,
    if(status IN ('OPEN', 'IN_PROGRESS'), 'overdue', 'resolved_late') AS kind
FROM complaints
WHERE if(kind = 'overdue', (SELECT max(created_at) FROM complaints), resolved_at) > due_at"""
