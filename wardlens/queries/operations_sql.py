"""DuckDB SQL for the results of :mod:`wardlens.queries.operations`, less freely chosen ids."""

from wardlens.queries.inputs_sql import (
    LOADED_COMPLAINTS,
    GEOLOCATED_LINES,
    SEVERITY_LIST,
    STATUS_LIST,
    validated_lines_cte,
    nearest_location_sql,
)

_RESPONSE_COLUMNS = """category_id, location_id, department_id, description, severity, status, is_synthetic,
    created_at, resolved_at"""

# CTEs for the ward upsert (``merged_wards``) and location file validation
# (``bad_lines`` and ``accepted_lines``).
REFERENCE_FILES = """
winning AS (
    SELECT * FROM raw_wards
    WHERE ward_code IS NOT NULL AND name IS NOT NULL AND population IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ward_code ORDER BY line_no DESC) = 1),
merged_wards AS (
    SELECT ward_code, name, population,
        if(ward_code IN (SELECT ward_code FROM wards), 'updated', 'inserted') AS outcome
    FROM winning
    UNION ALL
    SELECT ward_code, name, population, 'kept' FROM wards ANTI JOIN winning USING (ward_code)),
bad_lines AS (
    SELECT r.*, if(w.name IS NULL, 'unknown_ward', 'missing_coordinate') AS reason
    FROM raw_locations r LEFT JOIN merged_wards w USING (ward_code)
    WHERE w.name IS NULL OR latitude IS NULL OR longitude IS NULL),
accepted_lines AS (
    SELECT * FROM raw_locations JOIN merged_wards USING (ward_code)
    WHERE file_no NOT IN (SELECT file_no FROM bad_lines))"""

# CTEs that recursively replay ``patches`` in request order to build each complaint's ``states``.
REPLAYED_CHANGES = f"""
patches AS (
    SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY request_id) AS step,
        coalesce(status NOT IN {STATUS_LIST} OR severity NOT IN {SEVERITY_LIST}, false) AS bad_label
    FROM (SELECT DISTINCT * FROM complaint_requests WHERE verb = 'PATCH')),
states AS (
    SELECT complaint_id, 0::BIGINT AS step, NULL::BIGINT AS request_id, NULL::VARCHAR AS outcome,
        status AS old_status, status, severity, resolved_at
    FROM complaints
    UNION ALL
    SELECT s.complaint_id, p.step, p.request_id,
        CASE WHEN bad_label THEN 'bad_label'
             WHEN s.status = 'CLOSED' AND p.status = 'OPEN' THEN 'reopen_closed'
             ELSE 'applied' END AS verdict,
        s.status,
        if(verdict = 'applied', coalesce(p.status, s.status), s.status),
        if(verdict = 'applied', coalesce(p.severity, s.severity), s.severity),
        if(verdict = 'applied' AND p.status = 'RESOLVED' AND s.status <> 'RESOLVED',
            p.received_at, s.resolved_at)
    FROM states s JOIN patches p ON p.complaint_id = s.complaint_id AND p.step = s.step + 1),
final_states AS (
    SELECT complaint_id, status, severity, resolved_at,
        count(*) FILTER (outcome = 'applied') OVER own AS applied,
        count(*) FILTER (outcome <> 'applied') OVER own AS refused,
        max(request_id) FILTER (outcome = 'applied') OVER own AS last_request_id
    FROM states
    WINDOW own AS (PARTITION BY complaint_id)
    QUALIFY step = max(step) OVER own)"""

UPSERT_WARDS = f"WITH {REFERENCE_FILES} SELECT * FROM merged_wards"

LOAD_REFERENCE_DATA = f"""
WITH {REFERENCE_FILES}
SELECT 'stored' AS origin, location_id AS source_id, ward_code, m.name AS ward_name,
    latitude, longitude, address
FROM locations LEFT JOIN wards USING (ward_id) LEFT JOIN merged_wards m USING (ward_code)
UNION ALL
SELECT 'file', line_no, ward_code, name, latitude, longitude, address FROM accepted_lines"""

REFUSED_LOCATION_FILES = f"""
WITH {REFERENCE_FILES}
SELECT file_no, count(*) OVER (PARTITION BY file_no) AS bad_lines, line_no, ward_code, reason
FROM bad_lines
QUALIFY line_no = min(line_no) OVER (PARTITION BY file_no)"""

NEAREST_LOCATION = f"WITH {GEOLOCATED_LINES} {nearest_location_sql('located')}"

LOAD_COMPLAINTS = f"WITH {LOADED_COMPLAINTS} SELECT * FROM loaded"

UNMATCHED_STAGING = f"""
WITH {validated_lines_cte()}
SELECT complaint_id, category, department, ward,
    CASE WHEN category NOT IN (SELECT name FROM categories) THEN 'unknown_category'
         WHEN department IS NULL OR department NOT IN (SELECT name FROM departments)
            THEN 'unknown_department'
         WHEN ward NOT IN (SELECT ward_code FROM wards) THEN 'unknown_ward'
         WHEN line_no NOT IN (SELECT line_no FROM ({nearest_location_sql("staged")})) THEN 'no_location'
         WHEN complaint_id IN (SELECT complaint_id FROM complaints) THEN 'already_stored'
    END AS reason
FROM staged WHERE reason IS NOT NULL"""

CREATE_COMPLAINTS = """
WITH posts AS (
    SELECT DISTINCT *,
        CASE WHEN category_id IS NULL OR location_id IS NULL OR length(description) > 2000
                THEN 'bad_body'
             WHEN category_id NOT IN (SELECT category_id FROM categories) THEN 'unknown_category'
             WHEN location_id NOT IN (SELECT location_id FROM locations) THEN 'unknown_location'
             ELSE 'created' END AS outcome
    FROM complaint_requests WHERE verb = 'POST')
SELECT request_id, outcome, user_id AS citizen_id, category_id, location_id, description,
    coalesce(is_synthetic, false) AS is_synthetic, 'OPEN' AS status, received_at AS created_at
FROM posts WHERE outcome = 'created'
UNION ALL BY NAME
SELECT request_id, outcome FROM posts WHERE outcome <> 'created'"""

APPLY_UPDATES = f"""
WITH RECURSIVE {REPLAYED_CHANGES}
SELECT * EXCLUDE (last_request_id) FROM final_states"""

STATUS_CHANGE_LOG = f"""
WITH RECURSIVE {REPLAYED_CHANGES}
SELECT request_id, p.complaint_id, user_id AS updated_by,
    coalesce(s.outcome, if(bad_label, 'bad_label', 'unknown_complaint')) AS outcome,
    old_status, s.status AS new_status, note, received_at AS created_at
FROM patches p LEFT JOIN states s USING (request_id)"""

SERVE_REQUESTS = f"""
WITH RECURSIVE
submitted AS (
    SELECT *, if(outcome = 'created', (SELECT coalesce(max(complaint_id), 0) FROM complaints)
        + row_number() OVER (PARTITION BY outcome ORDER BY request_id), NULL) AS complaint_id
    FROM ({CREATE_COMPLAINTS})),
known AS (
    SELECT * FROM complaints
    UNION ALL BY NAME
    SELECT * EXCLUDE (request_id, outcome), request_id AS since
    FROM submitted WHERE outcome = 'created'),
calls AS (
    SELECT DISTINCT request_id, verb, complaint_id, received_at,
        if(verb = 'PATCH', status, NULL) AS sent_status,
        if(verb = 'PATCH', severity, NULL) AS sent_severity,
        coalesce(sent_status NOT IN {STATUS_LIST} OR sent_severity NOT IN {SEVERITY_LIST}, false)
            AS bad_label
    FROM complaint_requests WHERE verb IN ('PATCH', 'GET')),
steps AS (
    SELECT calls.*, row_number() OVER (PARTITION BY complaint_id ORDER BY request_id) AS step
    FROM calls JOIN known USING (complaint_id) WHERE since IS NULL OR since < request_id),
states AS (
    SELECT complaint_id, 0::BIGINT AS step, NULL::BIGINT AS request_id, NULL::VARCHAR AS outcome,
        status, severity, resolved_at
    FROM known
    UNION ALL
    SELECT s.complaint_id, p.step, p.request_id,
        CASE WHEN verb = 'GET' THEN 'found' WHEN bad_label THEN 'bad_label'
             WHEN status = 'CLOSED' AND sent_status = 'OPEN' THEN 'reopen_closed'
             ELSE 'applied' END AS verdict,
        if(verdict = 'applied', coalesce(sent_status, status), status),
        if(verdict = 'applied', coalesce(sent_severity, severity), severity),
        if(verdict = 'applied' AND sent_status = 'RESOLVED' AND status <> 'RESOLVED',
            received_at, resolved_at)
    FROM states s JOIN steps p ON p.complaint_id = s.complaint_id AND p.step = s.step + 1)
SELECT request_id, verb,
    coalesce(outcome, if(bad_label, 'bad_label', 'unknown_complaint')) AS outcome,
    calls.complaint_id, {_RESPONSE_COLUMNS}
FROM calls
LEFT JOIN (SELECT request_id, outcome FROM states) USING (request_id)
LEFT JOIN (
    SELECT * EXCLUDE (outcome)
    FROM states JOIN (SELECT * EXCLUDE (status, severity, resolved_at) FROM known)
        USING (complaint_id)
    WHERE outcome IN ('applied', 'found')
) USING (request_id)
UNION ALL BY NAME
SELECT * EXCLUDE (citizen_id), 'POST' AS verb FROM submitted"""

COMPLAINT_LOOKUP = f"""
SELECT request_id, complaint_id, status IS NOT NULL AS found, {_RESPONSE_COLUMNS}
FROM (SELECT DISTINCT request_id, complaint_id FROM complaint_requests WHERE verb = 'GET')
LEFT JOIN complaints USING (complaint_id)"""

LIST_COMPLAINTS = f"""
SELECT complaint_id, row_number() OVER (ORDER BY created_at DESC, complaint_id) AS list_position,
    {_RESPONSE_COLUMNS}
FROM complaints WHERE status = 'OPEN'
QUALIFY list_position BETWEEN 51 AND 100"""
