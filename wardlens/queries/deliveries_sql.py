"""DuckDB SQL for the results of :mod:`wardlens.queries.deliveries`."""

from wardlens.queries.inputs_sql import (
    COLUMN_LIST,
    COLUMN_NAMES,
    ELAPSED_DAYS,
    GEOLOCATED_LINES,
    PARSED_LINES,
    validated_lines_cte,
    utc_day,
)

_DATE_KEY = f"strftime({utc_day('created_at')}, '%Y%m%d')::INTEGER AS date_key"

CSV_SCAN = f"WITH {PARSED_LINES} SELECT * FROM cells"

INGEST_STAGING = f"WITH {validated_lines_cte()} SELECT {COLUMN_LIST} FROM staged"

QUARANTINE_COMPLAINTS = f"""
WITH {validated_lines_cte()}
SELECT line_no, complaint_id, outcome, reasons FROM assessed WHERE outcome <> 'valid'"""

QUALITY_REPORT = f"""
WITH {validated_lines_cte("file_date, complaint_id")}
SELECT file_date, count(*) AS received,
    count(*) FILTER (outcome = 'valid') AS valid,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'missing') AS missing
FROM assessed GROUP BY file_date"""

REJECTION_CAUSES = f"""
SELECT outcome, reason, count(*) AS line_count,
    count(*) FILTER (NOT contains(reasons, ',')) AS sole_cause_count
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM ({QUARANTINE_COMPLAINTS}))
GROUP BY outcome, reason"""

CLEAN_TRANSFORM = rf"""
WITH {GEOLOCATED_LINES}
SELECT * EXCLUDE (file_date)
    REPLACE (upper(regexp_replace(trim(category, ' '), '[\t-\r -]+', '_', 'g')) AS category),
    {_DATE_KEY}
FROM located"""

TRANSFORM_COMPLAINTS = f"""
WITH {GEOLOCATED_LINES}
SELECT ward, {_DATE_KEY}, count(*) AS complaint_count, avg({ELAPSED_DAYS}) AS avg_resolution_days
FROM located GROUP BY ALL"""

COMPLAINT_PROFILE = f"""
WITH {PARSED_LINES}
SELECT dimension, value, count(*) AS row_count, count(*) FILTER (is_synthetic) AS synthetic_count
FROM (
    SELECT 'category' AS dimension, category AS value, is_synthetic FROM cells
    UNION ALL SELECT 'ward', ward, is_synthetic FROM cells
    UNION ALL SELECT 'month', strftime({utc_day("created_at")}, '%Y-%m'), is_synthetic FROM cells)
GROUP BY dimension, value"""

MISSING_VALUE_PROFILE = f"WITH {PARSED_LINES}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count,
        count(*) - count(sent.{name}) AS null_count,
        count(sent.{name}) - count(cells.{name}) AS unreadable_count
    FROM sent JOIN cells USING (line_no)""" for name in COLUMN_NAMES)
