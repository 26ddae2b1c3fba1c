"""DuckDB common table expressions (CTEs) shared by the other ``*_sql`` modules.

Each rule is implemented naively, with correlated subqueries, all-pairs joins and recursion,
so that the reference queries are independent of the Spark implementation they verify.
"""


def round_half_up(numerator: str, denominator: str, places: int) -> str:
    """Build SQL that divides two integers, rounding half away from zero in integer arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    scaled_quotient = (
        f"(2 * {10**places} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"((sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DOUBLE / {10**places})"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_month(timestamp: str) -> str:
    return f"date_trunc('month', {utc_day(timestamp)})::DATE"


def _parse_text(cell: str) -> str:
    null_markers = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'"
    return f"CASE WHEN {cell} NOT IN ({null_markers}) THEN {cell} END AS {cell}"


def _parse_number(cell: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    is_parseable = f"regexp_full_match({cell}, '{pattern}')"
    return (
        f"CASE WHEN {is_parseable} THEN try_cast(trim({cell}) AS DOUBLE) END AS {cell}"
    )


def _parse_timestamp(cell: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *"
    is_parseable = (
        f"regexp_full_match({cell}, '{pattern}') AND trim({cell}) NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_parseable} THEN try_cast(trim({cell}) || '+00' AS TIMESTAMPTZ) END AS {cell}"


def _normalize_label(cell: str) -> str:
    return (
        f"upper(regexp_replace({cell}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g'))"
    )


_WHITESPACE = r"\t-\r\x{85}\p{Z}"
_TEXT_COLUMNS = (
    "created_at category latitude longitude ward description severity status department resolved_at"
).split()

COLUMN_NAMES = ["complaint_id", *_TEXT_COLUMNS, "is_synthetic"]
COLUMN_LIST = ", ".join(COLUMN_NAMES)
SEVERITY_LIST = "('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')"
STATUS_LIST = "('OPEN', 'IN_PROGRESS', 'RESOLVED', 'CLOSED')"
SEVERITY_PERCENT = "25 * list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity)"
ELAPSED_MICROS = "(epoch_us(resolved_at) - epoch_us(created_at))"
ELAPSED_DAYS = f"({ELAPSED_MICROS} / 86400000000)"
THIRTY_DAYS_MICROS = 30 * 86_400_000_000

# Defines ``sent`` (null markers replaced with NULL) and ``cells`` (numbers and timestamps parsed).
PARSED_LINES = f"""
sent AS (SELECT * REPLACE ({", ".join(map(_parse_text, _TEXT_COLUMNS))}) FROM raw_complaints),
cells AS (
    SELECT * REPLACE (
        {_parse_timestamp("created_at")}, {_parse_timestamp("resolved_at")},
        {_parse_number("latitude")}, {_parse_number("longitude")})
    FROM sent)"""


def validated_lines_cte(dedup_key: str = "complaint_id") -> str:
    """Build the CTEs ``assessed`` (all rows with validation outcomes) and ``staged`` (valid rows)."""
    required = [
        "complaint_id",
        "created_at",
        "category",
        "latitude",
        "longitude",
        "ward",
    ]
    null_checks = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in required
    )
    return f"""{PARSED_LINES},
normalized AS (
    SELECT * REPLACE (
        regexp_replace({_normalize_label("category")}, '[{_WHITESPACE}-]+', '_', 'g') AS category,
        {_normalize_label("severity")} AS severity, {_normalize_label("status")} AS status)
    FROM cells JOIN (SELECT line_no, concat_ws(',', {null_checks}) AS absent FROM sent) USING (line_no)),
examined AS (
    SELECT *,
        row_number() OVER (PARTITION BY {dedup_key}, absent = '' ORDER BY line_no) AS copy_no,
        concat_ws(',',
            if(category IN ('POTHOLE', 'STREETLIGHT', 'GARBAGE', 'WATER_LEAK', 'DRAINAGE',
                'ILLEGAL_PARKING'), NULL, 'category'),
            if(status IN {STATUS_LIST}, NULL, 'status'),
            if(severity IN {SEVERITY_LIST}, NULL, 'severity'),
            if(latitude BETWEEN 12.85 AND 13.10 AND longitude BETWEEN 77.45 AND 77.75,
                NULL, 'coordinates'),
            if(created_at IS NULL, 'created_at', NULL),
            if(resolved_at < created_at, 'resolution_order', NULL),
            if(status IN ('RESOLVED', 'CLOSED') AND resolved_at IS NULL
                OR status IN ('OPEN', 'IN_PROGRESS') AND resolved_at IS NOT NULL,
                'status_consistency', NULL)) AS broken
    FROM normalized),
assessed AS (
    SELECT *,
        CASE WHEN absent <> '' THEN 'missing' WHEN copy_no > 1 THEN 'duplicate'
             WHEN broken <> '' THEN 'invalid' ELSE 'valid' END AS outcome,
        CASE WHEN absent <> '' THEN absent WHEN copy_no > 1 THEN 'complaint_id'
             ELSE broken END AS reasons
    FROM examined),
staged AS (SELECT file_date, line_no, {COLUMN_LIST} FROM assessed WHERE outcome = 'valid')"""


def nearest_location_sql(points: str) -> str:
    """Build a query that matches each row of ``points`` to the nearest location in its ward."""
    return f"""
    SELECT line_no, location_id,
        (p.latitude - l.latitude) * (p.latitude - l.latitude)
            + (p.longitude - l.longitude) * (p.longitude - l.longitude) AS squared_distance
    FROM {points} p JOIN wards ON ward = ward_code JOIN locations l USING (ward_id)
    WHERE isfinite(l.latitude) AND isfinite(l.longitude)
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY squared_distance, location_id) = 1"""


# Defines ``located``: the parsed rows with valid coordinates.
GEOLOCATED_LINES = f"""{PARSED_LINES},
located AS (
    SELECT * FROM cells WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""

# Defines ``loaded``: the complaints table after inserting the new staged rows.
LOADED_COMPLAINTS = f"""{validated_lines_cte()},
loaded AS (
    SELECT *, false AS inserted FROM complaints
    UNION ALL
    SELECT complaint_id, NULL, category_id, department_id, location_id, s.description, severity,
        status, coalesce(is_synthetic, false), created_at, resolved_at, true
    FROM staged s
    JOIN ({nearest_location_sql("staged")}) USING (line_no)
    JOIN categories c ON c.name = category
    JOIN departments d ON d.name = department
    WHERE complaint_id NOT IN (SELECT complaint_id FROM complaints))"""

# Defines ``predicted``: the latest prediction per complaint, with ties broken by lowest ``line_no``.
CURRENT_PREDICTIONS = """
predicted AS (
    SELECT complaint_id, run_date, predicted_severity,
        if(isfinite(predicted_resolution_days), predicted_resolution_days, NULL) AS predicted_days
    FROM prior_predictions
    QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY run_date DESC, line_no) = 1)"""


def facts_cte(complaints: str = "complaints") -> str:
    """Build the ``facts`` CTE, including scores and days as integer hundredths for exact means."""
    return f"""{CURRENT_PREDICTIONS},
facts AS (
    SELECT c.*, l.latitude, l.longitude, ward_code, w.name AS ward_name, population,
        k.name AS category_name, d.name AS department_name, predicted_severity, run_date,
        {utc_day("created_at")} AS full_date,
        {utc_month("created_at")} AS month,
        strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
        {SEVERITY_PERCENT} AS severity_cents,
        severity_cents / 100 AS severity_score,
        {round_half_up(ELAPSED_MICROS, "864000000", 0)}::BIGINT AS day_cents,
        day_cents / 100 AS resolution_time_days,
        round(predicted_days::VARCHAR::DECIMAL(34, 16) * 100)::HUGEINT AS predicted_cents,
        predicted_cents / 100 AS predicted_resolution_days,
        EXISTS (
            SELECT 1 FROM {complaints} e
            WHERE e.location_id = c.location_id AND e.category_id = c.category_id
              AND epoch_us(c.created_at) - epoch_us(e.created_at) BETWEEN 1 AND {THIRTY_DAYS_MICROS}
        ) AS is_repeat_complaint
    FROM {complaints} c
    JOIN locations l USING (location_id)
    JOIN wards w USING (ward_id)
    JOIN categories k USING (category_id)
    LEFT JOIN departments d USING (department_id)
    LEFT JOIN predicted USING (complaint_id))"""


def mean_from_hundredths(column: str, places: int) -> str:
    """Build SQL for the rounded mean of a column stored as integer hundredths."""
    return round_half_up(f"sum({column})", f"100 * count({column})", places)


def percent_where(condition: str) -> str:
    return round_half_up(f"100 * count(*) FILTER ({condition})", "count(*)", 2)
