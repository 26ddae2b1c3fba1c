"""DuckDB SQL for the results of :mod:`wardlens.queries.reports`."""

from wardlens.queries.inputs_sql import (
    THIRTY_DAYS_MICROS,
    facts_cte,
    round_half_up,
    mean_from_hundredths,
    percent_where,
    utc_day,
)

_OVERVIEW = f"""
    count(*) AS total_complaints,
    count(*) FILTER (status = 'OPEN') AS open_complaints,
    count(*) FILTER (status = 'IN_PROGRESS') AS in_progress_complaints,
    count(*) FILTER (status IN ('RESOLVED', 'CLOSED')) AS resolved_complaints,
    {percent_where("status IN ('RESOLVED', 'CLOSED')")} AS resolution_rate_percent,
    {mean_from_hundredths("day_cents", 2)} AS avg_actual_resolution_days,
    {mean_from_hundredths("predicted_cents", 2)} AS avg_predicted_resolution_days,
    count(*) FILTER (severity = 'CRITICAL') AS critical_actual_complaints,
    count(*) FILTER (predicted_severity = 'CRITICAL') AS critical_predicted_complaints,
    count(*) FILTER (predicted_severity IN ('HIGH', 'CRITICAL')) AS high_risk_predicted_complaints,
    {percent_where("is_repeat_complaint")} AS repeat_complaint_rate_percent"""

# Defines the CTEs ``facts``, ``monthly`` and ``last_month`` (each ward's latest monthly growth).
WARD_MONTHS = f"""{facts_cte()},
monthly AS (
    SELECT *, lag(complaint_count) OVER (PARTITION BY ward_code ORDER BY month) AS prev_month_count,
        {round_half_up("100 * (complaint_count - prev_month_count)", "prev_month_count", 1)}
            AS growth_pct,
        rank() OVER (PARTITION BY month ORDER BY complaint_count DESC)::INTEGER AS rank_in_month
    FROM (SELECT ward_code, ward_name, month, count(*) AS complaint_count FROM facts GROUP BY ALL)),
last_month AS (
    SELECT ward_code, coalesce(growth_pct, 0) AS growth_pct,
        coalesce(100 * (complaint_count - prev_month_count) / prev_month_count, 0) AS growth
    FROM monthly QUALIFY month = max(month) OVER (PARTITION BY ward_code))"""


def _round_three_places(value: str) -> str:
    return f"round(({value})::DECIMAL(28, 12), 3)::DOUBLE"


def _with_factors(share: str) -> str:
    """Build the ``factors`` CTE, applying SQL function ``share`` to scaled volume and population."""

    def min_max_scale(column: str) -> str:
        min_expr = f"min({column}) OVER ()"
        max_expr = f"max({column}) OVER ()"
        return (
            f"coalesce(({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0)"
        )

    return f"""
WITH {WARD_MONTHS},
measured AS (
    SELECT ward_code, ward_name, population::BIGINT AS population, count(*) AS volume,
        coalesce(avg(severity_cents) / 100, 0) AS severity, avg(day_cents) AS days,
        avg(is_repeat_complaint::INTEGER) AS repeats,
        {percent_where("is_repeat_complaint")} AS repeat_rate_percent
    FROM facts GROUP BY ALL),
factors AS (
    SELECT *, {share}({min_max_scale("volume")}) AS frequency, {min_max_scale("growth")} AS growing,
        {share}({min_max_scale("population")}) AS residents, {min_max_scale("days")} AS delay
    FROM measured JOIN last_month USING (ward_code))"""


def _ward_scores(share: str) -> str:
    score_expr = """0.30 * severity + 0.20 * frequency + 0.15 * growing + 0.15 * repeats
        + 0.10 * residents + 0.10 * delay"""
    return f"""{_with_factors(share)}
SELECT ward_code, ward_name, {_round_three_places(score_expr)} AS priority_score,
    {_round_three_places("severity")} AS severity_score, {_round_three_places("frequency")} AS frequency_score,
    growth_pct, repeat_rate_percent, {_round_three_places("residents")} AS population_score,
    {_round_three_places("delay")} AS delay_score
FROM factors"""


def _group_scores(group_keys: str) -> str:
    score_expr = """0.40 * avg(severity_cents) / 100 + 0.30 * count(*) / max(count(*)) OVER ()
        + 0.20 * avg(is_repeat_complaint::INTEGER)
        + 0.10 * avg(day_cents) / nullif(max(avg(day_cents)) OVER (), 0)"""
    return f"""
WITH {facts_cte()}
SELECT {group_keys}, count(*) AS complaint_count, {mean_from_hundredths("severity_cents", 3)} AS severity_score,
    {percent_where("is_repeat_complaint")} AS repeat_rate_percent,
    {mean_from_hundredths("day_cents", 2)} AS avg_resolution_days, {_round_three_places(score_expr)} AS priority_score
FROM facts GROUP BY {group_keys}"""


WARD_PRIORITY = (
    f"{_ward_scores('floor')} ORDER BY priority_score DESC, ward_code LIMIT 10"
)

WARD_PRIORITY_FRACTIONAL = _ward_scores("")

PRIORITY_FACTORS = f"""{_with_factors("floor")}
SELECT *, value * weight AS points FROM (
    SELECT ward_code, ward_name,
        unnest(['severity', 'frequency', 'growth', 'repeat', 'population', 'delay']) AS factor,
        unnest([severity, frequency, growing, repeats, residents, delay]) AS value,
        unnest([0.30, 0.20, 0.15, 0.15, 0.10, 0.10])::DOUBLE AS weight
    FROM factors)"""

CATEGORY_PRIORITY = _group_scores("category_name")

WARD_CATEGORY_PRIORITY = f"""
SELECT ward_code, ward_name, category_name, population, complaint_count,
    {round_half_up("10000 * complaint_count", "population", 2)} AS complaints_per_10000,
    severity_score, repeat_rate_percent, avg_resolution_days, priority_score
FROM ({_group_scores("ward_code, ward_name, category_name, population")})"""

PRIORITY_QUEUE = f"""
SELECT * EXCLUDE (population),
    CASE WHEN priority_score >= 0.65 THEN 'CRITICAL' WHEN priority_score >= 0.60 THEN 'HIGH'
         WHEN priority_score >= 0.55 THEN 'MEDIUM' ELSE 'LOW' END AS priority_level
FROM ({WARD_CATEGORY_PRIORITY})"""

DASHBOARD_OVERVIEW = f"WITH {facts_cte()} SELECT {_OVERVIEW} FROM facts"

KPI_TREND = f"WITH {facts_cte()} SELECT month, {_OVERVIEW} FROM facts GROUP BY month"

WARD_PERFORMANCE = f"""
WITH {facts_cte()}
SELECT ward_code, ward_name, {_OVERVIEW} FROM facts GROUP BY ward_code, ward_name"""

KPI_SLICES = f"""
WITH {facts_cte()}
SELECT ward_code, category_name, month, is_synthetic, count(*) AS total_complaints,
    count(*) FILTER (status = 'OPEN') AS open_complaints,
    count(*) FILTER (status IN ('RESOLVED', 'CLOSED')) AS resolved_complaints,
    count(*) FILTER (severity = 'CRITICAL') AS critical_complaints,
    resolved_complaints / total_complaints AS resolution_rate,
    avg(day_cents) / 100 AS avg_resolution_days
FROM facts GROUP BY CUBE (ward_code, category_name, month, is_synthetic) HAVING count(*) > 0"""

CITY_SUMMARY = f"""
WITH {facts_cte()}
SELECT count(*) AS total_complaints, count(*) FILTER (status = 'RESOLVED') AS resolved,
    count(*) FILTER (status IN ('OPEN', 'IN_PROGRESS')) AS backlog,
    {mean_from_hundredths("day_cents", 2)} AS avg_resolution_days,
    round_even(1000 * resolved / nullif(total_complaints, 0), 0) / 10 AS resolution_rate_pct
FROM facts"""

WARD_SUMMARY = f"""
WITH {facts_cte()}
SELECT ward_code, ward_name, count(*) AS complaints,
    count(*) FILTER (severity IN ('HIGH', 'CRITICAL')) AS critical,
    count(*) FILTER (status = 'OPEN') AS backlog, {mean_from_hundredths("day_cents", 1)} AS avg_resolution_days
FROM facts GROUP BY ALL"""

DEPARTMENT_BACKLOG = f"""
WITH {facts_cte()}
SELECT department_name, count(*) AS backlog
FROM facts WHERE status = 'OPEN' AND department_name IS NOT NULL GROUP BY ALL"""

DEPARTMENT_PERFORMANCE = f"""
WITH {facts_cte()},
aged AS (
    SELECT *, epoch_us(if(status IN ('OPEN', 'IN_PROGRESS'),
        (SELECT max(created_at) FROM complaints), resolved_at)) - epoch_us(created_at) AS age
    FROM facts)
SELECT name AS department_name, count(complaint_id) AS total_complaints,
    count(*) FILTER (status = 'OPEN') AS backlog,
    count(*) FILTER (status IN ('RESOLVED', 'CLOSED')) / count(*) AS resolution_rate,
    avg(day_cents) / 100 AS avg_resolution_days,
    count(*) FILTER (age > 7 * 86400000000) AS sla_breaches,
    sla_breaches / count(*) AS sla_breach_rate
FROM departments LEFT JOIN aged USING (department_id) GROUP BY name"""

TOP_WARDS = f"""
WITH {facts_cte()}
SELECT ward_code, ward_name, count(*) AS complaint_count
FROM facts GROUP BY ALL ORDER BY complaint_count DESC, ward_code LIMIT 10"""

TOP_WARD_NAMES = f"""
WITH {facts_cte()}
SELECT ward_name, count(*) AS complaint_count
FROM facts GROUP BY ALL ORDER BY complaint_count DESC, ward_name LIMIT 5"""

WARD_MONTHLY_TREND = f"WITH {WARD_MONTHS} SELECT * FROM monthly"

WARD_RANKING = (
    f"{WARD_MONTHLY_TREND} ORDER BY month DESC, rank_in_month, ward_code LIMIT 20"
)

CATEGORY_TREND = f"""
WITH {facts_cte()}
SELECT category_name, as_of,
    count(*) FILTER (as_of - full_date < 30) AS current_count,
    count(*) FILTER (as_of - full_date BETWEEN 30 AND 59) AS previous_count,
    100 * (current_count - previous_count) / nullif(previous_count, 0) AS growth_pct
FROM (SELECT *, max(full_date) OVER () AS as_of FROM facts) GROUP BY category_name, as_of"""

LOCATION_DENSITY = f"""
WITH {facts_cte()}
SELECT location_id, ward_code, latitude, longitude, count(*) AS complaint_count,
    count(*) / sum(count(*)) OVER (PARTITION BY ward_code) AS ward_share
FROM facts GROUP BY location_id, ward_code, latitude, longitude"""

HIGH_RISK_COMPLAINTS = f"""
WITH {facts_cte()}
SELECT complaint_id, ward_code, category_name, status, created_at, predicted_severity,
    predicted_resolution_days
FROM facts WHERE status IN ('OPEN', 'IN_PROGRESS') AND predicted_severity IN ('HIGH', 'CRITICAL')"""

REPEAT_FLAG = f"""
SELECT c.complaint_id, e.created_at AS previous_created_at,
    coalesce(epoch_us(c.created_at) - epoch_us(e.created_at) <= {THIRTY_DAYS_MICROS}, false)
        AS is_repeat_complaint
FROM complaints c ASOF LEFT JOIN complaints e
    ON c.location_id = e.location_id AND c.category_id = e.category_id
    AND c.created_at > e.created_at"""

REPEAT_EPISODES = f"""
WITH gaps AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at))
        OVER (PARTITION BY location_id, category_id ORDER BY created_at) AS gap
    FROM complaints),
numbered AS (
    SELECT *, count(*) FILTER (gap > {THIRTY_DAYS_MICROS})
        OVER (PARTITION BY location_id, category_id ORDER BY created_at) AS episode
    FROM gaps)
SELECT location_id, category_id, min(created_at) AS first_created_at,
    max(created_at) AS last_created_at, count(*) AS complaint_count,
    count(*) FILTER (status IN ('OPEN', 'IN_PROGRESS')) AS unresolved_count
FROM numbered GROUP BY location_id, category_id, episode HAVING count(*) > 1"""

DEPARTMENT_WORKLOAD = """
SELECT c.complaint_id, c.department_id,
    if(c.department_id IS NULL, NULL, count(e.complaint_id)) AS open_workload
FROM complaints c LEFT JOIN complaints e
    ON e.department_id = c.department_id AND e.created_at < c.created_at
    AND coalesce(e.resolved_at, 'infinity') > c.created_at
GROUP BY c.complaint_id, c.department_id"""

BACKLOG_HISTORY = f"""
WITH {facts_cte()},
spans AS (
    SELECT ward_code, full_date AS opened_on,
        if(resolved_at IS NULL, NULL, greatest({utc_day("resolved_at")}, full_date)) AS ended_on
    FROM facts),
days AS (
    SELECT ward_code, opened_on AS full_date FROM spans
    UNION SELECT ward_code, ended_on FROM spans WHERE ended_on IS NOT NULL)
SELECT ward_code, full_date, count(*) FILTER (opened_on = full_date) AS opened,
    count(*) FILTER (ended_on = full_date) AS ended,
    count(*) FILTER (opened_on <= full_date) - count(*) FILTER (ended_on <= full_date) AS backlog
FROM days JOIN spans USING (ward_code) GROUP BY ward_code, full_date"""
