"""DuckDB SQL for the results of :mod:`wardlens.queries.hotspots`. It lists all neighbours."""

from wardlens.queries.inputs_sql import (
    GEOLOCATED_LINES,
    SEVERITY_PERCENT,
    utc_day,
    utc_month,
)
from wardlens.queries.reports_sql import WARD_MONTHS, WARD_SUMMARY

# The great-circle distance between the rows ``a`` and ``b``.
_HAVERSINE_KM = """2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))"""


def _clustered_cte(
    points: str, id_column: str, eps_km: float = 0.75, min_samples: int = 8
) -> str:
    """Build DBSCAN CTEs ending in ``clustered``: ``points`` plus ``is_core`` and ``cluster``."""
    return f"""
sites AS (
    SELECT latitude, longitude, min({id_column}) AS site, count(*) AS weight
    FROM {points} GROUP BY ALL),
near AS (
    SELECT a.site, b.site AS other, b.weight
    FROM sites a JOIN sites b
        ON b.latitude BETWEEN a.latitude - {eps_km / 111} AND a.latitude + {eps_km / 111}
    WHERE {_HAVERSINE_KM} <= {eps_km}),
core AS (SELECT site FROM near GROUP BY site HAVING sum(weight) >= {min_samples}),
near_core AS (SELECT site, other FROM near WHERE other IN (SELECT site FROM core)),
links AS (SELECT * FROM near_core WHERE site IN (SELECT site FROM core)),
reached AS (
    SELECT site, site AS start FROM links GROUP BY site HAVING site = min(other)
    UNION
    SELECT links.other, start FROM reached JOIN links USING (site)),
numbered AS (
    SELECT site AS other, dense_rank() OVER (ORDER BY min(start)) - 1 AS cluster
    FROM reached GROUP BY site),
clustered AS (
    SELECT {points}.*, site IN (SELECT site FROM core) AS is_core, coalesce(cluster, -1) AS cluster
    FROM {points} JOIN sites USING (latitude, longitude)
    LEFT JOIN (
        SELECT site, min(cluster) AS cluster
        FROM near_core JOIN numbered USING (other) GROUP BY site
    ) USING (site))"""


_WITH_CLUSTERS = (
    f"WITH RECURSIVE {GEOLOCATED_LINES}, {_clustered_cte('located', 'line_no')}"
)

DETECT_HOTSPOTS = f"""
{_WITH_CLUSTERS}
SELECT line_no, complaint_id, latitude, longitude, is_core, cluster FROM clustered"""

HOTSPOT_SUMMARY = f"""
{_WITH_CLUSTERS}
SELECT cluster, count(*) AS complaint_count, avg(latitude) AS centroid_lat,
    avg(longitude) AS centroid_long
FROM clustered WHERE cluster >= 0 GROUP BY cluster"""

HOTSPOT_REPORT = f"""
{_WITH_CLUSTERS}
SELECT 0.75::DOUBLE AS eps_km, 8 AS min_samples, count(*) FILTER (cluster >= 0) AS hotspot_count,
    coalesce(sum(points) FILTER (cluster < 0), 0)::BIGINT AS noise_points,
    coalesce(list(points ORDER BY points DESC) FILTER (cluster >= 0), []) AS hotspot_sizes
FROM (SELECT cluster, count(*) AS points FROM clustered GROUP BY cluster)"""

ASSIGN_HOTSPOTS = f"""
WITH RECURSIVE {GEOLOCATED_LINES},
known AS (
    SELECT complaint_id, latitude, longitude FROM complaints JOIN locations USING (location_id)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
{_clustered_cte("known", "complaint_id")},
cores AS (SELECT DISTINCT latitude, longitude, cluster FROM clustered WHERE is_core),
assigned AS (
    SELECT line_no, min(cluster) AS cluster
    FROM located a JOIN cores b ON b.latitude BETWEEN a.latitude - 0.007 AND a.latitude + 0.007
    WHERE {_HAVERSINE_KM} <= 0.75 GROUP BY line_no)
SELECT line_no, complaint_id, coalesce(cluster, -1) AS cluster, hotspot_size, centroid_lat,
    centroid_long
FROM located LEFT JOIN assigned USING (line_no)
LEFT JOIN (
    SELECT cluster, count(*) AS hotspot_size, avg(latitude) AS centroid_lat,
        avg(longitude) AS centroid_long
    FROM clustered GROUP BY cluster
) USING (cluster)"""

EMERGING_HOTSPOTS = f"""
{_WITH_CLUSTERS},
weekly AS (
    SELECT cluster, date_trunc('week', {utc_day("created_at")})::DATE AS week_start,
        count(*) AS complaint_count, avg({SEVERITY_PERCENT}) / 100 AS avg_severity
    FROM clustered WHERE cluster >= 0 AND created_at IS NOT NULL GROUP BY ALL)
SELECT w.*, coalesce(p.complaint_count, 0) AS prev_week_count,
    100 * (w.complaint_count - p.complaint_count) / p.complaint_count AS growth_pct
FROM weekly w LEFT JOIN weekly p ON p.cluster = w.cluster AND p.week_start = w.week_start - 7"""

HOTSPOT_PRIORITY = f"""
{_WITH_CLUSTERS},
months AS (
    SELECT cluster, list(points ORDER BY month DESC) AS counts
    FROM (SELECT cluster, {utc_month("created_at")} AS month, count(*) AS points
          FROM clustered WHERE created_at IS NOT NULL GROUP BY ALL)
    GROUP BY cluster),
measured AS (
    SELECT cluster, count(*) AS complaint_count,
        coalesce(avg({SEVERITY_PERCENT}) / 100, 0) AS avg_severity,
        coalesce(any_value(100 * (counts[1] - counts[2]) / counts[2]), 0) AS growth_pct
    FROM clustered LEFT JOIN months USING (cluster) WHERE cluster >= 0 GROUP BY cluster)
SELECT *, 0.30 * avg_severity
    + 0.20 * coalesce((complaint_count - min(complaint_count) OVER ())
        / nullif(max(complaint_count) OVER () - min(complaint_count) OVER (), 0), 0)
    + 0.15 * coalesce((growth_pct - min(growth_pct) OVER ())
        / nullif(max(growth_pct) OVER () - min(growth_pct) OVER (), 0), 0) AS priority_score
FROM measured"""

HOTSPOT_SWEEP = " UNION ALL ".join(f"""(
    WITH RECURSIVE {GEOLOCATED_LINES}, {_clustered_cte("located", "line_no", eps_km, min_samples)}
    SELECT {eps_km}::DOUBLE AS eps_km, {min_samples} AS min_samples,
        count(DISTINCT cluster) FILTER (cluster >= 0) AS hotspot_count,
        count(*) FILTER (is_core) AS core_points,
        count(*) FILTER (cluster >= 0 AND NOT is_core) AS border_points,
        count(*) FILTER (cluster < 0) AS noise_points
    FROM clustered)""" for eps_km in (0.25, 0.5, 0.75) for min_samples in (4, 8, 16))

WARD_BRIEFING = f"""
WITH RECURSIVE {WARD_MONTHS},
placed AS (SELECT * FROM facts WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
{_clustered_cte("placed", "complaint_id")}
SELECT s.*, growth_pct,
    (SELECT count(DISTINCT cluster) FROM clustered c WHERE is_core AND c.ward_code = s.ward_code)
        AS hotspots
FROM ({WARD_SUMMARY}) s JOIN last_month USING (ward_code)"""
