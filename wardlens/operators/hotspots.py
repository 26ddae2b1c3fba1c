"""Geographic hotspot detection and reporting using density-based clustering of complaints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from wardlens.functions.labels import severity_score
from wardlens.functions.numbers import min_max_scaled, percent_change, ratio_or_zero
from wardlens.functions.sphere import is_valid_coordinate
from wardlens.functions.times import utc_date, utc_month
from wardlens.operators import kpis
from wardlens.operators.density import NOISE, cluster_nodes, cluster_sizes, label_points
from wardlens.operators.priority import WARD_WEIGHTS, weighted_sum
from wardlens.sources.scratch import materialize

# DBSCAN defaults: a core point has at least MIN_COMPLAINTS complaints within RADIUS_KM.
RADIUS_KM = 0.75
MIN_COMPLAINTS = 8


def find_hotspots(
    points: DataFrame,
    eps_km: float = RADIUS_KM,
    min_samples: int = MIN_COMPLAINTS,
    id_column: str = "line_no",
) -> DataFrame:
    """Cluster points with valid coordinates, adding ``is_core`` and ``cluster`` (-1 for noise)."""
    valid_points = points.filter(is_valid_coordinate("latitude", "longitude"))
    return label_points(valid_points, id_column, eps_km, min_samples)


def hotspot_sizes(
    points: DataFrame, eps_km: float = RADIUS_KM, min_samples: int = MIN_COMPLAINTS
) -> DataFrame:
    """Compute cluster sizes and centroids without labelling every point.

    Equivalent to applying :func:`summarize_clusters` to the output of :func:`find_hotspots`.
    """
    valid_points = points.filter(is_valid_coordinate("latitude", "longitude"))
    return cluster_sizes(valid_points, "line_no", eps_km, min_samples).select(
        "cluster",
        col("weight").alias("complaint_count"),
        col("latitude").alias("centroid_lat"),
        col("longitude").alias("centroid_long"),
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Compute the size and centroid of each cluster, including the noise group."""
    return clustered.groupBy("cluster").agg(
        count("*").alias("complaint_count"),
        avg("latitude").alias("centroid_lat"),
        avg("longitude").alias("centroid_long"),
    )


def summarize_hotspots(sizes: DataFrame) -> DataFrame:
    """Return the size and centroid of each hotspot, largest first, excluding noise."""
    hotspots = sizes.filter(col("cluster") != NOISE)
    return hotspots.orderBy(desc("complaint_count"), "cluster")


def report_document(sizes: DataFrame, eps_km: float, min_samples: int) -> DataFrame:
    """Build a single-row report with the parameters, hotspot and noise counts, and hotspot list."""
    is_noise = col("cluster") == NOISE
    sortable_entry = struct(
        -col("complaint_count"), struct(*sizes.columns).alias("hotspot")
    )
    parameters = struct(
        lit(float(eps_km)).alias("eps_km"), lit(min_samples).alias("min_samples")
    )
    return sizes.select(
        parameters.alias("parameters"),
        count_if(~is_noise).alias("hotspot_count"),
        _sum_where(is_noise, "complaint_count").alias("noise_points"),
        sort_array(collect_list(when(~is_noise, sortable_entry)))["hotspot"].alias(
            "hotspots"
        ),
    )


def weekly_growth(clustered: DataFrame) -> DataFrame:
    """Compute each hotspot's weekly count, mean severity and week-over-week growth."""
    dated_points = clustered.filter(
        (col("cluster") != NOISE) & col("created_at").isNotNull()
    )
    week_start = trunc(utc_date("created_at"), "week").alias("week_start")
    weekly = dated_points.groupBy("cluster", week_start).agg(
        count("*").alias("complaint_count"),
        avg(severity_score(col("severity"))).alias("avg_severity"),
    )
    date_window = Window.partitionBy("cluster").orderBy(unix_date("week_start"))
    prev_week_count = F.sum("complaint_count").over(date_window.rangeBetween(-7, -7))
    with_previous = weekly.withColumn("prev_week_count", zeroifnull(prev_week_count))
    growth = percent_change(col("complaint_count"), col("prev_week_count"))
    return with_previous.withColumn("growth_pct", growth)


def hotspot_scores(clustered: DataFrame) -> DataFrame:
    """Score hotspots using the ward priority formula's severity, frequency and growth factors."""
    score = severity_score(col("severity"))
    monthly = (
        clustered.filter(col("cluster") != NOISE)
        .groupBy("cluster", utc_month("created_at").alias("month"))
        .agg(
            count("*").alias("complaint_count"),
            F.sum(score).alias("scores"),
            count(score).alias("graded"),
        )
    )
    # Points without a valid timestamp count towards size and severity, but not monthly growth.
    month_count = when(col("month").isNotNull(), col("complaint_count"))
    prev_month_count = lag(month_count).over(
        Window.partitionBy("cluster").orderBy("month")
    )
    metrics = (
        monthly.withColumn("prev_month_count", prev_month_count)
        .groupBy("cluster")
        .agg(
            F.sum("complaint_count").alias("complaint_count"),
            ratio_or_zero(F.sum("scores"), F.sum("graded")).alias("avg_severity"),
            zeroifnull(kpis.latest_growth()).alias("growth_pct"),
        )
    )
    metrics = materialize(metrics, "hotspots")

    def normalize(column: str) -> Column:
        min_value, max_value = (
            metrics.select(agg(column)).scalar() for agg in (F.min, F.max)
        )
        return min_max_scaled(col(column), min_value, max_value)

    factors = {
        "severity": col("avg_severity"),
        "frequency": normalize("complaint_count"),
        "growth": normalize("growth_pct"),
    }
    return metrics.withColumn("priority_score", weighted_sum(factors, WARD_WEIGHTS))


def sweep_parameters(
    points: DataFrame,
    radii_km: Sequence[float] = (0.25, 0.5, 0.75),
    min_counts: Sequence[int] = (4, 8, 16),
    id_column: str = "line_no",
) -> DataFrame:
    """Count hotspots and core, border and noise points for each parameter combination."""
    valid_points = points.filter(is_valid_coordinate("latitude", "longitude"))
    nodes = cluster_nodes(valid_points, id_column, radii_km, min_counts)
    # Add a placeholder node per combination so each has an output row even if the input is empty.
    param_grid = (
        points.sparkSession.range(1)
        .select(explode(lit([float(radius) for radius in radii_km])).alias("eps_km"))
        .withColumn("min_samples", explode(lit(list(min_counts))))
    )
    nodes = nodes.unionByName(param_grid, allowMissingColumns=True)
    is_core = col("is_core")
    is_noise = col("root").isNull()
    return nodes.groupBy(*param_grid.columns).agg(
        count_if(col("node") == col("root")).alias("hotspot_count"),
        _sum_where(is_core, "weight").alias("core_points"),
        _sum_where(~is_core & ~is_noise, "weight").alias("border_points"),
        _sum_where(is_noise, "weight").alias("noise_points"),
    )


def ward_briefing(
    facts: DataFrame, eps_km: float = RADIUS_KM, min_samples: int = MIN_COMPLAINTS
) -> DataFrame:
    """Return each ward's summary, latest growth and count of hotspots with a core point in it."""
    locations = facts.groupBy(
        "location_id", *kpis.WARD_COLUMNS, "latitude", "longitude"
    ).agg(count("*").alias("weight"))
    clustered = find_hotspots(
        materialize(locations, "places"), eps_km, min_samples, "location_id"
    )
    hotspots = (
        clustered.filter("is_core")
        .groupBy(*kpis.WARD_COLUMNS)
        .agg(count_distinct("cluster").alias("hotspots"))
    )
    growth = (
        kpis.ward_months(facts)
        .groupBy(*kpis.WARD_COLUMNS)
        .agg(kpis.latest_growth(places=1).alias("growth_pct"))
    )
    briefing = (
        kpis.ward_summary(facts)
        .join(growth, kpis.WARD_COLUMNS)
        .join(hotspots, kpis.WARD_COLUMNS, "left")
    )
    return briefing.fillna(0, ["hotspots"])


def _sum_where(condition: Column, column: str) -> Column:
    return zeroifnull(F.sum(when(condition, col(column))))
