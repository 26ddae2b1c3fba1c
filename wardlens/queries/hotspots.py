"""Geographic hotspot queries over raw and stored complaints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.operators import hotspots
from wardlens.operators.hotspots import MIN_COMPLAINTS, RADIUS_KM
from wardlens.operators.joins import skew_aware_join
from wardlens.plans import hotspots as jobs
from wardlens.queries.inputs import export_csv, read_raw_lines, facts
from wardlens.sources.csv_files import write_csv
from wardlens.sources.documents import write_document
from wardlens.sources.operational import Operational
from wardlens.sources.scratch import new_scratch_path


def detect_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hotspot job on the delivery and return every point with its cluster label."""
    output_dir = new_scratch_path(spark, "hotspots")
    jobs.detect_hotspots(
        spark, export_csv(spark, data_dir, "raw_complaints"), output_dir
    )
    return spark.read.parquet(f"{output_dir}/points")


def hotspot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and centroid of each hotspot."""
    return hotspots.summarize_hotspots(
        hotspots.hotspot_sizes(_load_points(spark, data_dir))
    )


def hotspot_report(
    spark: SparkSession,
    data_dir: str,
    *,
    eps_km: float = RADIUS_KM,
    min_samples: int = MIN_COMPLAINTS,
) -> DataFrame:
    """Write the hotspot report as a JSON document and return its metrics as one row."""
    sizes_df = hotspots.hotspot_sizes(
        _load_points(spark, data_dir), eps_km, min_samples
    )
    report_df = hotspots.report_document(sizes_df, eps_km, min_samples)
    path = new_scratch_path(spark, "report")
    write_document(report_df, path)
    return spark.read.json(path, report_df.schema).select(
        "parameters.*",
        "hotspot_count",
        "noise_points",
        col("hotspots.complaint_count").alias("hotspot_sizes"),
    )


def assign_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the hotspots detected in stored complaints and assign the delivery's rows to them."""
    work_dir = new_scratch_path(spark, "hotspots")
    source = Operational.from_folder(spark, data_dir)
    existing_df = skew_aware_join(
        source.complaints, source.locations, "location_id", spread_by="complaint_id"
    )
    write_csv(
        existing_df.select("complaint_id", "latitude", "longitude"), f"{work_dir}/known"
    )
    jobs.save_hotspots(
        spark, f"{work_dir}/known", f"{work_dir}/saved", numbered_by="complaint_id"
    )
    jobs.assign_hotspots(
        spark,
        export_csv(spark, data_dir, "raw_complaints"),
        f"{work_dir}/saved",
        work_dir,
    )
    return spark.read.parquet(f"{work_dir}/assignments")


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly growth and severity for each hotspot."""
    points_df = _load_points(spark, data_dir, "created_at", "severity")
    return hotspots.weekly_growth(hotspots.find_hotspots(points_df))


def hotspot_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hotspot by severity, volume and growth."""
    points_df = _load_points(spark, data_dir, "created_at", "severity")
    return hotspots.hotspot_scores(hotspots.find_hotspots(points_df))


def hotspot_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hotspots and noise points over a grid of ``eps_km`` and ``min_samples`` values."""
    return hotspots.sweep_parameters(_load_points(spark, data_dir))


def ward_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that explain each ward's priority, including its hotspot count."""
    return hotspots.ward_briefing(facts(spark, data_dir))


def _load_points(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return jobs.complaint_points(read_raw_lines(spark, data_dir), *columns)
