"""Jobs that detect hotspots in a CSV of points, save them, and assign new complaints to them."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from wardlens import schemas
from wardlens.operators import hotspots
from wardlens.operators.cleaning import parse_geolocated_rows
from wardlens.operators.density import NOISE, validate_parameters, label_by_cores
from wardlens.operators.joins import skew_aware_join
from wardlens.sources.csv_files import read_csv
from wardlens.sources.documents import write_document
from wardlens.sources.parquet import write_parquet
from wardlens.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def complaint_points(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Parse and materialize the raw rows with valid coordinates, including the given columns."""
    points_df = parse_geolocated_rows(raw_df).select(
        "line_no", *columns, "latitude", "longitude"
    )
    return materialize(points_df, "points")


@scratch_scope()
def detect_hotspots(
    spark: SparkSession,
    points_csv: str,
    output_dir: str,
    eps_km: float = hotspots.RADIUS_KM,
    min_samples: int = hotspots.MIN_COMPLAINTS,
    numbered_by: Literal["line_no", "complaint_id"] = "line_no",
) -> dict[str, int]:
    """Cluster a CSV with latitude and longitude columns; return hotspot and noise point counts.

    Overwrites the tables ``points`` (with cluster labels) and ``hotspots`` (size and centroid).
    Hotspots are numbered in ``numbered_by`` order; that column must be unique per point.
    """
    validate_parameters([eps_km], [min_samples])
    points_df = _read_points(spark, points_csv, numbered_by)
    clustered_df = hotspots.find_hotspots(points_df, eps_km, min_samples, numbered_by)
    written_df = write_parquet(clustered_df, f"{output_dir}/points", overwrite=True)
    summary_df = hotspots.summarize_hotspots(hotspots.summarize_clusters(written_df))
    summary_df = write_parquet(summary_df, f"{output_dir}/hotspots", overwrite=True)
    report = {
        "hotspot_count": summary_df.count(),
        "noise_points": written_df.filter(col("cluster") == NOISE).count(),
    }
    log.info("hotspots in %s: %s", points_csv, report)
    return report


def save_hotspots(
    spark: SparkSession,
    points_csv: str,
    output_dir: str,
    eps_km: float = hotspots.RADIUS_KM,
    min_samples: int = hotspots.MIN_COMPLAINTS,
    numbered_by: Literal["line_no", "complaint_id"] = "line_no",
) -> dict[str, int]:
    """Detect hotspots in a CSV and save them with their parameters and a JSON ``report``."""
    counts = detect_hotspots(
        spark, points_csv, output_dir, eps_km, min_samples, numbered_by
    )
    sizes_df = hotspots.summarize_clusters(spark.read.parquet(f"{output_dir}/points"))
    write_document(
        hotspots.report_document(sizes_df, eps_km, min_samples), f"{output_dir}/report"
    )
    params_df = spark.sql(
        "SELECT ? AS eps_km, ? AS min_samples", [float(eps_km), min_samples]
    )
    write_document(params_df, f"{output_dir}/parameters")
    return counts


@scratch_scope()
def assign_hotspots(
    spark: SparkSession, delivery: str, hotspot_dir: str, output_dir: str
) -> dict[str, int]:
    """Assign each geolocated row of a delivery to a saved hotspot, leaving the hotspots unchanged.

    Overwrites the table ``assignments`` with each row's cluster and that hotspot's size and
    centroid. Rows with no core point within the saved radius are labelled as noise.
    """
    eps_km = (
        spark.read.json(f"{hotspot_dir}/parameters", "eps_km double").first().eps_km
    )
    core_points_df = spark.read.parquet(f"{hotspot_dir}/points").filter("is_core")
    hotspots_df = spark.read.parquet(f"{hotspot_dir}/hotspots")
    labelled_df = label_by_cores(
        _read_points(spark, delivery), "line_no", core_points_df, eps_km
    )
    assignments_df = skew_aware_join(
        labelled_df, hotspots_df, "cluster", "left", spread_by="line_no"
    ).select(
        "line_no",
        "complaint_id",
        "cluster",
        col("complaint_count").alias("hotspot_size"),
        "centroid_lat",
        "centroid_long",
    )
    written_df = write_parquet(
        assignments_df, f"{output_dir}/assignments", overwrite=True
    )
    is_noise = col("cluster") == NOISE
    counts = [
        count_if(~is_noise).alias("assigned"),
        count_if(is_noise).alias("noise_points"),
    ]
    return written_df.agg(*counts).first().asDict()


def _read_points(spark: SparkSession, path: str, *required: str) -> DataFrame:
    raw_df = read_csv(
        spark, path, schemas.RAW_COMPLAINTS, ["latitude", "longitude", *required]
    )
    return complaint_points(raw_df, "complaint_id")
