"""Validate density clustering against a brute-force DBSCAN implementation."""

import json
from pathlib import Path

import numpy as np
import pytest

from tests.rows import collect_records, table, values
from wardlens.operators import density, hotspots
from wardlens.operators.density import label_by_cores
from wardlens.plans.hotspots import detect_hotspots
from wardlens.sources.documents import write_document

DEGREES_PER_KM = 180 / np.pi / 6371.0


def points(spark, coords):
    rows = [(n, float(lat), float(lon)) for n, (lat, lon) in enumerate(coords)]
    return table(spark, "line_no long, latitude double, longitude double", rows)


def compute_neighbour_matrix(coords, eps_km):
    lat, lon = np.radians(np.array(coords)).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(haversine, 1))) <= eps_km


def brute_force_dbscan(coords, eps_km, min_samples):
    is_neighbour = compute_neighbour_matrix(coords, eps_km)
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(is_neighbour), -1)
    for seed in np.flatnonzero(is_core):
        frontier = [seed] if labels[seed] < 0 else []
        cluster_id = labels.max() + 1
        while frontier:
            new_members = np.flatnonzero(is_neighbour[frontier.pop()] & (labels < 0))
            labels[new_members] = cluster_id
            frontier.extend(new_members[is_core[new_members]])
    return list(zip(range(len(is_neighbour)), is_core.tolist(), labels.tolist()))


def city_blobs(rng):
    centres = rng.uniform([12.9, 77.5], [12.98, 77.58], (25, 2))
    blobs = centres[rng.integers(25, size=700)] + rng.normal(0, 0.002, (700, 2))
    return np.vstack(
        [blobs, rng.uniform([12.88, 77.48], [13.0, 77.6], (200, 2))]
    ).round(4)


def poles_and_date_line(rng):
    north_pole = np.column_stack(
        [90 - rng.uniform(0, 0.05, 300), rng.uniform(-180, 180, 300)]
    )
    date_line = np.column_stack(
        [rng.normal(60, 0.01, 200), rng.normal(0, 0.03, 200) % 360 - 180]
    )
    return np.vstack(
        [
            north_pole,
            -north_pole[:150],
            date_line,
            [(90, 0), (-90, 7), (60, 180), (60, -180)],
        ]
    )


def roads_almost_in_reach(rng):
    """Generate three dense diagonal lines just over eps apart, with one point bridging two of them."""
    along_km = rng.uniform(0, 1.2, 1500)
    across_km = rng.integers(3, size=1500) * 0.7501
    along_km = np.append(along_km, 0.6)
    across_km = np.append(across_km, 0.0002)
    return (
        np.column_stack(
            [0.8 * along_km + 0.6 * across_km, 0.6 * along_km - 0.8 * across_km]
        )
        * DEGREES_PER_KM
    )


def whole_globe(rng):
    return np.column_stack([rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300)])


@pytest.mark.parametrize(
    ("shape", "eps_km", "min_samples"),
    [
        (city_blobs, 0.5, 8),
        (poles_and_date_line, 0.75, 5),
        (roads_almost_in_reach, 0.75, 8),
        (whole_globe, 1500.0, 4),
    ],
)
def test_clusters_match_brute_force_dbscan(spark, shape, eps_km, min_samples):
    coords = shape(np.random.default_rng(3))
    result = hotspots.find_hotspots(points(spark, coords), eps_km, min_samples)
    expected = brute_force_dbscan(coords, eps_km, min_samples)
    assert values(result, "line_no", "is_core", "cluster") == expected
    assert len({cluster for _, _, cluster in expected}) > 1


def test_new_points_get_lowest_cluster_id_within_eps(shuffling):
    rng = np.random.default_rng(3)
    known_coords = roads_almost_in_reach(rng)
    # Place points almost exactly eps from a line, so only its closest points can be neighbours.
    along_km = rng.uniform(-0.2, 1.4, 300)
    across_km = rng.choice([-0.75, 1.5001, 2.2502], 300) + rng.normal(0, 0.001, 300)
    new_coords = (
        np.column_stack(
            [0.8 * along_km + 0.6 * across_km, 0.6 * along_km - 0.8 * across_km]
        )
        * DEGREES_PER_KM
    )

    labels = np.array([row[2] for row in brute_force_dbscan(known_coords, 0.75, 8)])
    is_neighbour = compute_neighbour_matrix(
        np.vstack([new_coords, known_coords]), 0.75
    )[: len(new_coords), len(new_coords) :]
    expected = [int(min(labels[row], default=-1)) for row in is_neighbour]
    rows = [
        (*coord, cluster_id)
        for coord, cluster_id in zip(known_coords.tolist(), labels.tolist())
    ]
    cores_df = table(shuffling, "latitude double, longitude double, cluster long", rows)
    result = label_by_cores(points(shuffling, new_coords), "line_no", cores_df, 0.75)
    assert values(result, "line_no", "cluster") == list(enumerate(expected))
    assert set(expected) == {-1, 0, 1}


def test_points_inside_hotspot_are_not_joined_to_its_cells(spark, monkeypatch):
    core_coords = [
        (12.9 + row / 1000, 77.5 + column / 1000)
        for row in range(30)
        for column in range(30)
    ]
    cores_df = points(spark, core_coords).selectExpr(
        "latitude", "longitude", "4L AS cluster"
    )
    new_coords = [
        *np.random.default_rng(1).uniform([12.91, 77.51], [12.92, 77.52], (500, 2))
    ]
    new_coords += [(12.8935, 77.51), (14.0, 77.51)]
    row_counts = {}
    original_materialize = density.materialize

    def materialize_spy(df, purpose):
        materialized_df = original_materialize(df, purpose)
        row_counts[purpose] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(density, "materialize", materialize_spy)
    result = label_by_cores(points(spark, new_coords), "line_no", cores_df, 0.75)
    assert values(result, "line_no", "cluster") == list(enumerate([4] * 501 + [-1]))
    assert row_counts["met"] == 1


def test_shared_border_point_joins_first_cluster_without_merging_clusters(
    spark, tmp_path
):
    latitudes = [12.9] * 3 + [12.905, 12.911, 12.917] + [12.922] * 3 + [13.0, 91.0]
    input_path = tmp_path / "points.csv"
    input_path.write_text(
        "longitude,latitude\n" + "".join(f"77.6,{lat}\n" for lat in latitudes)
    )

    report = detect_hotspots(
        spark, str(input_path), str(tmp_path), eps_km=0.75, min_samples=4
    )

    assert report == {"hotspot_count": 2, "noise_points": 1}
    clustered_df = spark.read.parquet(f"{tmp_path}/points")
    assert [row["cluster"] for row in collect_records(clustered_df, "line_no")] == [
        0
    ] * 5 + [1] * 4 + [-1]
    summary_df = hotspots.summarize_clusters(clustered_df)
    write_document(hotspots.report_document(summary_df, 0.75, 4), f"{tmp_path}/report")
    (report_path,) = Path(tmp_path, "report").glob("*.json")
    document = json.loads(report_path.read_text())
    assert document["parameters"] == {"eps_km": 0.75, "min_samples": 4}
    assert [hotspot["complaint_count"] for hotspot in document["hotspots"]] == [5, 4]
    assert [
        hotspot["centroid_lat"] for hotspot in document["hotspots"]
    ] == pytest.approx([12.9032, 12.92075])


def test_parameter_sweep_on_empty_input_returns_all_combinations(spark):
    result = hotspots.sweep_parameters(points(spark, []), [0.5, 1.0], [4])
    assert values(result, *result.columns) == [
        (0.5, 4, 0, 0, 0, 0),
        (1.0, 4, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("eps_km", "min_samples"), [(0, 8), (-1, 8), (float("nan"), 8), (0.5, 1)]
)
def test_rejects_invalid_parameters_before_reading_input(
    spark, tmp_path, eps_km, min_samples
):
    with pytest.raises(ValueError):
        detect_hotspots(
            spark, f"{tmp_path}/absent.csv", str(tmp_path), eps_km, min_samples
        )
