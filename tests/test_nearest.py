"""Tests for the nearest-location search against a brute-force reference implementation."""

import numpy as np
import pytest

from tests.rows import table, values
from wardlens import schemas
from wardlens.operators.nearest import nearest_locations

POINT_SCHEMA = "id long, ward_id long, latitude double, longitude double"


def generate_grid_points(rng, count, step):
    """Generate points on a coarse grid to force distance ties, with about half in ward 0."""
    coordinates = (rng.normal([12.9, 77.5], 0.01, (count, 2)) / step).round() * step
    ward_ids = rng.choice([0, 0, 1, 2], count)
    return [(n, int(ward_ids[n]), *coordinates[n].tolist()) for n in range(count)]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"locations_per_task": 100, "points_per_task": 50},
        {"locations_per_task": 12},
    ],
)
def test_nearest_locations_match_brute_force(spark, limits):
    rng = np.random.default_rng(5)
    locations = generate_grid_points(rng, 1500, 2**-10)
    locations += [(2000 + n, 4, lat, lon) for n, _, lat, lon in locations[:300]]
    points = generate_grid_points(rng, 2000, 2**-11) + [
        (5000 + n, 0, 12.9, 77.5) for n in range(700)
    ]
    points += [
        (-1, 0, 0.0, 0.0),
        (-2, 1, 77.5, 12.9),
        (-3, 2, -90.0, 180.0),
        (-4, 4, 12.9, 77.5),
    ]

    def find_nearest(point_id, ward_id, lat, lon):
        squared_distance, location_id = min(
            ((lat - y) * (lat - y) + (lon - x) * (lon - x), location_id)
            for location_id, location_ward_id, y, x in locations
            if location_ward_id == ward_id
        )
        return point_id, location_id, squared_distance

    result_df = nearest_locations(
        table(spark, POINT_SCHEMA, points),
        table(spark, schemas.LOCATIONS, locations),
        "id",
        **limits
    )
    assert values(result_df, *result_df.columns) == sorted(
        find_nearest(*point) for point in points
    )


def test_matches_only_same_ward_locations_with_finite_coordinates(spark):
    locations = [
        (1, 1, float("nan"), 0.0),
        (2, 2, 0.0, 0.0),
        (3, 1, 3.0, 4.0),
        (4, None, 0.0, 0.0),
    ]
    points_df = table(spark, POINT_SCHEMA, [(1, 1, 0.0, 0.0), (2, 9, 0.0, 0.0)])
    result_df = nearest_locations(
        points_df, table(spark, schemas.LOCATIONS, locations), "id"
    )
    assert values(result_df, *result_df.columns) == [(1, 3, 25.0)]
