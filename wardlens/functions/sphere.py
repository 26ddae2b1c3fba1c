"""Spherical geometry using unit vectors and chord distances.

Two points are within a given great-circle distance if and only if their chord is no longer than
the chord for that distance. Comparing squared chord lengths avoids per-pair trigonometry.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, greatest, least, lit, radians, sin, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column | str, longitude: Column | str) -> Column:
    """Return whether the coordinates are in range; NaN gives false and null gives null."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def unit_vector(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert coordinates to an (x, y, z) struct on the unit sphere."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return struct(
        (cos(lat_rad) * cos(lon_rad)).alias("x"),
        (cos(lat_rad) * sin(lon_rad)).alias("y"),
        sin(lat_rad).alias("z"),
    )


def central_angle(distance_km: Column) -> Column:
    """Convert a great-circle distance to radians, capped at pi (antipodal points)."""
    return least(distance_km / EARTH_RADIUS_KM, lit(math.pi))


def chord_length(distance_km: Column) -> Column:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * sin(central_angle(distance_km) / 2)


def squared_chord(one: Column, other: Column) -> Column:
    """Return the squared Euclidean distance between two unit vectors."""
    return _squared_norm([one[axis] - other[axis] for axis in AXES])


def min_squared_box_distance(
    a_min: Column, a_max: Column, b_min: Column, b_max: Column
) -> Column:
    """Return the minimum squared distance between two bounding boxes, given min and max corners."""
    return _squared_norm(
        [
            greatest(a_min[axis] - b_max[axis], b_min[axis] - a_max[axis], lit(0.0))
            for axis in AXES
        ]
    )


def _squared_norm(components: list[Column]) -> Column:
    x, y, z = (F.pow(component, 2) for component in components)
    return x + y + z
