"""Spatial grid index in which any two points in the same cell are within ``eps_km`` of each other.

A cell is identified by its ``ring`` (latitude band) and ``sector`` (longitude bin). Rings are
numbered from the south pole and have fewer sectors near the poles, which keeps cells roughly
square and the neighbour count low at all latitudes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sqrt,
    try_divide,
)

from wardlens.functions.sphere import central_angle, chord_length

# Margin so floating-point error cannot make a cell too wide or a search range too narrow.
_TOLERANCE = 1e-6


def with_cell(points: DataFrame, eps_km: Column) -> DataFrame:
    """Add the ``ring`` and ``sector`` of the grid cell containing each point."""
    ring = floor((radians("latitude") + math.pi / 2) / col("_side"))
    num_sectors = col("_sectors")
    return points.select(
        "*",
        _cell_side(eps_km).alias("_side"),
        ring.alias("ring"),
        _sector_count("ring").alias("_sectors"),
        pmod(floor((col("longitude") + 180) / 360 * num_sectors), num_sectors).alias(
            "sector"
        ),
    ).drop("_side", "_sectors")


def with_neighbour_cells(cells: DataFrame, eps_km: Column) -> DataFrame:
    """Explode each cell into one row per candidate neighbour (``other_ring``, ``other_sector``)."""
    ring = col("ring")
    sector = col("sector")
    side = col("_side")
    max_ring_offset = ceil(central_angle(eps_km) / side)
    min_ring = greatest(ring - max_ring_offset, lit(0))
    max_ring = least(ring + max_ring_offset, floor(math.pi / side))

    # The haversine formula bounds a neighbour's longitude offset, as a fraction of 360 degrees.
    min_radius = sqrt(_min_ring_radius("ring") * _min_ring_radius("other_ring"))
    sin_half_offset = try_divide(
        chord_length(eps_km) / 2 * (1 + _TOLERANCE), min_radius
    )
    temp_columns = {
        "_turns": asin(least(sin_half_offset, lit(1.0))) / math.pi,
        "_own": _sector_count("ring"),
        "_sectors": _sector_count("other_ring"),
    }
    lon_offset, sectors, other_sectors = map(col, temp_columns)
    min_sector = floor((sector / sectors - lon_offset) * other_sectors)
    max_sector = least(
        floor(((sector + 1) / sectors + lon_offset) * other_sectors),
        min_sector + other_sectors - 1,
    )
    return (
        cells.withColumn("_side", _cell_side(eps_km))
        .withColumn("other_ring", explode(sequence(min_ring, max_ring)))
        .withColumns(temp_columns)
        .withColumn("_unwrapped", explode(sequence(min_sector, max_sector)))
        .select(
            *cells.columns,
            "other_ring",
            pmod("_unwrapped", other_sectors).alias("other_sector")
        )
    )


def _cell_side(eps_km: Column) -> Column:
    return chord_length(eps_km) * ((1 - _TOLERANCE) / math.sqrt(2))


def _ring_bounds(ring_column: str) -> tuple[Column, Column]:
    south = col(ring_column) * col("_side") - math.pi / 2
    return south, south + col("_side")


def _min_ring_radius(ring_column: str) -> Column:
    south, north = _ring_bounds(ring_column)
    return greatest(cos(greatest(-south, north)), lit(0.0))


def _sector_count(ring_column: str) -> Column:
    south, north = _ring_bounds(ring_column)
    max_circumference = 2 * math.pi * cos(greatest(south, -north, lit(0.0)))
    return greatest(ceil(max_circumference / col("_side")), lit(1))
