"""Exact nearest-neighbor search within each ward, with no distance cutoff or cross join.

A ward with too many locations for one task is partitioned into disjoint cells. Each point is first
matched within its own cell, which gives an upper bound on the distance. The few points within that
distance of another cell traverse the bounding box hierarchy and are matched there too. A cell's
points are sharded across as many tasks as needed.

Within a task the search follows Kanungo et al. ("An Efficient k-Means Clustering Algorithm",
2002). For a bounding box of points, the pivot is the location nearest to its centre. Another
location can only be closer somewhere in the box if it is closer at the corner facing it, so all
other candidates can be pruned.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    signum,
    struct,
    substring,
)

from wardlens.functions.numbers import is_finite
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.keys import keep_first
from wardlens.session import runs_in_task, get_shuffle_partitions
from wardlens.sources.scratch import materialize

LOCATIONS_PER_TASK = 50_000
POINTS_PER_TASK = 200_000

_CELL_KEY = ["ward_id", "cell"]
_AXES = ["latitude", "longitude"]
_MIN_POINTS_PER_TASK = 1_000
_PAIRS_PER_BLOCK = 16_384
# Pruning tolerance, well above floating-point error so that tied candidates are retained.
_MARGIN = 1e-12


def usable_locations(locations: DataFrame) -> DataFrame:
    """Return the locations eligible for matching: those with a ward and finite coordinates."""
    has_ward = col("ward_id").isNotNull()
    return locations.filter(has_ward & is_finite("latitude") & is_finite("longitude"))


def nearest_locations(
    points: DataFrame,
    locations: DataFrame,
    id_column: str,
    locations_per_task: int = LOCATIONS_PER_TASK,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return each point's id, nearest ``location_id`` and ``squared_distance`` in degrees.

    ``points`` must have a unique integer id, ``ward_id`` and finite coordinates. Ties are broken by
    the lowest location id. Points in a ward without locations are omitted.
    """
    root_cell = lit("").alias("cell")
    points = points.select(
        col(id_column).cast("long").alias("id"), "ward_id", root_cell, *_AXES
    )
    points = materialize(points, "points")
    candidates = (
        usable_locations(locations)
        .groupBy("ward_id", root_cell, *_AXES)
        .agg(F.min("location_id").alias("location_id"))
    )
    depth = 0
    while not (
        splits := _find_oversized_cells(candidates, locations_per_task)
    ).isEmpty():
        candidates = materialize(
            _split_cells(candidates, splits, "location_id"), "candidates"
        )
        points = materialize(_split_cells(points, splits, "id"), "points")
        depth += 1

    matches = _match_in_cells(points, candidates, points_per_task)
    if depth:
        matches = materialize(matches, "matches")
        probes = _find_cross_cell_candidates(
            points.join(matches, "id", "left"), candidates, depth
        )
        matches = matches.unionByName(
            _match_in_cells(probes, candidates, points_per_task)
        )
        matches = keep_first(matches, ["id"], ["squared_distance", "location_id"])
    return matches.withColumnRenamed("id", id_column)


def _find_oversized_cells(candidates: DataFrame, locations_per_task: int) -> DataFrame:
    """Return the cells that exceed ``locations_per_task``, with their quartile split points."""
    cell_stats = candidates.groupBy(*_CELL_KEY).agg(
        count("*").alias("size"),
        *[
            percentile_approx(a, [0.25, 0.5, 0.75], 100).alias(f"{a}_cuts")
            for a in _AXES
        ],
    )
    return materialize(cell_stats.filter(col("size") > locations_per_task), "cuts")


def _split_cells(df: DataFrame, splits: DataFrame, id_column: str) -> DataFrame:
    """Append a two-character child cell suffix to each row's ``cell``.

    Coordinates equal to a split point get their own bucket, so a cell with distinct positions is
    always subdivided.
    """
    buckets = [
        sum(signum(col(axis) - col(f"{axis}_cuts")[n]) for n in range(3)).cast("int")
        + 3
        for axis in _AXES
    ]
    suffix = coalesce(concat(*[bucket.cast("string") for bucket in buckets]), lit("--"))
    joined = skew_aware_join(df, splits, _CELL_KEY, "left", spread_by=id_column)
    return joined.withColumn("cell", concat("cell", suffix)).select(*df.columns)


def _match_in_cells(
    points: DataFrame, candidates: DataFrame, points_per_task: int
) -> DataFrame:
    """Find each point's nearest location within the cell given by its ``cell`` column."""
    target_size = max(
        points.count() // get_shuffle_partitions(points.sparkSession),
        _MIN_POINTS_PER_TASK,
    )
    num_shards = ceil(count("*") / min(points_per_task, target_size)).cast("int")
    shards = materialize(
        points.groupBy(*_CELL_KEY).agg(num_shards.alias("shards")), "shards"
    )
    sharded = skew_aware_join(points, shards, _CELL_KEY, spread_by="id").select(
        *_CELL_KEY, pmod(F.hash("id"), "shards").alias("shard"), "id", *_AXES
    )
    replicated = skew_aware_join(
        candidates, shards, _CELL_KEY, spread_by="location_id"
    ).select(
        *_CELL_KEY,
        explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
        "location_id",
        *_AXES,
    )
    cogrouped = sharded.groupBy(*_CELL_KEY, "shard").cogroup(
        replicated.groupBy(*_CELL_KEY, "shard")
    )
    return cogrouped.applyInArrow(
        _search_cell, "id long, location_id long, squared_distance double"
    )


def _find_cross_cell_candidates(
    matched: DataFrame, candidates: DataFrame, depth: int
) -> DataFrame:
    """Pair each point with the other cells that may hold a location as close as its match."""
    coords = struct(*_AXES)
    low = col("low")
    high = col("high")
    bound = col("bound")
    location_boxes = candidates.withColumns(
        {"low": coords, "high": coords, "member": coords}
    )
    cells = materialize(_bounding_boxes(location_boxes, *_CELL_KEY), "boxes")

    edge_dist = least(
        *[least(coords[axis] - low[axis], high[axis] - coords[axis]) for axis in _AXES]
    )
    is_final = (edge_dist > 0) & (edge_dist * edge_dist > col("squared_distance"))
    joined = skew_aware_join(
        materialize(matched, "points"), cells, _CELL_KEY, "left", spread_by="id"
    )
    frontier = joined.filter(~is_final.eqNullSafe(True)).select(
        "id",
        "ward_id",
        *_AXES,
        col("cell").alias("home"),
        lit("").alias("cell"),
        coalesce("squared_distance", lit(math.inf)).alias("bound"),
    )

    clamped = {
        axis: least(greatest(coords[axis], low[axis]), high[axis]) for axis in _AXES
    }
    is_within_bound = _squared_distance(coords, clamped) <= bound
    min_member_dist = F.min(_squared_distance(coords, col("member"))).over(
        Window.partitionBy("id")
    )
    for level in range(depth):
        parent, child = (substring("cell", 1, 2 * n) for n in (level, level + 1))
        child_boxes = _bounding_boxes(
            cells, "ward_id", parent.alias("cell"), child.alias("part")
        )
        expanded = skew_aware_join(
            frontier, materialize(child_boxes, "boxes"), _CELL_KEY, spread_by="id"
        )
        updates = {"bound": least(bound, min_member_dist), "cell": col("part")}
        pruned = (
            expanded.filter(is_within_bound)
            .withColumns(updates)
            .filter(is_within_bound)
        )
        frontier = materialize(pruned.select(*frontier.columns), "visits")
    return frontier.filter(col("cell") != col("home"))


def _bounding_boxes(boxes: DataFrame, *keys: Column | str) -> DataFrame:
    """Return each group's bounding box and the coordinates of one representative location."""
    return boxes.groupBy(*keys).agg(
        struct(*[F.min(f"low.{axis}").alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(f"high.{axis}").alias(axis) for axis in _AXES]).alias("high"),
        any_value("member").alias("member"),
    )


def _squared_distance(left: Column, right: Column | dict[str, Column]) -> Column:
    delta_lat, delta_lon = (left[axis] - right[axis] for axis in _AXES)
    return delta_lat * delta_lat + delta_lon * delta_lon


@runs_in_task
def _search_cell(points: pa.Table, candidates: pa.Table) -> pa.Table:
    """Find the nearest candidate for each point in a shard, bisecting large blocks of points."""
    if not candidates.num_rows:
        points = points.slice(length=0)
    candidates = candidates.sort_by("location_id")
    point_coords, location_coords = (
        np.stack([table[axis].to_numpy() for axis in _AXES])
        for table in (points, candidates)
    )
    best_idx = np.zeros(points.num_rows, dtype=np.int64)
    best_dist = np.zeros(points.num_rows)
    blocks = (
        [(np.arange(points.num_rows), np.arange(candidates.num_rows))]
        if len(best_idx)
        else []
    )
    while blocks:
        point_idx, candidate_idx = blocks.pop()
        coords = point_coords[:, point_idx]
        low = coords.min(axis=1, keepdims=True)
        high = coords.max(axis=1, keepdims=True)
        candidate_idx = candidate_idx[
            _may_be_nearest(location_coords[:, candidate_idx], low, high)
        ]
        all_equal = (low == high).all()
        if all_equal or len(point_idx) * len(candidate_idx) <= _PAIRS_PER_BLOCK:
            offsets = (low if all_equal else coords)[:, :, None] - location_coords[
                :, None, candidate_idx
            ]
            distances = _squared_length(offsets)
            best_idx[point_idx] = candidate_idx[distances.argmin(axis=1)]
            best_dist[point_idx] = distances.min(axis=1)
        else:
            sorted_idx = point_idx[np.argsort(coords[(high - low).argmax()])]
            blocks += [(half, candidate_idx) for half in np.array_split(sorted_idx, 2)]
    nearest_ids = candidates["location_id"].take(best_idx)
    return pa.table(
        {"id": points["id"], "location_id": nearest_ids, "squared_distance": best_dist}
    )


def _may_be_nearest(
    location_coords: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    pivot = location_coords[
        :, [_squared_length(location_coords - (low + high) / 2).argmin()]
    ]
    corner = np.where(location_coords > pivot, high, low)
    distance = _squared_length(location_coords - corner)
    tolerance = _MARGIN * (distance + _squared_length(high - low))
    return ~(distance > _squared_length(pivot - corner) + tolerance)


def _squared_length(offsets: np.ndarray) -> np.ndarray:
    return offsets[0] * offsets[0] + offsets[1] * offsets[1]
