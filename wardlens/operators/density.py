"""Exact DBSCAN on the sphere, without enumerating all neighbour pairs.

The definition is that of Ester et al. (KDD 1996); the grid follows Gan and Tao (SIGMOD 2015).

1. Identical coordinates are aggregated into weighted *sites*, which are assigned to grid cells
   small enough that all sites in a cell are neighbours.
2. A *dense* cell has at least ``min_samples`` points, all of them core, and is one graph node.
   Only the few *sparse* sites, those in the other cells, need a neighbour count.
3. Two dense cells are linked if any two of their sites are neighbours. Comparing their extreme
   points nearly always finds such a pair. If it does not, and a link would merge two clusters,
   both cells are recursively split into smaller boxes until a pair is found or ruled out.
4. Connected components of that graph are the clusters.

A node's id is its minimum point id, so a component's minimum node is its lowest core point id.
"""

import math
from collections.abc import Callable, Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardlens.functions import sphere
from wardlens.operators.components import connected_components
from wardlens.operators.grid import with_cell, with_neighbour_cells
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.running import with_rank
from wardlens.sources.scratch import materialize

NOISE = -1

_POSITION = ["latitude", "longitude"]
_SETTING = ["eps_km", "min_samples"]
_PLACE = ["ring", "sector"]
_CELL = ["eps_km", *_PLACE]
_LINK = ["eps_km", "node", "other"]
_BOX = ["eps_km", "parent", "slot"]
_SIDES = ("south", "north", "west", "east")
_SPLITS_PER_AXIS = 4


def label_points(
    points: DataFrame, id_column: str, eps_km: float, min_samples: int
) -> DataFrame:
    """Add ``is_core`` and ``cluster`` to points, which must all have valid coordinates.

    Clusters are numbered from 0 in the order of their lowest core id. A border point takes the
    lowest cluster id among its core neighbours, and a point without any is ``NOISE``.
    """
    nodes = materialize(
        cluster_nodes(points, id_column, [eps_km], [min_samples]), "nodes"
    )
    roots = nodes.filter(col("node") == col("root")).select("root")
    cluster_ids = materialize(with_rank(roots, [], ["root"], "cluster"), "numbers")
    clustered_nodes = skew_aware_join(nodes, cluster_ids, "root", spread_by="node")

    # One row per cell: its dense node, or its clustered sparse sites (fewer than ``min_samples``).
    entry = struct("dense", "latitude", "longitude", "is_core", "cluster")
    cells = clustered_nodes.groupBy("ring", "sector").agg(
        collect_list(entry).alias("_entries")
    )
    labels = materialize(cells, "labels")
    gridded_points = with_cell(points, lit(float(eps_km)))
    joined = skew_aware_join(
        gridded_points, labels, ["ring", "sector"], "left", spread_by=id_column
    )

    def covers_point(node: Column) -> Column:
        is_same_position = (node.latitude == col("latitude")) & (
            node.longitude == col("longitude")
        )
        return node.dense | is_same_position

    labelled = joined.withColumn("_node", get(F.filter("_entries", covers_point), 0))
    return labelled.select(
        *points.columns,
        coalesce("_node.is_core", lit(False)).alias("is_core"),
        coalesce("_node.cluster", lit(NOISE)).alias("cluster"),
    )


def cluster_sizes(
    points: DataFrame, id_column: str, eps_km: float, min_samples: int
) -> DataFrame:
    """Return the ``weight`` and centroid per ``cluster`` of :func:`label_points`, including noise.

    Both are aggregated from the nodes, so the points are read once and never labelled.
    """
    nodes = cluster_nodes(points, id_column, [eps_km], [min_samples])
    sizes = nodes.groupBy("root").agg(
        F.sum("weight").alias("weight"), *_weighted_centroid()
    )
    sizes = materialize(sizes, "sizes")
    clusters = with_rank(sizes.dropna(subset="root"), [], ["root"], "cluster")
    noise = sizes.filter(col("root").isNull()).withColumn("cluster", lit(NOISE))
    return clusters.unionByName(noise).drop("root")


def cluster_nodes(
    points: DataFrame,
    id_column: str,
    radii_km: Sequence[float],
    min_samples_values: Sequence[int],
) -> DataFrame:
    """Run DBSCAN for every combination of radius and ``min_samples`` at once.

    ``points`` has a unique integer id, valid coordinates and optionally a ``weight``, the number
    of points that a row represents. The result has one row per parameter combination and node (a
    dense cell or a sparse site) with its ``weight``, ``is_core`` and ``root``: the lowest core id
    of its cluster, or null for noise.
    """
    validate_parameters(radii_km, min_samples_values)
    sites = materialize(_build_sites(points, id_column, radii_km), "sites")
    cells = _aggregate_bounding_boxes(sites, _CELL, *_weighted_centroid())
    cells = materialize(
        cells.withColumn("dense", col("weight") >= max(min_samples_values)), "cells"
    )
    adjacent = materialize(_adjacent_cells(cells), "adjacent")
    neighbours = materialize(_find_neighbours(sites, cells, adjacent), "contacts")

    min_samples_col = explode(lit(sorted(set(min_samples_values)))).alias("min_samples")
    nodes = neighbours.select("*", min_samples_col)
    nodes = nodes.withColumn("is_core", col("support") >= col("min_samples"))
    neighbour_edges = nodes.withColumn("other", explode("others")).drop("others")
    dense_pairs = adjacent.filter(col("dense") & col("other_dense")).select(
        "*", min_samples_col
    )
    roots = _label_core_components(neighbour_edges, dense_pairs, sites, cells)

    joined = neighbour_edges.join(
        roots.withColumnRenamed("node", "other"), [*_SETTING, "other"], "left"
    )
    node_columns = nodes.drop("others", "support").columns
    return joined.groupBy(*node_columns).agg(F.min("component").alias("root"))


def label_by_cores(
    points: DataFrame, id_column: str, cores: DataFrame, eps_km: float
) -> DataFrame:
    """Add the lowest ``cluster`` of the ``cores`` within ``eps_km`` of a point, else ``NOISE``.

    ``cores`` must come from a clustering with the same radius, so core points in one cell share a
    cluster and are within the radius of any point in that cell. A point is compared only with the
    bounding boxes of nearby cells that could give a lower cluster id, never with all their sites.
    If the extreme points are inconclusive, the box is split as for a pair of dense cells.
    """
    core_sites = _materialize_numbered_sites(
        cores.select("cluster", *_POSITION), eps_km, parity=0
    )
    cells = materialize(
        _aggregate_bounding_boxes(core_sites, [*_CELL, "cluster"]), "cells"
    )
    gridded_points = with_cell(points, lit(float(eps_km)))
    cell_clusters = cells.select(*_PLACE, col("cluster").alias("_at_home"))
    occupied_cells = (
        gridded_points.select(*_PLACE).distinct().join(cell_clusters, _PLACE, "left")
    )
    candidate_cells = materialize(
        _find_lower_cluster_cells(occupied_cells, cells, eps_km), "rivals"
    )
    ambiguous_cells = materialize(
        candidate_cells.select(*_PLACE).distinct(), "contested"
    )
    ambiguous_points = skew_aware_join(
        gridded_points, ambiguous_cells, _PLACE, "semi", spread_by=id_column
    )
    query_sites = _materialize_numbered_sites(
        ambiguous_points.select(*_POSITION), eps_km, parity=1
    )

    position = col("at")
    other_box = col("other_box")
    extreme_points = struct(*[position.alias(side) for side in _SIDES])
    point_box = struct(
        position.alias("low"), position.alias("high"), extreme_points.alias("scouts")
    )
    pairs = skew_aware_join(query_sites, candidate_cells, _PLACE, spread_by="node")
    squared_distances = [
        sphere.squared_chord(position, other_box.scouts[side]) for side in _SIDES
    ]
    is_confirmed = least(*squared_distances) <= col("reach")
    candidates = (
        pairs.filter(_boxes_within_radius(point_box, other_box))
        .groupBy("eps_km", "node", *_POSITION)
        .agg(
            F.min(when(is_confirmed, col("cluster"))).alias("sure"),
            collect_list(when(~is_confirmed, struct("other", "cluster"))).alias(
                "unsure"
            ),
        )
    )
    candidates = materialize(candidates, "met")

    unresolved = candidates.select("*", inline("unsure"))
    unresolved = unresolved.filter(
        col("sure").isNull() | (col("cluster") < col("sure"))
    )
    # For the search, give each query site its own cell in a sentinel ring outside the grid.
    singleton_sites = query_sites.withColumns({"ring": lit(-1), "sector": col("node")})
    boxes = singleton_sites.withColumns({"box": point_box, "sites": lit(1)}).drop(
        "at", *_POSITION
    )
    confirmed_pairs = _resolve_candidate_pairs(
        unresolved.select(*_LINK),
        core_sites.drop("cluster").unionByName(singleton_sites),
        cells.drop("cluster").unionByName(boxes),
    )
    matches = candidates.select(*_POSITION, col("sure").alias("cluster"))
    if confirmed_pairs is not None:
        matches = matches.union(
            unresolved.join(confirmed_pairs, _LINK, "semi").select(*matches.columns)
        )
    min_clusters = materialize(
        matches.groupBy(*_POSITION).agg(F.min("cluster").alias("_near")), "labels"
    )
    labelled = skew_aware_join(
        gridded_points, cell_clusters, _PLACE, "left", spread_by=id_column
    )
    labelled = skew_aware_join(
        labelled,
        min_clusters,
        _POSITION,
        "left",
        spread_by=id_column,
        sample_from=points,
    )
    cluster = coalesce("_near", "_at_home", lit(NOISE))
    return labelled.select(*points.columns, cluster.alias("cluster"))


def validate_parameters(
    radii_km: Sequence[float], min_samples_values: Sequence[int]
) -> None:
    if not all(0 < radius < math.inf for radius in radii_km):
        raise ValueError("the radius must be a number above 0")
    if min(min_samples_values) < 2:
        raise ValueError("the minimum count must be at least 2")


def _build_sites(
    points: DataFrame, id_column: str, radii_km: Sequence[float]
) -> DataFrame:
    weight = F.sum("weight") if "weight" in points.columns else count("*")
    positions = points.groupBy("latitude", "longitude").agg(
        F.min(id_column).cast("long").alias("node"), weight.alias("weight")
    )
    return _assign_grid_cells(positions, radii_km)


def _materialize_numbered_sites(
    rows: DataFrame, eps_km: float, parity: int
) -> DataFrame:
    """Materialize the distinct rows as sites, with even or odd node ids according to ``parity``."""
    node_id = monotonically_increasing_id() * 2 + parity
    positions = rows.distinct().withColumns({"node": node_id, "weight": lit(1)})
    return materialize(_assign_grid_cells(positions, [eps_km]), "sites")


def _assign_grid_cells(positions: DataFrame, radii_km: Sequence[float]) -> DataFrame:
    radii = explode(lit(sorted({float(radius) for radius in radii_km})))
    sites = positions.withColumn("at", sphere.unit_vector("latitude", "longitude"))
    sites = with_cell(sites.withColumn("eps_km", radii), col("eps_km"))
    return sites.withColumn("reach", F.pow(sphere.chord_length(col("eps_km")), 2))


def _weighted_centroid() -> list[Column]:
    weight = col("weight")
    return [
        (F.sum(col(axis) * weight) / F.sum(weight)).alias(axis) for axis in _POSITION
    ]


def _aggregate_bounding_boxes(
    sites: DataFrame, keys: list[str], *extra_aggregates: Column
) -> DataFrame:
    """Aggregate each group of sites into its bounding box and extreme points (``scouts``)."""

    def aggregate_vector(aggregate: Callable[..., Column], *order_by: str) -> Column:
        return struct(
            *[aggregate(f"at.{axis}", *order_by).alias(axis) for axis in sphere.AXES]
        )

    # Aggregating scalars allows a hash aggregate. All axes share an ordering, so come from one row.
    extreme_points = struct(
        aggregate_vector(min_by, "latitude").alias("south"),
        aggregate_vector(max_by, "latitude").alias("north"),
        aggregate_vector(min_by, "longitude").alias("west"),
        aggregate_vector(max_by, "longitude").alias("east"),
    )
    box = struct(
        aggregate_vector(F.min).alias("low"),
        aggregate_vector(F.max).alias("high"),
        extreme_points.alias("scouts"),
    )
    return sites.groupBy(*keys, "reach").agg(
        F.min("node").alias("node"),
        F.sum("weight").alias("weight"),
        count("*").alias("sites"),
        box.alias("box"),
        *extra_aggregates,
    )


def _boxes_within_radius(box: Column, other: Column) -> Column:
    return sphere.min_squared_box_distance(
        box.low, box.high, other.low, other.high
    ) <= col("reach")


def _extreme_points_within_radius(box: Column, other: Column) -> Column:
    box_points, other_points = (
        [b.scouts[side] for side in _SIDES] for b in (box, other)
    )
    return least(
        *starmap(sphere.squared_chord, product(box_points, other_points))
    ) <= col("reach")


def _find_lower_cluster_cells(
    occupied_cells: DataFrame, cells: DataFrame, eps_km: float
) -> DataFrame:
    """Pair each occupied cell with nearby ``cells`` of a lower cluster id, or all if it has none."""
    renamed_columns = [col(name).alias(f"other_{name}") for name in (*_PLACE, "box")]
    other_cells = cells.select(col("node").alias("other"), "cluster", *renamed_columns)
    neighbour_cells = with_neighbour_cells(occupied_cells, lit(float(eps_km)))
    pairs = neighbour_cells.join(other_cells, ["other_ring", "other_sector"])
    is_lower = col("_at_home").isNull() | (col("cluster") < col("_at_home"))
    return pairs.filter(is_lower).select(*_PLACE, "other", "cluster", "other_box")


def _adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return cell pairs that may contain neighbours, about 20 per cell; dense pairs appear once."""
    other_cells = cells.select(
        "eps_km",
        col("node").alias("other"),
        *[
            col(name).alias(f"other_{name}")
            for name in ("ring", "sector", "dense", "box")
        ],
    )
    # Most cells near scattered points are empty, so drop those before joining the bounding boxes.
    neighbour_cells = with_neighbour_cells(
        cells.select(*_CELL, "node", "dense"), col("eps_km")
    )
    pairs = neighbour_cells.join(
        other_cells.drop("other_box"), ["eps_km", "other_ring", "other_sector"]
    )
    is_needed = ~col("dense") | (col("other_dense") & (col("node") < col("other")))
    box, other_box = col("box"), col("other_box")
    return (
        materialize(pairs.filter(is_needed), "pairs")
        .join(cells.select("eps_km", "node", "reach", "box"), ["eps_km", "node"])
        .join(other_cells.select("eps_km", "other", "other_box"), ["eps_km", "other"])
        .filter(_boxes_within_radius(box, other_box))
        .select(
            *pairs.columns,
            (col("dense") & _extreme_points_within_radius(box, other_box)).alias(
                "linked"
            ),
        )
    )


def _find_neighbours(
    sites: DataFrame, cells: DataFrame, adjacent: DataFrame
) -> DataFrame:
    """Return each node with its adjacency list (``others``, including itself) and ``support``.

    Support is a sparse site's neighbour count, or a dense cell's own weight. A cell has fewer
    than ``min_samples`` sparse sites, so each site joins to a bounded number of probes.
    """
    sparse_pairs = adjacent.filter(~col("dense")).drop("node", "dense", "linked")
    probe = struct("node", "ring", "sector", "latitude", "longitude", "weight")
    probes = skew_aware_join(sites, sparse_pairs, _CELL, spread_by="node").select(
        "eps_km",
        col("other_ring").alias("ring"),
        col("other_sector").alias("sector"),
        when(col("other_dense"), col("other")).alias("dense_node"),
        col("at").alias("probe_at"),
        probe.alias("probe"),
    )
    matches = skew_aware_join(
        sites, materialize(probes, "probes"), _CELL, spread_by="node"
    )
    matches = matches.filter(
        sphere.squared_chord(col("at"), col("probe_at")) <= col("reach")
    ).select(
        "eps_km",
        "probe.*",
        coalesce("dense_node", "node").alias("other"),
        col("weight").alias("support"),
    )
    node_columns = matches.drop("other", "support").columns
    support_per_neighbour = matches.groupBy(*node_columns, "other").agg(
        F.sum("support").alias("support")
    )
    sparse_nodes = support_per_neighbour.groupBy(*node_columns).agg(
        F.sum("support").alias("support"), collect_list("other").alias("others")
    )
    dense_nodes = cells.filter("dense").select(
        *_CELL, *_POSITION, "node", "dense", "weight"
    )
    dense_nodes = dense_nodes.withColumns(
        {"support": col("weight"), "others": array("node")}
    )
    return sparse_nodes.withColumn("dense", lit(False)).unionByName(
        dense_nodes, allowMissingColumns=True
    )


def _label_core_components(
    neighbour_edges: DataFrame,
    dense_pairs: DataFrame,
    sites: DataFrame,
    cells: DataFrame,
) -> DataFrame:
    """Return the connected ``component`` of every core node."""
    edge_columns = [*_SETTING, "node", "other"]
    edges_from_core = neighbour_edges.filter("is_core").select(*edge_columns)
    core_nodes = edges_from_core.filter(col("node") == col("other")).drop("node")
    core_edges = edges_from_core.join(core_nodes, [*_SETTING, "other"], "semi")
    initial_edges = core_edges.unionByName(
        dense_pairs.filter("linked").select(*edge_columns)
    )
    roots = connected_components(initial_edges, _SETTING)

    other_roots = roots.withColumnsRenamed(
        {"node": "other", "component": "other_component"}
    )
    candidate_pairs = (
        dense_pairs.filter(~col("linked"))
        .join(roots, [*_SETTING, "node"])
        .join(other_roots, [*_SETTING, "other"])
        .filter(col("component") != col("other_component"))
    )
    confirmed_pairs = _resolve_candidate_pairs(
        candidate_pairs.select(*_LINK).distinct(), sites, cells
    )
    if confirmed_pairs is None:
        return roots
    new_edges = dense_pairs.join(confirmed_pairs, _LINK, "semi").select(*edge_columns)
    root_edges = roots.withColumnRenamed("component", "other")
    return connected_components(root_edges.unionByName(new_edges), _SETTING)


def _resolve_candidate_pairs(
    candidate_pairs: DataFrame, sites: DataFrame, cells: DataFrame
) -> DataFrame | None:
    """Return the candidate pairs of dense cells that have neighbouring sites, or None if none do.

    Each iteration splits the boxes of unresolved pairs and keeps the child pairs that may be within
    the radius. A pair of single sites is always resolved, so the search terminates.
    """
    boxes = cells.withColumnsRenamed({"ring": "parent", "sector": "slot"})
    members = sites.withColumnsRenamed({"ring": "parent", "sector": "slot"})
    endpoints = {"near": col("node"), "far": col("other")}
    pairs = materialize(candidate_pairs.withColumns(endpoints), "pairs")
    confirmed_pairs = None
    while not pairs.isEmpty():
        active_nodes = pairs.select(
            "eps_km", explode(array("near", "far")).alias("node")
        ).distinct()
        boxes = boxes.join(active_nodes, ["eps_km", "node"], "semi")
        members = materialize(_split_boxes(members, boxes), "members")
        child_boxes = materialize(_aggregate_bounding_boxes(members, _BOX), "boxes")
        refined_pairs = materialize(
            _refine_box_pairs(pairs, boxes, child_boxes), "pairs"
        )
        linked = refined_pairs.filter("linked").select(*_LINK)
        if not linked.isEmpty():
            confirmed_pairs = (
                linked
                if confirmed_pairs is None
                else confirmed_pairs.unionByName(linked)
            )
        unresolved = skew_aware_join(
            refined_pairs, linked.distinct(), _LINK, "anti", spread_by="near"
        )
        pairs = materialize(unresolved.drop("linked"), "pairs")
        boxes = child_boxes
    return confirmed_pairs


def _split_boxes(members: DataFrame, boxes: DataFrame) -> DataFrame:
    """Assign the sites of each box to at most 64 child boxes: one per site or one per grid slot."""
    parents = boxes.select(
        *_BOX, col("node").alias("box_node"), "sites", "box.low", "box.high"
    )
    grid_slot = lit(0)
    for axis in sphere.AXES:
        coordinate, low, high = (col(name)[axis] for name in ("at", "low", "high"))
        bin_index = zeroifnull(
            floor(try_divide(coordinate - low, high - low) * _SPLITS_PER_AXIS)
        )
        grid_slot = grid_slot * _SPLITS_PER_AXIS + least(
            bin_index, lit(_SPLITS_PER_AXIS - 1)
        )
    slot = when(col("sites") <= _SPLITS_PER_AXIS**3, col("node")).otherwise(grid_slot)
    joined = skew_aware_join(members, parents, _BOX, spread_by="node")
    return joined.withColumns({"parent": col("box_node"), "slot": slot}).select(
        *members.columns
    )


def _refine_box_pairs(
    pairs: DataFrame, boxes: DataFrame, child_boxes: DataFrame
) -> DataFrame:
    """Expand each pair's ``near`` box, then its ``far`` box, into children, pruning after each."""
    near_box = col("near_box")
    far_box = col("far_box")
    far_boxes = boxes.select(
        "eps_km", "reach", col("node").alias("far"), col("box").alias("far_box")
    )
    pairs = pairs.join(far_boxes, ["eps_km", "far"])
    for endpoint in ("near", "far"):
        children = child_boxes.select(
            "eps_km", col("parent").alias(endpoint), col("node").alias("part"), "box"
        )
        pairs = (
            pairs.join(children, ["eps_km", endpoint])
            .withColumns({endpoint: col("part"), f"{endpoint}_box": col("box")})
            .drop("part", "box")
            .filter(_boxes_within_radius(near_box, far_box))
        )
    return pairs.select(
        *_LINK,
        "near",
        "far",
        _extreme_points_within_radius(near_box, far_box).alias("linked"),
    )
