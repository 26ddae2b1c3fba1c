"""Tiled all-pairs comparison within a group of any size, without sending the group to one task.

The group is hash-partitioned into parts of bounded size. A tile pairs a part with another part or
with itself, so each pair of members is compared in exactly one tile. Tiles are distributed across
tasks, which compare in memory and return a bounded result per member. Pairs are never materialized
as rows.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)


def assign_part(member: Column | str, num_parts: Column) -> Column:
    return pmod(xxhash64(member), num_parts).cast("int")


def tile_key(part: Column, other_part: Column) -> Column:
    return struct(
        least(part, other_part).alias("low"), greatest(part, other_part).alias("high")
    )


def explode_tiles(part: Column, num_parts: Column) -> Column:
    """Emit one row per tile, pairing ``part`` with each of the first ``num_parts`` parts."""
    other_parts = sequence(lit(0), num_parts.cast("int") - 1)
    return explode(
        transform(other_parts, lambda other_part: tile_key(part, other_part))
    )


def iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[slice, int, int]]:
    """Yield each tile's slice of the flattened ``members`` and its ``low`` and ``high`` parts."""
    offsets = accumulate(batch["members"].value_lengths().to_pylist(), initial=0)
    slices = starmap(slice, pairwise(offsets))
    return zip(slices, batch["low"].to_pylist(), batch["high"].to_pylist())


def split_tile_sides(
    parts: np.ndarray, low: int, high: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of a tile's left and right members and a mask of the pairs to compare."""
    left = np.flatnonzero(parts == low)
    right = np.flatnonzero(parts == high)
    return left, right, (left[:, None] < right) | (low != high)
