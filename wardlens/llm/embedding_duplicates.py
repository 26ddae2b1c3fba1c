"""Find embeddings that point the same way, by p-stable hashing.

1. Equal vectors collapse to one *node*, which is hashed into a bucket of every table.
2. Bucket mates are screened by their signs, 32 bytes each. Most nodes have no plausible partner
   and end here, so their vectors never go to a table.
3. The others are dealt into *blocks* that keep partners together, and a second screening tells
   each of them the blocks in which it has a partner.
4. A vector travels once for each such block, however many tables the partners share, and the
   exact cosines are matrix products. Two blocks meet once, so links are counted but never listed.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    first,
    forall,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from wardlens.llm import tiles
from wardlens.llm.stable_hashing import (
    Hashing,
    pairwise_hamming_distances,
    max_hamming_distance,
)
from wardlens.operators.components import connected_components, min_component_labels
from wardlens.operators.joins import skew_aware_join
from wardlens.sources.scratch import materialize

# The part of the miss rate that the screening may use up; the tables have the rest.
_PREFILTER_MISS_SHARE = 0.1
_BUCKET_KEY = ("length", "table", "cells")


def embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    miss_rate: float = 1e-4,
    part_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """One row per ``embedding``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine, in double precision, reaches ``threshold``. No pair below
    it is linked. One right at it is missed with probability ``miss_rate`` at most, at every table
    size, and closer ones far more rarely. ``n_links`` counts the other rows linked directly;
    ``component_id`` is the least id that a row reaches, and ``kept`` says that this is its own.
    ``part_size`` bounds a task's matrices and loses no link.

    A vector that is null, empty or zero, or holds a null or non-finite number, links with nothing,
    and vectors of different lengths do not link. A row with a null id links with nothing, has a
    null component and is kept. Repeated rows link to each other. Different vectors under one id
    share a component if that id is the least among the copies of each. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, the miss rate in between"
        )
    vec_id = col("vec_id").cast("long")
    rows = vectors.select(
        vec_id.alias("vec_id"), "embedding", _fingerprint().alias("fingerprint")
    )
    nodes = (
        rows.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    nodes = materialize(
        nodes.withColumn("row", monotonically_increasing_id()), "vectors"
    )

    hashing = Hashing.tuned(
        nodes.count(), threshold, miss_rate * (1 - _PREFILTER_MISS_SHARE), seed
    )
    tolerance = max_hamming_distance(threshold, miss_rate * _PREFILTER_MISS_SHARE)
    meetings = _find_candidate_blocks(
        _hash_vectors(nodes, hashing), tolerance, part_size
    )
    found = _compute_exact_links(nodes, meetings, threshold)
    found = found.groupBy("row", "node", "other").agg(F.sum("links").alias("links"))
    found = materialize(found, "links")

    components = connected_components(found.filter(col("node") != col("other")), [])
    classes = nodes.join(
        found.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
    )
    classes = classes.join(components, "node", "left").select(
        "fingerprint",
        (zeroifnull("links") + col("copies") - 1).alias("links"),
        coalesce("component", "node").alias("component"),
    )
    labelled = skew_aware_join(
        rows.drop("embedding"), classes, "fingerprint", "left", spread_by="vec_id"
    )
    component = coalesce("component", "vec_id")
    return labelled.select(
        "vec_id",
        zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _fingerprint() -> Column:
    """A 128-bit hash of the vector; null if the row links with nothing."""
    vector = col("embedding")
    # NaN is greater than infinity, and a null makes the whole condition null.
    is_finite = forall(vector, lambda number: F.abs(number) < math.inf)
    usable = (
        col("vec_id").isNotNull()
        & is_finite
        & exists(vector, lambda number: number != 0)
    )
    halves = [lpad(F.hex(xxhash64(lit(half), vector)), 16, "0") for half in range(2)]
    return when(usable, unhex(concat(*halves)))


def _hash_vectors(nodes: DataFrame, hashing: Hashing) -> DataFrame:
    """The nodes with their ``length``, ``signs`` and ``buckets`` in place of their vectors."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                alike = batch.filter(lengths == length)
                scaled, norms = _rescale_vectors(
                    alike["embedding"].flatten().to_numpy().reshape(-1, length)
                )
                units = scaled / norms[:, None]
                signs = pa.array(
                    [words.tobytes() for words in hashing.signs(units)], pa.binary()
                )
                buckets = pa.array(list(hashing.buckets(units)), pa.list_(pa.int32()))
                signed = alike.drop_columns("embedding").append_column("signs", signs)
                yield signed.append_column("buckets", buckets)

    length = size("embedding").alias("length")
    vectors = nodes.select("row", "node", "fingerprint", length, "embedding")
    shape = "row long, node long, fingerprint binary, length int, signs binary, buckets array<int>"
    return materialize(vectors.mapInArrow(hashes, shape), "hashes")


def _find_candidate_blocks(
    hashed: DataFrame, tolerance: int, part_size: int
) -> DataFrame:
    """Each ``row`` with a plausible partner: its ``block`` and the ``partner_blocks``."""
    entries = hashed.select("*", posexplode("buckets").alias("table", "cells"))
    suspects = _map_batches(
        _build_bucket_tiles(entries, "node", part_size),
        partial(_find_min_candidates, tolerance=tolerance),
        "row long, table int, home long",
    )
    suspects = suspects.groupBy("row").agg(
        F.min("home").alias("home"), collect_set("table").alias("tables")
    )
    placed = _assign_blocks(
        materialize(hashed.join(suspects, "row"), "suspects"), part_size
    )

    entries = placed.withColumn("table", explode("tables"))
    entries = entries.withColumn("cells", get("buckets", "table"))
    wishes = _map_batches(
        _build_bucket_tiles(entries, "block", part_size),
        partial(_emit_candidate_blocks, tolerance=tolerance),
        "row long, block long, partner_block long",
    )
    partner_blocks = collect_set("partner_block").alias("partner_blocks")
    return materialize(wishes.groupBy("row", "block").agg(partner_blocks), "meetings")


def _assign_blocks(suspects: DataFrame, part_size: int) -> DataFrame:
    """Rows with the same ``home`` are likely partners. They share a ``block``, or several."""
    homes = suspects.groupBy("home").agg(ceil(count("*") / part_size).alias("blocks"))
    crowded = materialize(homes.filter("blocks > 1"), "homes")
    block = xxhash64(
        "home", tiles.assign_part("fingerprint", coalesce("blocks", lit(1)))
    )
    return skew_aware_join(
        suspects, crowded, "home", "left", spread_by="row"
    ).withColumn("block", block)


def _build_bucket_tiles(entries: DataFrame, label: str, part_size: int) -> DataFrame:
    """Each tile of each bucket with its ``members``: their row, label, part and signs."""
    sizes = entries.groupBy(*_BUCKET_KEY).agg(
        ceil(count("*") / part_size).alias("parts")
    )
    crowded = materialize(sizes.filter("parts > 1"), "crowded")

    parts = coalesce("parts", lit(1))
    dealt = skew_aware_join(entries, crowded, _BUCKET_KEY, "left", spread_by="row")
    dealt = dealt.withColumn("part", tiles.assign_part("row", parts))
    dealt = dealt.withColumn("tile", tiles.explode_tiles(col("part"), parts))
    members = collect_list(struct("row", label, "part", "signs")).alias("members")
    tiled = dealt.groupBy(*_BUCKET_KEY, "tile").agg(members).filter(size("members") > 1)
    return tiled.select("table", "tile.*", "members")


def _compute_exact_links(
    nodes: DataFrame, meetings: DataFrame, threshold: float
) -> DataFrame:
    """Send each vector to its meetings, and give what ``_compare_tiles`` finds there."""
    sent = nodes.join(meetings, "row").withColumn(
        "partner_block", explode("partner_blocks")
    )
    tile = tiles.tile_key(col("block"), col("partner_block")).alias("tile")
    members = collect_list(struct("node", "row", "copies", "block", "embedding"))
    tiled = sent.groupBy(size("embedding"), tile).agg(
        sort_array(members).alias("members")
    )
    return _map_batches(
        tiled.select("tile.*", "members"),
        partial(_compare_tiles, threshold=threshold),
        "row long, node long, other long, links long",
    )


def _map_batches(
    tiled: DataFrame, search: Callable[[pa.RecordBatch], pa.RecordBatch], shape: str
) -> DataFrame:
    return tiled.mapInArrow(lambda batches: map(search, batches), shape)


def _iter_candidate_pairs(
    batch: pa.RecordBatch, tolerance: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For either side of each tile: its members, the opposite ones, and which may be close."""
    members = batch["members"].flatten()
    packed = b"".join(members.field("signs").to_numpy(zero_copy_only=False))
    signs = np.frombuffer(packed, np.uint64).reshape(len(members), -1)
    part = members.field("part").to_numpy()
    for own, low, high in tiles.iter_tiles(batch):
        left, right = (
            own.start + np.flatnonzero(part[own] == side) for side in (low, high)
        )
        plausible = pairwise_hamming_distances(signs[left], signs[right]) <= tolerance
        if low == high:
            np.fill_diagonal(plausible, False)
        if plausible.any():
            yield left, right, plausible
            if low != high:
                yield right, left, plausible.T


def _find_min_candidates(batch: pa.RecordBatch, tolerance: int) -> pa.RecordBatch:
    """The members with a plausible partner; ``home`` is the least node of them and those."""
    members = batch["members"].flatten()
    node = members.field("node").to_numpy()
    home = node.copy()
    suspect = np.zeros(len(node), bool)
    for ones, others, plausible in _iter_candidate_pairs(batch, tolerance):
        matched = plausible.any(axis=1)
        by_node = node[others].argsort()
        least = others[by_node[plausible[matched][:, by_node].argmax(axis=1)]]
        np.minimum.at(home, ones[matched], node[least])
        suspect[ones[matched]] = True
    table = batch["table"].take(batch["members"].value_parent_indices())
    found = pa.record_batch({"row": members.field("row"), "table": table, "home": home})
    return found.filter(suspect)


def _emit_candidate_blocks(batch: pa.RecordBatch, tolerance: int) -> pa.RecordBatch:
    """Each member once for every block in which a tile gives it a plausible partner."""
    row, block = (
        field.to_numpy() for field in batch["members"].flatten().flatten()[:2]
    )
    wishes = [np.empty((2, 0), np.int64)]
    for ones, others, plausible in _iter_candidate_pairs(batch, tolerance):
        by_block = block[others].argsort()
        blocks, starts = np.unique(block[others][by_block], return_index=True)
        one, wanted = np.logical_or.reduceat(
            plausible[:, by_block], starts, axis=1
        ).nonzero()
        wishes.append(np.stack([ones[one], blocks[wanted]]))
    member, wanted = np.hstack(wishes)
    return pa.record_batch(
        {"row": row[member], "block": block[member], "partner_block": wanted}
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors and their norms, scaled by powers of two so that no square overflows."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    matrix = np.ldexp(vectors, -exponents, dtype=np.float64)
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _compare_tiles(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """For each member with links: how many, and the least node that they lead it to."""
    members = batch["members"].flatten()
    node, row, copies, block = (field.to_numpy() for field in members.flatten()[:4])
    vectors = _make_matrix_slicer(members.field("embedding"))
    links = np.zeros(len(node), np.int64)
    other = node.copy()
    for own, low, high in tiles.iter_tiles(batch):
        pairs = _find_similar_pairs(
            vectors(own), *tiles.split_tile_sides(block[own], low, high), threshold
        )
        if pairs.size:
            np.add.at(links[own], pairs.ravel(), copies[own][pairs[::-1].ravel()])
            other[own] = node[own][min_component_labels(own.stop - own.start, pairs)]
    found = pa.record_batch({"row": row, "node": node, "other": other, "links": links})
    return found.filter(links > 0)


def _make_matrix_slicer(lists: pa.ListArray) -> Callable[[slice], np.ndarray]:
    """Gives a stretch of equally long lists as a matrix, without copying."""
    numbers = lists.values.to_numpy()
    offsets = lists.offsets.to_numpy()

    def matrix(own: slice) -> np.ndarray:
        return numbers[offsets[own.start] : offsets[own.stop]].reshape(
            own.stop - own.start, -1
        )

    return matrix


def _find_similar_pairs(
    vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    covered: np.ndarray,
    threshold: float,
) -> np.ndarray:
    matrix, norms = _rescale_vectors(vectors)
    cosines = matrix[left] @ matrix[right].T
    cosines /= norms[left, None] * norms[right]
    ones, others = np.nonzero(covered & (cosines >= threshold))
    return np.array([left[ones], right[others]])
