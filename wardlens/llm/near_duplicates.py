"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text in one pass. Texts with identical shingle sets collapse into one *node*.
2. Nodes that match on a whole band of sketch registers share an LSH *bucket*.
3. Compare each node with the *leader* (minimum node id) of each of its buckets. This links a
   cluster of near-duplicates of any size in linear time.
4. A bucket that still spans several components may contain a missed edge. Its nodes are assigned
   to finer buckets by an exact prefix filter, and those are searched in tiles, skipping only pairs
   within a component. No link between nodes that share a bucket is lost.

In steps 3 and 4, a candidate pair must pass a likelihood test on the sketches before it is
verified on the full shingle sets. For verification, nodes are partitioned into *blocks* that
co-locate likely matches, so a set is shuffled once per block with a candidate, not once per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from wardlens.llm import set_sketch, tiles
from wardlens.llm.batches import split_batches_by_text_size
from wardlens.llm.columns import sanitized_text
from wardlens.llm.shingles import merge_similar, shingle_sets
from wardlens.operators.components import connected_components
from wardlens.operators.joins import skew_aware_join
from wardlens.session import limit_arrow_batch_size
from wardlens.sources.scratch import materialize

# Broadcast id tables up to this row count to avoid shuffling the texts.
_MOST_BROADCAST_IDS = 2_000_000
_SHINGLES_PER_PLACE = 1024
_TEXT_BYTES_AT_ONCE = 2**20
_PAIRS_AT_ONCE = 20_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability ``(1 - threshold **
    band_width) ** bands``: one in eight million by default. ``block_size`` is the number of
    nodes on each side of a tile; it bounds task memory and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 5
    block_size: int = 256

    def __post_init__(self):
        sizes = (self.shingle_words, self.bands, self.band_width, self.block_size)
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def sketch_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute a sketch of each document's shingle set.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``fingerprint`` and ``registers`` per row.
    The fingerprint is a 128-bit hash of the whole shingle set.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_AT_ONCE):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            registers = set_sketch.sketch(
                sets, similarity.bands * similarity.band_width
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "registers": [row.tobytes() for row in registers],
                }
            )

    schema = "doc_id long, text_hash long, n_shingles long, fingerprint binary, registers binary"
    return _select_keyed_texts(docs).mapInArrow(sketch_batches, schema)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` per input row.
    Two texts are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the minimum id in the component, and ``kept`` is true if that is the row's
    own id. Texts are not truncated.

    Null, empty and blank texts are never linked. Neither is a row with a null id, which gets a
    null component and is kept. Duplicate rows get identical results. Different texts with the same
    id are compared separately, but share a component if that id is the minimum among the
    duplicates of each. Other columns are ignored, and empty input gives an empty result.
    """
    sketches = materialize(sketch_documents(docs, similarity), "sketches")
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representative = F.min(
        struct(col("doc_id").alias("node"), "text_hash", "n_shingles", "registers")
    )
    nodes = (
        sketches.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(representative.alias("least"))
    )
    nodes = materialize(nodes.select("fingerprint", "least.*"), "nodes")

    components = _find_duplicate_components(docs, nodes, similarity)
    labels = nodes.select("fingerprint", "node").join(components, "node", "left")
    labels = labels.select(
        "fingerprint", coalesce("component", "node").alias("component")
    )
    labelled = skew_aware_join(
        sketches, labels, "fingerprint", "left", spread_by="doc_id"
    )
    component = when(is_eligible, col("component")).otherwise(col("doc_id"))
    return labelled.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Kept rows are also deduplicated on id and text. That step shuffles only the duplicate rows.
    """
    groups = near_duplicate_groups(docs, similarity)
    # A struct join key makes the comparison of ids null-safe.
    key_counts = groups.groupBy(
        struct("doc_id", "text_hash").alias("key"), "kept"
    ).count()
    affected = materialize(
        key_counts.filter(~col("kept") | (col("count") > 1)), "affected"
    )

    keyed_docs = docs.select(struct("*").alias("row"), struct(*_row_key()).alias("key"))
    deduplicated = keyed_docs.join(
        _broadcast_if_small(affected.select("key")), "key", "left_anti"
    )
    duplicate_keys = affected.filter("kept").select("key")
    if not duplicate_keys.isEmpty():
        duplicates = keyed_docs.join(
            _broadcast_if_small(duplicate_keys), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _row_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*_row_key(), sanitized_text().alias("text"))


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return broadcast(ids) if ids.count() <= _MOST_BROADCAST_IDS else ids


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has at least one edge."""
    members = _find_bucket_members(nodes, similarity)
    candidates = _find_candidates(nodes, members, similarity)
    shingles = _compute_candidate_shingles(docs, candidates, similarity)

    singletons = shingles.withColumn("component", col("node"))
    leader_graph = _verify_candidates(
        _assign_leader_tiles(candidates, similarity), singletons, similarity
    )
    leader_graph = connected_components(leader_graph, [])

    def with_component(df: DataFrame) -> DataFrame:
        joined = df.join(leader_graph, "node", "left")
        return joined.withColumn("component", coalesce("component", "node"))

    unresolved = (
        _filter_multi_component_buckets(with_component(members))
        .select("node", "component")
        .distinct()
    )
    unresolved = materialize(shingles.join(unresolved, "node"), "unsettled")
    prefix_members = _filter_multi_component_buckets(
        _bucket_by_rare_shingles(unresolved, similarity.exact_threshold)
    )
    tile_assignments = _assign_cross_component_tiles(
        prefix_members, candidates, similarity
    )
    cross_component_edges = _verify_candidates(tile_assignments, unresolved, similarity)
    leader_edges = leader_graph.withColumnRenamed("component", "other")
    return connected_components(leader_edges.unionByName(cross_component_edges), [])


def _find_bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a row per ``node`` in each shared LSH ``bucket``, with the minimum as ``leader``."""
    band_bytes = 2 * similarity.band_width
    band = explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    banded = nodes.select("node", "registers", band)
    banded = banded.select("node", xxhash64("band", band_values).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1").drop("n"), "buckets")
    return materialize(
        skew_aware_join(banded, shared_buckets, "bucket", spread_by="node"), "members"
    )


def _find_candidates(
    nodes: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share a bucket, with their bucket ``leaders`` and their ``block``.

    Nodes with the same minimum leader are likely matches, so they go to the same block. Groups
    with many nodes or long texts are split across several blocks.
    """
    candidates = members.groupBy("node").agg(collect_set("leader").alias("leaders"))
    candidates = (
        nodes.drop("fingerprint")
        .join(candidates, "node")
        .withColumn("home", array_min("leaders"))
    )
    candidates = materialize(candidates, "led")
    slots = ceil(col("n_shingles") / _SHINGLES_PER_PLACE)
    block_counts = candidates.groupBy("home").agg(
        ceil(F.sum(slots) / similarity.block_size).alias("blocks")
    )
    large_groups = materialize(block_counts.filter("blocks > 1"), "homes")
    block = xxhash64("home", tiles.assign_part("node", coalesce("blocks", lit(1))))
    assigned = skew_aware_join(
        candidates, large_groups, "home", "left", spread_by="node"
    ).withColumn("block", block)
    return materialize(assigned.drop("home", "blocks"), "suspects")


def _compute_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for candidates only; storing all sets would exceed the corpus size."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_AT_ONCE):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            shingle_lists = pa.array(
                [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "shingles": shingle_lists,
                }
            )

    candidate_keys = _broadcast_if_small(
        candidates.select(col("node").alias("doc_id"), "text_hash")
    )
    texts = _select_keyed_texts(docs).join(
        candidate_keys, ["doc_id", "text_hash"], "left_semi"
    )
    texts = texts.dropDuplicates(["doc_id", "text_hash"])
    schema = "node long, text_hash long, shingles array<long>"
    return materialize(texts.mapInArrow(shingle_batches, schema), "sets")


def _assign_leader_tiles(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each ``node`` to a shared ``tile`` with every leader that passes the sketch test."""

    @arrow_udf("boolean")
    def passes_sketch_test(
        left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> pa.Array:
        sketches = [set_sketch.from_bytes(_to_numpy(side)) for side in (left, right)]
        estimator = set_sketch.JaccardEstimator(
            *sketches, _to_numpy(left_size), _to_numpy(right_size)
        )
        return pa.array(estimator.allows(similarity.threshold))

    node_attrs = struct("block", "n_shingles", "registers")
    other_leaders = explode(array_remove("leaders", col("node"))).alias("leader")
    followers = candidates.select("node", node_attrs.alias("own"), other_leaders)
    leaders = candidates.select(col("node").alias("leader"), node_attrs.alias("theirs"))
    pairs = skew_aware_join(followers, leaders, "leader", spread_by="node").filter(
        passes_sketch_test(
            "own.registers", "theirs.registers", "own.n_shingles", "theirs.n_shingles"
        )
    )
    tile = xxhash64(tiles.tile_key(col("own.block"), col("theirs.block")))
    return pairs.select(
        explode(array("node", "leader")).alias("node"), tile.alias("tile")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span more than one component.

    Adds each bucket's ``largest`` component and the number of members inside it (``main``) and
    outside it (``strays``).
    """
    members = materialize(members.select("bucket", "node", "component"), "labelled")
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).component.alias("largest"),
            F.max("count").alias("main"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
    )
    bucket_stats = materialize(bucket_stats.filter("strays > 0"), "mixed")
    return skew_aware_join(members, bucket_stats, "bucket", spread_by="node")


def _bucket_by_rare_shingles(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket sets by shingle using a prefix filter, so that any two similar sets share a bucket.

    Two sets can overlap only in their rarest shared shingle and in more frequent ones, so a set
    enters a shingle's bucket only if enough of its shingles are more frequent. Texts that resemble
    a template but not each other have too few of those and are never paired in its buckets.
    """
    sized = shingles.withColumn("size", F.size("shingles"))
    exploded = sized.withColumn("bucket", explode("shingles")).drop("shingles")
    frequencies = materialize(
        exploded.groupBy("bucket").count().filter("count > 1"), "frequencies"
    )
    frequency_window = Window.partitionBy("node", "text_hash").orderBy(
        desc("count"), "bucket"
    )
    ranked = skew_aware_join(exploded, frequencies, "bucket", spread_by="node")
    ranked = ranked.withColumn(
        "overlap", row_number().over(frequency_window).cast("long")
    )

    def can_meet_threshold(other_size: Column) -> Column:
        union_size = col("size") + other_size - col("overlap")
        return (
            col("overlap") * threshold.denominator >= union_size * threshold.numerator
        )

    prefixes = materialize(
        ranked.filter(can_meet_threshold(col("overlap"))), "prefixes"
    )
    min_sizes = materialize(
        prefixes.groupBy("bucket").agg(F.min("size").alias("least")), "smallest"
    )
    entries = skew_aware_join(prefixes, min_sizes, "bucket", spread_by="node")
    return entries.filter(can_meet_threshold(col("least")))


def _assign_cross_component_tiles(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each ``node`` to a shared ``tile`` with its candidate matches in other components.

    A bucket's largest component occupies its last parts, which are not compared with each other.
    """
    minor_parts, main_parts = (
        ceil(col(name) / similarity.block_size) for name in ("strays", "main")
    )
    in_minor_component = col("component") != col("largest")
    part = when(in_minor_component, tiles.assign_part("node", minor_parts))
    part = part.otherwise(minor_parts + tiles.assign_part("node", main_parts)).cast(
        "int"
    )
    parts_to_compare = when(in_minor_component, minor_parts + main_parts).otherwise(
        minor_parts
    )
    partitioned = members.join(candidates, "node").withColumn("part", part)
    partitioned = partitioned.withColumn(
        "tile", tiles.explode_tiles(col("part"), parts_to_compare)
    )
    member = struct("node", "component", "part", "block", "n_shingles", "registers")
    tiled = partitioned.groupBy("bucket", "tile").agg(
        collect_list(member).alias("members")
    )

    prefilter = partial(_prefilter_tiles, similarity=similarity)
    block_pairs = tiled.filter(F.size("members") > 1).select("tile.*", "members")
    block_pairs = block_pairs.mapInArrow(
        prefilter, "node long, block long, other_block long"
    )
    tile = xxhash64(tiles.tile_key(col("block"), col("other_block")))
    return block_pairs.select("node", tile.alias("tile"))


def _prefilter_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """For each tile member, yield the blocks containing a candidate that passes the sketch test."""
    for batch in batches:
        flattened = batch["members"].flatten()
        members = {
            field.name: _to_numpy(flattened.field(field.name))
            for field in flattened.type
        }
        sketches = members["registers"] = set_sketch.from_bytes(members["registers"])
        node = members["node"]
        block = members["block"]
        size = members["n_shingles"]
        blocks, block_idx = np.unique(block, return_inverse=True)
        for left, right in _batch_pairs(
            _iter_candidate_pairs(batch, members, similarity)
        ):
            estimator = set_sketch.JaccardEstimator(
                sketches[left], sketches[right], size[left], size[right]
            )
            pairs = np.stack([left, right])[:, estimator.allows(similarity.threshold)]
            member_block_keys = np.unique(pairs * len(blocks) + block_idx[pairs[::-1]])
            member_idx, other_block_idx = np.divmod(member_block_keys, len(blocks))
            yield pa.record_batch(
                {
                    "node": node[member_idx],
                    "block": block[member_idx],
                    "other_block": blocks[other_block_idx],
                }
            )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, members: dict[str, np.ndarray], similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield each tile's cross-component pairs with enough equal registers to merit an estimate."""
    sketches = members["registers"]
    component = members["component"]
    min_matches = set_sketch.min_equal_registers(
        sketches.shape[1], similarity.threshold
    )
    for tile_slice, low, high in tiles.iter_tiles(batch):
        left, right, pair_mask = tiles.split_tile_sides(
            members["part"][tile_slice], low, high
        )
        left = left + tile_slice.start
        right = right + tile_slice.start
        left_idx, right_idx = np.nonzero(
            pair_mask & (component[left, None] != component[right])
        )
        pairs = np.array([left[left_idx], right[right_idx]])
        yield pairs[
            :, (sketches[pairs[0]] == sketches[pairs[1]]).sum(axis=1) >= min_matches
        ]


def _batch_pairs(pairs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer pairs into batches large enough to vectorize, since most tiles yield only a few."""
    buffer, count = [], 0
    for tile_pairs in pairs:
        buffer.append(tile_pairs)
        count += tile_pairs.shape[1]
        if count >= _PAIRS_AT_ONCE:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _verify_candidates(
    tile_assignments: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each tile and return edges between matching components."""

    def find_edges(tile: pa.Table) -> pa.Table:
        before = tile["component"].to_numpy()
        after = merge_similar(
            list(tile["shingles"].to_numpy()), before, similarity.exact_threshold
        )
        return pa.table(
            {"node": before[before != after], "other": after[before != after]}
        )

    tile_assignments = materialize(tile_assignments.distinct(), "meetings")
    tile_members = skew_aware_join(
        tile_assignments, shingles.drop("text_hash"), "node", spread_by="tile"
    )
    return tile_members.groupBy("tile").applyInArrow(
        find_edges, "node long, other long"
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
