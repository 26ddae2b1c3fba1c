"""Pack documents into as few fixed-length training sequences as possible.

Documents that fit in one sequence are never split. The packing plan is global, but needs only the
length histogram, which has at most one row per possible length. Each chunk is then assigned a
position from its rank among the chunks of the same length.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from wardlens.llm.columns import unique_column_name, flatten_struct
from wardlens.llm.packing_plan import Placement, plan_packing
from wardlens.llm.tokens import Vocabulary, tokenize_and_chunk
from wardlens.operators.running import with_rank
from wardlens.sources.scratch import materialize


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int) -> DataFrame:
    """Run ``tokenize_and_chunk`` and then ``place_pieces``, keeping each chunk's token ids."""
    return place_pieces(tokenize_and_chunk(docs, vocabulary, capacity), capacity)


def place_pieces(
    chunks: DataFrame, capacity: int, num_groups: int = 512, small_fraction: float = 0.3
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence, leaving no gaps.

    ``chunks`` needs a ``doc_id`` and a ``length`` from 1 to ``capacity``; other columns pass
    through. See ``plan_packing`` for ``num_groups`` and ``small_fraction``. Chunks of equal length
    are placed in id order, nulls first, and duplicate rows each get their own position. Empty
    input gives an empty result.
    """
    keyed_chunks = chunks.select(
        struct("*").alias("row"),
        col("length").cast("long").alias("length"),
        coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("order"),
        monotonically_increasing_id().alias("tie"),
    )
    keyed_chunks = materialize(keyed_chunks, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed_chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    placements = plan_packing(histogram, capacity, num_groups, small_fraction)
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in placements], schema
    )
    # Safe to broadcast: the plan has a few rows per distinct length, regardless of chunk count.
    plan = broadcast(chunks.sparkSession.createDataFrame(plan))

    index = col("rank") - col("first_rank")
    per_sequence = col("each")
    ranked = with_rank(keyed_chunks, ["length"], ["order", "tie"], "rank")
    matched = ranked.join(plan, "length").filter((index >= 0) & (index < col("count")))
    position = struct(
        (col("first_sequence") + floor(index / per_sequence)).alias("sequence_id"),
        (col("offset") + index % per_sequence * col("length")).alias("offset"),
    )
    temp_column = unique_column_name(chunks, "place")
    return flatten_struct(
        matched.select("row.*", position.alias(temp_column)), temp_column
    )


def assemble_sequences(placed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded token ``ids`` and chunk metadata (``pieces``)."""
    chunks = collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    sequences = placed_chunks.groupBy("sequence_id").agg(
        sort_array(chunks).alias("all")
    )
    return sequences.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        transform("all", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
