"""Skew-tolerant running totals and maxima over groups of any size.

A window processes each group in a single task, which fails when one ward or category holds a third
of all rows. Instead, large groups are range-partitioned into slices at sampled boundaries. A window
runs within each slice and is combined with the earlier slices' aggregate from a small table.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from wardlens.operators.sizing import planning_sample
from wardlens.session import get_shuffle_partitions

_ROWS_PER_SLICE = 200_000


class RunningAggregate(NamedTuple):
    """An associative aggregate, its input value and a function to combine partial results."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum over the preceding rows; 0 if there are none."""
    return RunningAggregate(
        F.sum, value, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum over the preceding non-null values; null if there are none."""
    return RunningAggregate(F.max, value, greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add each measure, aggregated over rows with the same ``keys`` and earlier in ``order_by``.

    Null is a valid key. The ``order_by`` columns must hold non-null finite numbers or strings and
    together be unique within each group. ``rows`` is scanned three times but shuffled only once,
    so materialize it first if it is expensive to compute.
    """
    hashed = rows.withColumn("_group", xxhash64(lit(0), *keys))
    sort_keys = hashed.select("_group", *order_by)
    bounds = _slice_boundaries(sort_keys)
    sliced = _with_slice(hashed, bounds, sort_keys.schema)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    row_window = preceding.partitionBy("_part", *keys).orderBy(*order_by)
    slice_window = preceding.partitionBy("_group", *keys).orderBy("_slice")

    partials = sliced.withColumns(
        {name: m.aggregate(m.value).over(row_window) for name, m in measures.items()}
    )
    if not bounds:
        final_values = {
            name: m.combine(col(name), lit(None)) for name, m in measures.items()
        }
        return partials.withColumns(final_values).select(*rows.columns, *measures)

    slice_aggs = (
        sliced.filter("_is_cut")
        .groupBy("_group", "_slice", "_part", *keys)
        .agg(*[m.aggregate(m.value).alias(name) for name, m in measures.items()])
    )
    # Safe to broadcast: at most two rows per boundary, and the boundary sample has a fixed size.
    prefix_aggs = slice_aggs.select(
        *[col(name).alias(f"_of_{name}") for name in ["_part", *keys]],
        *[
            m.aggregate(n).over(slice_window).alias(f"_carried_{n}")
            for n, m in measures.items()
        ],
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"_of_{name}")) for name in ["_part", *keys]
    ]
    return partials.join(broadcast(prefix_aggs), join_conditions, "left").select(
        *rows.columns,
        *[
            m.combine(col(n), col(f"_carried_{n}")).alias(n)
            for n, m in measures.items()
        ],
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 0-based row number per group. See ``with_running_aggregates`` for requirements."""
    return with_running_aggregates(rows, keys, order_by, **{name: total(lit(1))})


def with_slice_no(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a slice number that increases with ``order_by`` and forms ranges of similar size.

    There is one slice per shuffle partition, or up to 16 for large inputs.
    """
    sort_keys = rows.select(*order_by)
    sample = sorted(
        {sort_key for sort_key in planning_sample(sort_keys) if None not in sort_key}
    )
    num_slices = max(
        get_shuffle_partitions(rows.sparkSession), rows.count() // _ROWS_PER_SLICE
    )
    stride = max(len(sample) // num_slices, 1)
    bounds, key_schema = sample[stride::stride], sort_keys.schema
    # Scalars compare much faster than structs, and suffice unless one value fills a whole slice.
    if len({bound[0] for bound in bounds}) == len(bounds):
        bounds, key_schema = [bound[:1] for bound in bounds], key_schema[:1]
    indexed = rows.select("*", *_binary_search(bounds, key_schema))
    return indexed.select(*rows.columns, col(indexed.columns[-1]).alias(name))


def _slice_boundaries(sort_keys: DataFrame) -> list[tuple]:
    """Return the sorted lower bounds of the slices. Groups sampled only once are not split."""
    sample = planning_sample(sort_keys)
    group_counts = Counter(sort_key[0] for sort_key in sample)
    return sorted({sort_key for sort_key in sample if group_counts[sort_key[0]] > 1})


def _with_slice(
    rows: DataFrame, bounds: list[tuple], key_schema: StructType
) -> DataFrame:
    """Add a split-group flag, the slice number and a ``_part`` key combining group and slice."""
    is_split = col("_group").isin(sorted({bound[0] for bound in bounds}))
    indexed = rows.select(
        "*", is_split.alias("_is_cut"), *_binary_search(bounds, key_schema)
    )
    slice_no = when(col("_is_cut"), col(indexed.columns[-1])).otherwise(0)
    # A single numeric sort prefix lets Spark order most rows without a full row comparison.
    partition_key = col("_group").bitwiseXOR(slice_no)
    return indexed.select(
        *rows.columns, "_is_cut", slice_no.alias("_slice"), partition_key.alias("_part")
    )


def _binary_search(bounds: list[tuple], key_schema: StructType) -> list[Column]:
    """Build chained columns, the last of which counts the bounds at or before the row's sort key.

    Each step descends one level of a binary search tree stored as constant arrays. Unrolling the
    search enables code generation, which a loop in a higher-order function would not support.
    """
    names = key_schema.names
    if len(names) == 1:
        sort_key, dtype, bounds = (
            col(names[0]),
            key_schema[0].dataType,
            [b[0] for b in bounds],
        )
    else:
        sort_key, dtype, bounds = (
            struct(*names),
            key_schema,
            [dict(zip(names, b)) for b in bounds],
        )
    steps = [sort_key.alias("_position"), lit(0).alias("_node_0")]
    for depth in range(len(bounds).bit_length()):
        stride = 2 ** (len(bounds).bit_length() - depth - 1)
        level_json = json.dumps(bounds[stride - 1 :: 2 * stride])
        node = col(f"_node_{depth}")
        bound = get(from_json(lit(level_json), ArrayType(dtype)), node)
        branch = when(bound <= col("_position"), 1).otherwise(0)
        steps.append((node * 2 + branch).alias(f"_node_{depth + 1}"))
    return steps
