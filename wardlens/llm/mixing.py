"""Upsample and downsample documents so each source reaches its target share of the word count.

Only one row per source is shuffled. Documents are joined to their source's sampling rate with a
broadcast join when there are few sources; otherwise the join is salted for hot sources.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from wardlens.llm.columns import (
    unique_column_name,
    flatten_struct,
    sanitized_text,
    split_into_words,
)
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.running import with_rank
from wardlens.sources.scratch import materialize

# Takes one row per ``source``, with its ``source_size``, and adds a non-negative ``weight`` column.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], otherwise: float = 0.0
) -> WeightingStrategy:
    """Weight sources by name. Null and unlisted sources default to ``otherwise``."""
    if min([otherwise, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        pairs = [
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
        weight_map = create_map(*pairs).cast("map<string, double>")
        weight = coalesce(try_element_at(weight_map, "source"), lit(float(otherwise)))
        return sources.withColumn("weight", weight)

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightingStrategy:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("there must be weights, and none may be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(
            sources.withColumn("order", _source_key()), [], ["order"], "rank"
        )
        weight = lit([float(weight) for weight in cycle])[col("rank") % len(cycle)]
        return ranked.withColumn("weight", weight).drop("order", "rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    assign_weights: WeightingStrategy,
    *,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    trials: int = 32,
) -> DataFrame:
    """Return one row per source with ``source_size``, ``weight``, ``target``, ``rate`` and ``seed``.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated by weight. Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed to
    the other sources. Null is treated as a regular source. Sources with no words get target and
    rate 0.

    Sampling variance can put a small source far from its target, so each source tries ``trials``
    hash seeds and uses the one with the lowest error. With ``trials=1``, draws are fully independent.
    """
    if budget < 0 or max_repeats < 0 or trials < 1:
        raise ValueError(
            "budget and repeats must not be negative, and one trial is needed"
        )
    doc_sizes = materialize(docs.select("source", *_sampling_columns()), "sizes")
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(assign_weights(materialize(sources, "sources")), "weights")

    cap = col("source_size") * float(max_repeats)
    target = least(cap, col("weight") * _solve_words_per_weight(sources, cap, budget))
    rate = least(zeroifnull(try_divide(target, "source_size")), lit(float(max_repeats)))
    rates = sources.withColumns({"target": target, "rate": rate})

    seeds = [lit(seed * trials + trial).cast("long") for trial in range(trials)]
    errors = [
        F.abs(F.sum(col("size") * _sample_copy_count(trial_seed)) - col("target"))
        for trial_seed in seeds
    ]
    trial_results = [
        struct(error, trial_seed.alias("seed"))
        for error, trial_seed in zip(errors, seeds)
    ]
    joined = skew_aware_join(
        doc_sizes.drop("source"), rates, "source_key", spread_by="identity"
    )
    best_seed = array_min(array(*trial_results)).seed.alias("seed")
    return materialize(
        joined.groupBy(*rates.columns).agg(best_seed).drop("source_key"), "mix"
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (the row's count in the mix).

    ``copies`` is the integer part of the source's rate, plus one with probability equal to the
    fractional part. Sampling hashes the id and text, so it is deterministic regardless of
    partitioning. Rows with null ids are sampled by text alone. Duplicate rows are counted
    separately and get the same result. Rows whose source is not in the plan get zero copies.
    """
    struct_name = unique_column_name(docs, "mix")
    mix_struct = struct("size", "source_size", "target", "copies").alias(struct_name)
    return flatten_struct(_draw(docs, plan).select("row.*", mix_struct), struct_name)


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by emitting each row ``copies`` times (see ``with_copy_counts``)."""
    repeated = _draw(docs, plan).select(
        "row", explode(array_repeat(lit(0), col("copies")))
    )
    return repeated.select("row.*")


def _draw(docs: DataFrame, plan: DataFrame) -> DataFrame:
    rows = docs.select(struct("*").alias("row"), *_sampling_columns())
    rates = plan.withColumn("source_key", _source_key())
    joined = skew_aware_join(rows, rates, "source_key", "left", spread_by="identity")
    return joined.withColumn("copies", zeroifnull(_sample_copy_count(col("seed"))))


def _sampling_columns() -> list[Column]:
    return [
        _source_key().alias("source_key"),
        size(split_into_words(sanitized_text())).cast("long").alias("size"),
        xxhash64(col("doc_id").cast("string"), sanitized_text()).alias("identity"),
    ]


def _source_key() -> Column:
    """Build a non-null join key that preserves the sort order of ``source``, nulls last."""
    return coalesce(concat(lit("0"), col("source")), lit("1"))


def _sample_copy_count(seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64("identity", seed), 11) / 2.0**53
    base_copies = floor("rate")
    return (base_copies + (uniform < col("rate") - base_copies).cast("int")).cast("int")


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for words per unit of weight by water-filling until no more sources hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (total_words * budget - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
