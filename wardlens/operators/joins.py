"""Join helpers that mitigate data skew by salting hot keys."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from wardlens.operators.sizing import fits_broadcast, planning_sample

# The sample has up to 16 rows per task, so a key at this threshold accounts for half a task.
_HOT_SAMPLE_COUNT = 8


class HotKeys(NamedTuple):
    """A predicate matching hot keys, and the number of salt buckets the most frequent one needs."""

    matches: Column
    salts: int


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Sample ``df`` to find keys with too many rows for one task. Return None if there are none."""
    # Equal numbers of different types hash differently, so always cast to the key types of ``df``.
    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    counts = Counter(
        key for (key,) in planning_sample(df.select(key_hash.alias("key")))
    )
    hot_hashes = [key for key, count in counts.items() if count >= _HOT_SAMPLE_COUNT]
    return (
        HotKeys(key_hash.isin(hot_hashes), max(counts.values())) if hot_hashes else None
    )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``left``, which may be skewed, to ``right``, which has few rows per join key.

    Spark broadcasts ``right`` if it fits the session's threshold. Otherwise, hot keys are salted:
    their left rows are distributed by a hash of ``spread_by`` (any column that distinguishes
    them), and only their right rows are replicated. ``how`` must be inner, left, semi or anti.
    ``sample_from`` is an optional DataFrame with the same keys as ``left`` that is cheaper to scan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right):
        return left.join(right, join_keys, how)

    hot_keys = detect_hot_keys(left if sample_from is None else sample_from, join_keys)
    if hot_keys is None:
        return left.join(right, join_keys, how)

    num_salts = when(hot_keys.matches, hot_keys.salts).otherwise(1)
    salted_left = left.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*join_keys, "_salt"], how).drop("_salt")


def filter_new_rows(df: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Return rows whose key is not in ``existing``, or all rows if ``existing`` is None.

    Assumes ``df`` is unique by ``key``.
    """
    return df if existing is None else df.join(existing.select(key), key, "left_anti")
