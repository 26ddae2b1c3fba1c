"""Deduplication by key and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from wardlens.operators.running import with_rank


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Partial aggregation drops most duplicates before the shuffle, so hot keys do not cause skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_columns), struct(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def with_surrogate_keys(
    df: DataFrame, source_id: str, key: str, existing: DataFrame | None
) -> DataFrame:
    """Add a sequential surrogate ``key``, starting after the maximum existing key.

    Rows are ordered by ``source_id``, which must be unique and numeric. The assignment is
    deterministic for a given set of ids, so task retries produce the same keys.
    """
    max_key = None if existing is None else existing.agg(F.max(key)).first()[0]
    return with_rank(df, [], [source_id], key).withColumn(
        key, col(key) + (max_key or 0) + 1
    )
