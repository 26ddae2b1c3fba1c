"""Shard documents by jump consistent hashing, using only built-in Spark functions.

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. Going
from n to n + 1 shards moves 1 / (n + 1) of the keys, all to the new shard (Lamping and Veach,
"A fast, minimal memory, consistent hash algorithm", 2014).
"""

import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    pmod,
    regexp_extract,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardlens.llm.columns import let, unique_column_name
from wardlens.sources import filesystem

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# A key makes about ln(num_shards) jumps. The chance that any 64-bit key exceeds this is below 1e-30.
_MAX_JUMPS = 128


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit integer to a zero-based shard using the paper's algorithm."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")
    # Store the unsigned state as a decimal, since Spark integers raise on overflow rather than wrap.
    modulus = lit(Decimal(2**64))
    uint64_type = "decimal(20, 0)"

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        def advance(state: Column) -> Column:
            top_bits = ((state - state % 2**33) / 2**33).cast("double")
            return make_accumulator(
                state, acc.target, floor((acc.target + 1) * (2.0**31 / (top_bits + 1)))
            )

        next_state = ((acc.state * _MULTIPLIER + 1) % modulus).cast(uint64_type)
        return when(acc.target < num_shards, let(next_state, advance)).otherwise(acc)

    zero = lit(0).cast("long")
    initial = make_accumulator(
        pmod(seed.cast(uint64_type), modulus).cast(uint64_type), zero, zero
    )
    jumps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(jumps, initial, jump).shard.cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type, hashed as a string. All null keys share one shard."""
    key = col(key) if isinstance(key, str) else key
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def find_rows_to_reshard(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return docs.withColumns(shard_cols).filter(col("shard") != col("new_shard"))


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the documents to the new directory ``path``, as Parquet files under ``rows/shard=N``.

    Each shard is sorted by key, nulls first, and range-partitioned for parallel writes, so no task
    has to hold an entire shard or all rows of a hot key. Duplicate rows are preserved. Text is
    written unchanged, and an input column named ``shard`` is replaced. An empty table produces a
    directory with no shards that can still be read normally.
    """
    spark = docs.sparkSession
    sharded_df = docs.withColumn("shard", shard_for_key(key, num_shards))
    sort_cols = [col("shard"), col(key), xxhash64("text")]
    salt_col = unique_column_name(sharded_df, "origin")
    partitioned_df = sharded_df.withColumn(
        salt_col, spark_partition_id()
    ).repartitionByRange(*sort_cols, salt_col)
    partitioned_df.drop(salt_col).sortWithinPartitions(*sort_cols).write.parquet(
        f"{path}/rows", partitionBy="shard"
    )

    written_df = spark.read.schema(sharded_df.schema).parquet(f"{path}/rows")
    file_counts_df = written_df.groupBy(
        _file_sort_key(written_df).alias("file")
    ).count()
    running_total = F.sum("count").over(
        Window.partitionBy("file.shard").orderBy("file")
    )
    file_counts_df.select(
        "file", (running_total - col("count")).alias("first")
    ).write.parquet(f"{path}/index")
    filesystem.create_text_file(spark, f"{path}/schema.json", sharded_df.schema.json())


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents with their ``shard`` and ``slot``, the zero-based position in the shard."""
    schema = StructType.fromJson(
        json.loads(filesystem.read_text(spark, f"{path}/schema.json"))
    )
    docs = spark.read.schema(schema).parquet(f"{path}/rows")
    file_col = unique_column_name(docs, "file")
    offset_col = unique_column_name(docs, "first")
    index_df = spark.read.parquet(f"{path}/index").toDF(file_col, offset_col)
    position_cols = {
        file_col: _file_sort_key(docs),
        "slot": docs.metadataColumn("_metadata").row_index,
    }
    joined_df = docs.withColumns(position_cols).join(index_df, file_col)
    return joined_df.withColumn("slot", col(offset_col) + col("slot")).drop(
        file_col, offset_col
    )


def _file_sort_key(df: DataFrame) -> Column:
    """Return a struct that identifies each row's file and sorts in write order."""
    file_name = df.metadataColumn("_metadata").file_name
    return struct(
        col("shard"),
        regexp_extract(file_name, r"^part-(\d+)", 1).cast("long").alias("task"),
        regexp_extract(file_name, r"\.c(\d+)\.", 1).cast("long").alias("number"),
    )
