"""Validate jump consistent hashing against the published algorithm and test shard round trips."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, input_file_name, lit, regexp_extract, when

from tests.llm.corpus import make_edge_case_rows, uses_python_workers
from tests.rows import collect_records, table, values
from wardlens.llm import queries
from wardlens.llm.sharding import (
    jump_hash,
    find_rows_to_reshard,
    read_shards,
    write_shards,
)


def reference_jump_hash(seed: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        seed = (seed * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((seed >> 33) + 1)))
    return shard


def slots_are_contiguous(df) -> bool:
    shard_slots = values(df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    return shard_slots == [
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    ]


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 16, 1000, 2**31 - 1]
    seeds = [
        0,
        1,
        -1,
        -(2**63),
        2**63 - 1,
        *[rng.getrandbits(64) - 2**63 for _ in range(300)],
    ]
    shard_cols = [jump_hash(col("seed"), count) for count in shard_counts]
    for seed, *actual in (
        table(spark, "seed long", zip(seeds)).select("seed", *shard_cols).collect()
    ):
        assert actual == [reference_jump_hash(seed, count) for count in shard_counts]


def test_resharding_moves_rows_evenly_to_new_shards_only(spark):
    moved_counts_df = (
        find_rows_to_reshard(spark.range(20_000).toDF("doc_id"), 16, 20)
        .groupBy("new_shard")
        .count()
    )
    counts = dict(moved_counts_df.collect())
    assert sorted(counts) == [16, 17, 18, 19] and all(
        880 < n < 1120 for n in counts.values()
    )


def test_shards_round_trip_edge_case_rows(spark, odd_docs, tmp_path):
    write_shards(odd_docs, f"{tmp_path}/full", 3)
    sharded_df = read_shards(spark, f"{tmp_path}/full")
    assert sorted(sharded_df.columns) == sorted(
        odd_docs.columns
    ) and slots_are_contiguous(sharded_df)
    preserved_cols = ["doc_id", "text", "file", "first", "origin"]
    assert values(sharded_df, *preserved_cols) == values(odd_docs, *preserved_cols)

    write_shards(odd_docs.limit(0), f"{tmp_path}/empty", 3)
    assert read_shards(spark, f"{tmp_path}/empty").count() == 0


def test_hot_key_is_split_across_tasks_and_slots_follow_key_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "500")
    doc_id = when(col("id") % 2 == 0, 7).otherwise(col("id")).alias("doc_id")
    docs = session.range(0, 6000, 1, 12).select(doc_id, lit("same").alias("text"))
    write_shards(docs, str(tmp_path), 2)
    task_id = regexp_extract(input_file_name(), r"part-\d+", 0)
    hot_key_df = session.read.parquet(f"{tmp_path}/rows").filter("doc_id = 7")
    assert hot_key_df.select(task_id).distinct().count() >= 4
    sharded_df = read_shards(session, str(tmp_path))
    keys_in_slot_order = [
        (shard, key) for shard, _, key in values(sharded_df, "shard", "slot", "doc_id")
    ]
    assert slots_are_contiguous(sharded_df) and keys_in_slot_order == sorted(
        keys_in_slot_order
    )


def test_query_reports_shard_contents(spark, odd_dir):
    result = queries.shard_contents(spark, odd_dir)
    contents = [((*row, None)[1] or "").encode() for row in make_edge_case_rows()]
    expected = sorted((len(content) + 1, zlib.crc32(content)) for content in contents)
    assert values(result, "size", "text_crc32") == expected
    assert all(
        row["grown_shard"] in (row["shard"], 16) for row in collect_records(result)
    )
    assert not uses_python_workers(result)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        jump_hash(lit(1), 0)
