"""Tests that skew-aware operators return correct results and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from tests.rows import table, values
from wardlens.operators.components import connected_components
from wardlens.operators.joins import skew_aware_join
from wardlens.operators.keys import keep_first, with_surrogate_keys
from wardlens.operators.running import (
    running_max,
    total,
    with_running_aggregates,
    with_rank,
)
from wardlens.operators.sizing import planning_sample


@pytest.fixture(scope="module")
def fixed_tasks(spark):
    """Return a session with auto-broadcast and AQE disabled so partition skew is measurable."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def make_skewed_df(session, num_rows=20_000):
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 500)
    return session.range(num_rows).withColumn("key", key)


def max_partition_share(df) -> float:
    row_counts = (
        df.withColumn("task", spark_partition_id()).toPandas()["task"].value_counts()
    )
    return row_counts.max() / row_counts.sum()


def test_running_aggregates_match_window_functions(spark):
    df = make_skewed_df(spark).withColumns(
        {
            "label": when(col("id") % 3 > 0, "a"),
            "time": greatest(F.hash("id") % 50, lit(0)),
            "value": when(col("id") % 5 > 0, F.hash("id", "key") % 100),
        }
    )
    window = Window.partitionBy("key", "label").orderBy("time", "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "sum": zeroifnull(F.sum("value").over(window)),
            "max": F.max("value").over(window),
        }
    )
    result_df = with_running_aggregates(
        df,
        ["key", "label"],
        ["time", "id"],
        sum=total("value"),
        max=running_max("value"),
    )
    assert values(result_df, "id", "sum", "max") == values(
        expected_df, "id", "sum", "max"
    )


@pytest.mark.parametrize("count", [0, 1, 2, 300, 25_000])
def test_ranks_are_consecutive_for_any_row_count(spark, count):
    ranked_df = with_rank(
        spark.range(count).withColumn("order", -col("id") / 3), [], ["order"], "n"
    )
    assert values(ranked_df, "n", "id") == [(n, count - 1 - n) for n in range(count)]


def test_ranking_spreads_hot_key_across_partitions(fixed_tasks):
    assert (
        max_partition_share(
            with_rank(make_skewed_df(fixed_tasks), ["key"], ["id"], "n")
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(fixed_tasks, how):
    skewed_df = make_skewed_df(fixed_tasks)
    int_key = (col("id") % 300).cast("int").alias("key")
    lookup_df = fixed_tasks.range(600).select(int_key, col("id").alias("match"))
    expected_df = skewed_df.join(lookup_df, "key", how)
    result_df = skew_aware_join(skewed_df, lookup_df, "key", how, spread_by="id")
    assert values(result_df, *result_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_salted_join_spreads_hot_key_across_partitions(fixed_tasks):
    lookup_df = fixed_tasks.range(500).toDF("key")
    assert (
        max_partition_share(make_skewed_df(fixed_tasks).join(lookup_df, "key", "left"))
        > 0.5
    )
    salted_df = skew_aware_join(
        make_skewed_df(fixed_tasks), lookup_df, "key", "left", spread_by="id"
    )
    assert max_partition_share(salted_df) < 0.2


def test_planning_sample_size_does_not_grow_with_input(spark):
    assert len(planning_sample(spark.range(2_000_000))) == len(
        planning_sample(spark.range(50_000))
    )


def test_planning_sample_stays_small_for_modest_input_with_many_shuffle_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    sample = [row_id for (row_id,) in planning_sample(session.range(1_000_000))]
    assert 4000 < len(sample) < 5000
    assert sum(sample) / len(sample) == pytest.approx(500_000, rel=0.05)


@pytest.mark.parametrize("ids", [[], [7, 9, 8], [-(2**63), 0, 2**63 - 1]])
def test_surrogate_keys_follow_id_order_and_start_after_existing_max(spark, ids):
    new_df = table(spark, "id long", zip(ids))
    existing_df = table(spark, "key long", [(3,), (40,)])
    keyed_df = with_surrogate_keys(new_df, "id", "key", existing_df)
    assert values(keyed_df, "key", "id") == list(enumerate(sorted(ids), 41))


def test_keep_first_preserves_entire_row_including_nulls(spark):
    df = table(
        spark,
        "key int, line int, text string",
        [(1, 2, "b"), (1, 1, None), (None, 5, "c")],
    )
    assert values(keep_first(df, ["key"], ["line"]), "line", "text") == [
        (1, None),
        (5, "c"),
    ]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, edges_per_task
):
    chain = random.Random(1).sample(range(-100, 200), 300)
    edges = [("one", *pair) for pair in zip(chain, chain[1:])] + [("one", 999, 999)]
    edges += [("two", 150, leaf) for leaf in range(5, 40)]
    result_df = connected_components(
        table(spark, "graph string, node long, other long", edges),
        ["graph"],
        edges_per_task,
    )
    expected = [("one", node, -100) for node in sorted(chain)] + [("one", 999, 999)]
    expected += [("two", node, 5) for node in [*range(5, 40), 150]]
    assert values(result_df, "graph", "node", "component") == expected
