"""Tests for source mixing: target sizes against exact arithmetic, and sampled copy counts."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import DOCUMENTS
from tests.rows import collect_records, table, values
from wardlens.llm import queries
from wardlens.llm.mixing import (
    cyclic_weights,
    mix,
    named_weights,
    plan_mix,
    with_copy_counts,
)


def compute_exact_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    capped = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(weights.values())
        )
        over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: float(weight * scale) for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"": 3, "B": 1000, "a": 0, "é": 170, "\uffff": 75, "😀": 400, None: 20}
    docs = table(
        spark, DOCUMENTS, [(1, "w " * size, "en", name) for name, size in sizes.items()]
    )
    targets = dict(
        values(plan_mix(docs, cyclic_weights([5, 2, 1])), "source", "target")
    )
    assert targets == pytest.approx(compute_exact_targets(sizes))


def test_query_meets_targets_within_tolerance(spark, data_dir):
    docs = queries.read_documents(spark, data_dir)
    rows = collect_records(queries.source_mix(spark, data_dir).join(docs, "doc_id"))
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row["size"] == len(row["text"].encode().split())
        assert (
            abs(row["copies"] - row["target"] / row["source_size"]) < 1
            and row["copies"] <= 3
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert len(rows) == docs.count() and sampled_sizes == pytest.approx(
        compute_exact_targets(sizes), rel=0.05
    )


def test_copy_counts_use_stochastic_rounding_independent_of_partitioning(shuffling):
    source = when(col("id") % 3 == 0, "small").otherwise("hot").alias("source")
    columns = [col("id").alias("doc_id"), lit("w").alias("text"), source]
    docs = shuffling.range(30_000).select(*columns)
    plan = plan_mix(docs, named_weights({"small": 3}, otherwise=1), trials=1)
    actual = values(with_copy_counts(docs, plan), "source", "copies", "doc_id")
    expected = {
        ("hot", 0): 12_500,
        ("hot", 1): 7500,
        ("small", 2): 7500,
        ("small", 3): 2500,
    }
    assert Counter(row[:2] for row in actual) == pytest.approx(expected, abs=300)
    assert actual == values(
        with_copy_counts(docs.repartition(5), plan), "source", "copies", "doc_id"
    )


def test_upsampling_preserves_edge_case_rows(odd_docs):
    plan = plan_mix(odd_docs, named_weights({}, otherwise=1), budget=3)
    mixed_df = mix(odd_docs, plan)
    assert mixed_df.columns == odd_docs.columns
    columns = ["doc_id", "text", "source", "size", "rate"]
    assert Counter(values(mixed_df, *columns)) == Counter(
        values(odd_docs, *columns) * 3
    )
    assert {
        copies for (copies,) in values(with_copy_counts(odd_docs, plan), "copies")
    } == {3}


def test_empty_input_returns_empty_mix(odd_docs):
    empty_df = odd_docs.limit(0)
    assert mix(empty_df, plan_mix(empty_df, cyclic_weights([1]))).count() == 0
