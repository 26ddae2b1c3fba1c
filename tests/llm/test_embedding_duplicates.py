"""Tests for embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import EMBEDDINGS, with_conflicting_columns, write_table
from tests.rows import table, values
from wardlens.llm import queries, queries_sql
from wardlens.llm.embedding_duplicates import embedding_duplicate_groups
from wardlens.llm.stable_hashing import (
    Hashing,
    pairwise_hamming_distances,
    max_hamming_distance,
)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    noise = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * noise


@pytest.fixture(scope="module")
def vector_dir(tmp_path_factory) -> str:
    """Write pairs straddling cosine 0.95, a loose cluster, duplicates, a chain and edge cases."""
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.standard_normal((200, 32)))
    chain = [base[:1]]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:100], 0.950001, rng) * 7,
            rotate_to_cosine(base[100:], 0.949999, rng),
            rotate_to_cosine(base[[1] * 300], 0.968, rng),
            base[[2] * 50],
            *chain,
        ]
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [3.0, 4.0],
    ]
    rows = zip(
        rng.permutation(len(vectors) + 15).tolist(),
        [*vectors, *edge_cases, *edge_cases, [4.0, 3.0]],
    )
    return write_table(
        tmp_path_factory.mktemp("vectors"), "embeddings", EMBEDDINGS, rows
    )


def test_query_matches_reference_sql(spark, vector_dir):
    result = queries.near_duplicate_embeddings(spark, vector_dir).toArrow()
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_EMBEDDINGS, vector_dir)


def test_bucket_tiling_does_not_change_results(shuffling, vector_dir):
    vectors_df = with_conflicting_columns(
        shuffling.read.parquet(f"{vector_dir}/embeddings.parquet")
    )
    result = embedding_duplicate_groups(vectors_df, part_size=40).toArrow()
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_EMBEDDINGS, vector_dir)


@pytest.mark.parametrize("table_size", [100, 10**5, 10**10])
def test_maintains_recall_at_threshold_across_table_sizes(table_size):
    rng = np.random.default_rng(1)
    hashing = Hashing.tuned(table_size, 0.95, 1e-4)
    vectors = normalize_vectors(rng.standard_normal((1000, 64)))
    buckets = hashing.buckets(vectors)
    assert (buckets == hashing.buckets(rotate_to_cosine(vectors, 0.95, rng))).any(
        axis=1
    ).mean() >= 0.997
    assert (buckets == np.roll(buckets, 1, axis=0)).mean() * table_size < 1000


@pytest.mark.parametrize("length", [64, 768])
def test_hamming_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs(length):
    rng = np.random.default_rng(2)
    hashing = Hashing.tuned(1000, 0.95, 1e-4)
    vectors = normalize_vectors(rng.standard_normal((1000, length)))
    distances = pairwise_hamming_distances(
        hashing.signs(vectors), hashing.signs(rotate_to_cosine(vectors, 0.95, rng))
    )
    assert np.array_equal(
        distances <= max_hamming_distance(0.95, 1e-5), np.eye(1000, dtype=bool)
    )


def test_handles_null_ids_duplicate_rows_and_extreme_magnitudes(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [1.0, 0.0]), (7, [1e300, 1e298])]
    vectors_df = table(spark, EMBEDDINGS, [*rows, (8, [1e-300, 0.0]), (8, [0.0, 1.0])])
    assert values(
        embedding_duplicate_groups(vectors_df), "vec_id", "n_links", "component_id"
    ) == [
        (None, 0, None),
        (5, 3, 5),
        (5, 3, 5),
        (7, 3, 5),
        (8, 0, 5),
        (8, 3, 5),
    ]


def test_empty_input_returns_no_groups(spark):
    assert embedding_duplicate_groups(table(spark, EMBEDDINGS, [])).count() == 0
