"""Tests for SetSketch, and for near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.rows import collect_records, table, values
from wardlens.llm import near_duplicates, queries, queries_sql, set_sketch
from wardlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force_duplicate_groups(
    texts: list[str | None], shingle_size: int
) -> list[tuple[int, int, int]]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    component_ids = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap):
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingle_sets[n]), component_ids[n]) for n in range(len(shingle_sets))
    ]


def random_sets(count: int, size: int, seed: int = 0) -> list[np.ndarray]:
    return list(
        np.random.default_rng(seed).integers(2**64, size=(count, size), dtype=np.uint64)
    )


def test_merged_sketches_equal_sketch_of_union():
    (elements,) = random_sets(1, 5000)
    for split_index in (0, 1, 30, 2500):
        sketches = set_sketch.sketch(
            [elements[:split_index], elements[split_index:]], 200
        )
        assert (
            set_sketch.merge(*sketches) == set_sketch.sketch([elements], 200)[0]
        ).all()


@pytest.mark.parametrize(
    ("shared", "only_left", "only_right"),
    [(800, 100, 100), (8, 2, 0), (30, 20, 50), (1, 0, 0)],
)
def test_jaccard_estimate_is_accurate_with_no_false_negatives(
    shared, only_left, only_right
):
    unions = random_sets(300, shared + only_left + only_right)
    left_sets = [u[: only_left + shared] for u in unions]
    right_sets = [u[only_left:] for u in unions]
    sketches = [set_sketch.sketch(sets, 200) for sets in (left_sets, right_sets)]
    sizes = [
        np.full(len(unions), shared + exclusive)
        for exclusive in (only_left, only_right)
    ]
    estimator = set_sketch.JaccardEstimator(*sketches, *sizes)
    similarity = shared / len(unions[0])
    assert estimator.estimate().mean() == pytest.approx(similarity, abs=0.01)
    assert estimator.estimate().std() < 0.035
    assert set(estimator.allows(0.8)) == {similarity >= 0.8}


@pytest.fixture(scope="module")
def tangled_texts() -> list[str | None]:
    """Return tight and loose clusters, a chain, a shared prefix and pairs around Jaccard 0.8."""
    chain = [prose(1, 200)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], 4, step))
    numbers = [str(n) for n in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *[prose(2)] * 60,
        *[mutate_text(prose(3, 300), 1, n) for n in range(80)],
        *[mutate_text(prose(4, 200), 1 + n % 5, n) for n in range(120)],
        *[f"{prose(5, 100)} {prose(100 + n, 8 + n)}" for n in range(40)],
        " ".join(numbers),
        " ".join(numbers[:84]),
        " ".join(numbers[21:]),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("session", "block_size"), [("spark", 256), ("shuffling", 8)])
def test_groups_match_brute_force(request, tangled_texts, session, block_size):
    docs = documents(request.getfixturevalue(session), tangled_texts)
    groups_df = near_duplicate_groups(docs, SimilarityConfig(block_size=block_size))
    expected = brute_force_duplicate_groups(tangled_texts, 5)
    assert values(groups_df, "doc_id", "n_shingles", "component_id") == expected


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.near_duplicate_documents(spark, data_dir).toArrow()
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_DOCUMENTS, data_dir)


@pytest.mark.parametrize(("session", "most_ids"), [("spark", 1000), ("shuffling", 0)])
def test_keeps_one_row_per_group_and_preserves_columns(
    request, monkeypatch, session, most_ids
):
    monkeypatch.setattr(near_duplicates, "_MOST_BROADCAST_IDS", most_ids)
    spark = request.getfixturevalue(session)
    edge_case_df = with_conflicting_columns(
        table(spark, DOCUMENTS, make_edge_case_rows())
    )
    duplicates = [
        (None, prose(1)),
        (60, prose(1).upper()),
        (60, prose(9)),
        (61, f"{prose(9)} end"),
    ]
    docs = edge_case_df.unionByName(
        table(spark, DOCUMENTS, duplicates), allowMissingColumns=True
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = [row["doc_id"] for row in collect_records(deduplicated_df, "doc_id")]
    assert ids == [None] * 4 + [0, 1, 2, 3, 5, 6, 7, 8, 9, 50, 51, 51, 60]


def test_empty_input_returns_no_rows(odd_docs):
    assert drop_near_duplicates(odd_docs.limit(0)).count() == 0
