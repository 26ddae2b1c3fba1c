"""Tests for the rule ensemble quality classifier, evaluated on held-out rows."""

import math

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    LABELS,
    documents,
    get_physical_plan,
    prose,
    uses_python_workers,
    write_table,
)
from tests.rows import table, values
from wardlens.llm import queries
from wardlens.llm.rule_ensemble import (
    Condition,
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return queries.quality_scores(spark, data_dir).toPandas().sort_values("doc_id")


def test_held_out_recall_is_high_for_both_classes(spark, data_dir, scores):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").toPandas()
    held_out = scores[scores["held_out"]].merge(labels)
    assert 0.15 < scores["held_out"].mean() < 0.25
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, scores, tmp_path):
    held_out_ids = set(scores["doc_id"][scores["held_out"]])
    labels = values(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "quality"
    )
    write_table(
        tmp_path,
        "labels",
        LABELS,
        [(n, q ^ (n in held_out_ids)) for n, q in reversed(labels)],
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    retrained_scores = values(
        queries.quality_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert retrained_scores == list(zip(scores["doc_id"], scores["score"]))


def test_learns_conjunction_from_bounded_sample(spark):
    texts = [
        prose(n, 20 + 60 * (n % 2)) + " 12345" * 9 * (n // 2 % 2) for n in range(400)
    ]
    docs = documents(spark, texts)
    labels = [int(n % 4 != 3) for n in range(400)]
    model = fit_rule_ensemble(
        docs, table(spark, LABEL_SCHEMA, enumerate(labels)), most_rows=150
    )
    assert len(model.rules) < 60 and RuleEnsemble.from_json(model.to_json()) == model
    predicted = [
        round(score)
        for _, score in values(score_quality(docs, model), "doc_id", "score")
    ]
    assert sum(map(int.__ne__, predicted, labels)) <= 8


def test_single_class_yields_smoothed_mean_of_bounded_sample(spark):
    docs = documents(spark, map(prose, range(30)))
    labels = table(spark, LABEL_SCHEMA, [(n, 1) for n in range(30)])
    assert fit_rule_ensemble(docs, labels, most_rows=8) == RuleEnsemble(math.log(9))
    assert fit_rule_ensemble(docs.limit(0), labels.limit(0)) == RuleEnsemble(0.0)


def test_rules_run_without_python_workers_or_shuffle(odd_docs):
    single_word_rule = Rule(
        (Condition("words", True, 0.5), Condition("words", False, 1.5)), math.log(3)
    )
    assert str(single_word_rule) == "+1.10 if words > 0.5 and words <= 1.5"
    scored_df = score_quality(odd_docs, RuleEnsemble(0.0, (single_word_rule,)))
    assert scored_df.columns == odd_docs.columns
    single_word_scores = values(
        scored_df.filter(col("score") != 0.5), "doc_id", "score"
    )
    assert single_word_scores == [(3, 0.75), (4, 0.75), (7, 0.75)]
    assert not uses_python_workers(scored_df) and "Exchange" not in get_physical_plan(
        scored_df
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_dir, odd_docs):
    result = queries.quality_scores(spark, odd_dir).toPandas()
    assert len(result) == odd_docs.count() and result["score"].between(0, 1).all()
    assert result["held_out"].notna().all()
