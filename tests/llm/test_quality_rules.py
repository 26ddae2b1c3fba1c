"""Validate quality counts against SQL, distances against their formula, and verdicts against labels."""

import math

import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    uses_python_workers,
    write_table,
)
from tests.rows import table, values
from wardlens.llm import queries, queries_sql
from wardlens.llm.language_references import fit_language_profiles
from wardlens.llm.quality_rules import (
    QualityRules,
    jensen_shannon_distance,
    assess_quality,
    filter_by_quality,
)


def test_counts_match_reference_sql_and_verdicts_match_labels(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir)
    assert not uses_python_workers(result)
    result_table = result.toArrow()
    assert_matches_sql(result_table, queries_sql.QUALITY_COUNTS, data_dir)

    labels = spark.read.parquet(f"{data_dir}/labels.parquet").toPandas()
    labeled_pdf = result_table.to_pandas().query("not base_failed").merge(labels)
    pass_rates = labeled_pdf.groupby("quality")["kept"].mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_edge_case_counts_match_reference_sql(spark, tmp_path):
    input_dir = write_table(
        tmp_path, "documents", DOCUMENTS, enumerate(EDGE_CASE_TEXTS)
    )
    result = queries.quality_verdicts(spark, input_dir)
    assert_matches_sql(result.toArrow(), queries_sql.QUALITY_COUNTS, input_dir)


def test_jensen_shannon_distance_matches_entropy_formula(spark):
    def entropy(*probabilities: float) -> float:
        return -sum(p * math.log2(p) for p in probabilities)

    cases = [([2, 6], [0.25, 0.75]), ([5, 0], [0.0, 1.0]), ([1, 1, 0], [0.2, 0.3, 0.5])]
    actual = (
        spark.range(1)
        .select(
            *[jensen_shannon_distance(lit(counts), probs) for counts, probs in cases]
        )
        .first()
    )
    divergence = (
        entropy(0.35, 0.4, 0.25) - (entropy(0.5, 0.5) + entropy(0.2, 0.3, 0.5)) / 2
    )
    assert list(actual) == pytest.approx([0, 1, math.sqrt(divergence)])


def test_divergence_rejects_low_quality_text_that_passes_base_rules(spark):
    # Synthetic low-quality text: all uppercase, numbers only, and gibberish words.
    text = prose(1, 1500)
    low_quality_texts = [
        text.upper(),
        " ".join(map(str, range(300))),
        " ".join(f"q{w}" for w in text.split()),
    ]
    assessed_df = assess_quality(
        documents(spark, [text, prose(2, 50), *low_quality_texts])
    )
    verdicts = [row[1:] for row in values(assessed_df, "doc_id", "base_failed", "kept")]
    assert verdicts == [(False, True)] * 2 + [(False, False)] * 3


def test_rejects_short_texts_without_common_words(spark):
    # Synthetic gibberish: prose with substituted letters, detectable only by the word check.
    texts = [prose(length, length) for length in (50, 75, 100, 150, 190)]
    gibberish_texts = [
        text.translate(str.maketrans("aeiouy", "qxzjkv")) for text in texts
    ]
    assessed_df = assess_quality(documents(spark, [*texts, *gibberish_texts]))
    verdicts = [row[1:] for row in values(assessed_df, "doc_id", "base_failed", "kept")]
    assert verdicts == [(False, True)] * 5 + [(False, False)] * 5


def test_fitted_profile_accepts_another_language(spark):
    def make_foreign_text(seed: int) -> str:
        return prose(seed, 1500).translate(str.maketrans("taoi", "жюяи"))

    rows = [(n, make_foreign_text(n), "xx") for n in range(5)]
    trusted_df = table(spark, DOCUMENTS, [*rows, (9, "", "yy")])
    (profile,) = fit_language_profiles(trusted_df, ["xx", "yy"], common_words=10)
    assert len(profile.words) == 10 and sum(profile.characters) == pytest.approx(1)
    docs = documents(spark, [make_foreign_text(7), prose(7, 1500)])
    assessed_df = assess_quality(docs, QualityRules(references=[profile]))
    assert values(assessed_df, "doc_id", "language", "kept") == [
        (0, "xx", True),
        (1, "xx", False),
    ]


def test_filter_preserves_input_columns_despite_name_conflicts(odd_docs):
    filtered_df = filter_by_quality(odd_docs)
    assert (
        filtered_df.columns == odd_docs.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert values(filtered_df, "doc_id", "kept") == [
        (n, "own") for n in (None, None, 9, 50, 50, 51, 51)
    ]
    assert filter_by_quality(odd_docs.limit(0)).count() == 0
