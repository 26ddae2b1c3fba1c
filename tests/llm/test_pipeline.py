"""End-to-end tests that each pipeline stage's output is reflected in the packed sequences."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    mutate_text,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    write_table,
)
from tests.rows import collect_records, table, values
from wardlens.llm import queries
from wardlens.llm.secret_scan import MASK
from wardlens.llm.tokens import TOKEN_DTYPE
from wardlens.sources import filesystem
from wardlens.sources.scratch import materialize, get_checkpoint_dir
from wardlens.sources.store import TableStore


def test_each_stage_consumes_previous_stage_output(spark):
    # Synthetic cases: low-quality text, a text with exact and near duplicates, and a credential.
    original = prose(20, 400)
    injected_texts = [
        prose(21).upper(),
        original,
        original,
        mutate_text(original, 2, 0),
    ]
    injected_texts.append(f"{prose(22)} token%3Dabcdef123456 {prose(23)}")
    rows = [
        *make_edge_case_rows(),
        *[
            (n, text, "en", "s1", len(text))
            for n, text in enumerate(injected_texts, 100)
        ],
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS, rows))

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], ""), name))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    doc_ids = [
        [doc_id for (doc_id,) in values(result, "doc_id")]
        for result in (filtered_df, deduplicated_df)
    ]
    assert doc_ids[0] == [None, None, 9, 50, 50, 51, 51, 101, 102, 103, 104]
    assert doc_ids[1] == [None, None, 9, 50, 51, 51, 101, 104]
    changed_texts = set(values(redacted_df, "text")) - set(
        values(deduplicated_df, "text")
    )
    assert changed_texts == {(f"{prose(22)} {MASK} {prose(23)}",)}
    assert all(
        len(text) == n_chars for text, n_chars in values(mixed_df, "text", "n_chars")
    )
    assert (
        values(mixed_df.filter("doc_id > 100"), "doc_id") == [(101,)] * 3 + [(104,)] * 3
    )

    tokenizer = Tokenizer.from_str(queries.VOCABULARY.definition())
    expected = []
    actual = []
    for (text,) in values(mixed_df, "text"):
        expected += [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    for chunk in collect_records(packed_df):
        actual += np.frombuffer(chunk["ids"], TOKEN_DTYPE).tolist()
    assert Counter(actual) == Counter(expected)


def test_interrupted_job_resumes_and_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise RuntimeError("stopped")

    def allow_only_stages(*names: str) -> None:
        patched_stages = [
            (name, stage if name in names else failing_stage) for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)

    texts = [prose(1), prose(1), prose(2), "too short"]
    output_dir = f"{tmp_path}/output"
    input_dir = write_table(tmp_path, "documents", DOCUMENTS, enumerate(texts))
    stages = corpus_pipeline.STAGES
    initial_checkpoints = filesystem.list_names(spark, get_checkpoint_dir(spark))

    allow_only_stages("quality_rules", "near_duplicates")
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.prepare_corpus(spark, input_dir, output_dir)
    allow_only_stages("secret_scan", "source_mix", "packing")
    row_counts = corpus_pipeline.prepare_corpus(spark, input_dir, output_dir)
    assert list(row_counts.values()) == [3, 2, 2, 2, 2, 1]

    (sequence,) = collect_records(TableStore(spark, output_dir).read("sequences"))
    assert sorted(chunk["doc_id"] for chunk in sequence["pieces"]) == [0, 2]
    assert (
        filesystem.list_names(spark, get_checkpoint_dir(spark)) == initial_checkpoints
    )
    with pytest.raises(ValueError, match="holds the corpus of"):
        corpus_pipeline.prepare_corpus(spark, f"{input_dir}/other", output_dir)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    input_dir = write_table(tmp_path, "documents", DOCUMENTS, [])
    assert corpus_pipeline.run(spark, input_dir).count() == 0
