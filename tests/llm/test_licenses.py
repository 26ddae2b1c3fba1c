"""Tests for the license scan's filtered join against brute-force block-to-template matching."""

import random

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    uses_python_workers,
    write_table,
)
from tests.rows import collect_records, values
from wardlens.llm import queries, queries_sql
from wardlens.llm.licenses import scan_licenses

NOTICES = {
    "Permission is hereby granted, free of charge, to any\n * persn obtaining a copy of this\n"
    " * software and associated documentation files": "mit",
    "Licensed under CC BY-NC 4.0. ALL rights_reserved": "cc-by,cc-by-nc,reserved",
    "the GNU Lesser General\nPublic License": "gpl,lgpl",
    "Released under the usual license; all rights reservedé, acc by": "",
}


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_filtered_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(40)]
    templates = {
        " ".join(rng.sample(vocabulary[:25], 2 + n % 9)): f"t{n}" for n in range(30)
    }
    frequencies = [1 / (1 + rank) for rank in range(40)]
    texts = [rng.choices(vocabulary, frequencies, k=size) for size in range(150)]

    expected = []
    for doc_id, words in enumerate(texts):
        for start in range(0, max(len(words) - 10, 1), 10):
            for template, label in templates.items():
                template_words = set(template.split())
                overlap = len(template_words & set(words[start : start + 20]))
                if 100 * overlap >= percent * len(template_words):
                    expected.append(
                        (doc_id, start, label, overlap / len(template_words))
                    )

    docs = documents(spark, map(" ".join, texts))
    rows = collect_records(
        scan_licenses(docs, templates, {}, percent / 100, stride=10), "doc_id"
    )
    actual = [
        (row["doc_id"], *notice.values()) for row in rows for notice in row["notices"]
    ]
    assert expected and actual == sorted(expected)


def test_labels_notices_at_any_position(spark, tmp_path):
    texts = [
        f"{prose(1, n)} {notice} {prose(2)}" for notice in NOTICES for n in (0, 50, 95)
    ]
    corpus_dir = write_table(
        tmp_path, "documents", DOCUMENTS, enumerate([*texts, *EDGE_CASE_TEXTS])
    )
    result = queries.license_labels(spark, corpus_dir)
    expected = [labels for labels in NOTICES.values() for _ in range(3)] + [""] * len(
        EDGE_CASE_TEXTS
    )
    assert values(result, "doc_id", "labels") == list(enumerate(expected))
    assert all(score == 0 or 0.9 <= score <= 1 for (score,) in values(result, "score"))
    assert_matches_sql(result.toArrow(), queries_sql.LICENSE_PHRASES, corpus_dir)
    assert not uses_python_workers(result)


def collect_license_labels(df) -> list[set[str]]:
    return [
        {notice["label"] for notice in row["notices"]}
        for row in collect_records(df, "doc_id")
    ]


def test_short_templates_match_only_short_spans_at_every_offset(spark):
    cases = {
        "Er kommt mit. Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "licensed under the GNU General Public License, version 3, mit Dank": {
            "gpl-3.0"
        },
        "SPDX-License-Identifier: GPL. Diese Datei kommt ohne Gewähr mit": {"gpl"},
        "Licensed under the terms of the MIT license": {"mit"},
        "Creative Commons Attribution 4.0 International License": {"cc-by"},
        "under version 2.0 of the Apache License": {"apache-2.0"},
        "GNU General Public License as published by the Free Software Foundation; either "
        "version 2": {"gpl-2.0"},
    }
    texts = [
        f"{'x ' * offset}{text}{' x' * 70}" for text in cases for offset in range(33)
    ]
    expected = [labels for labels in cases.values() for _ in range(33)]
    assert collect_license_labels(scan_licenses(documents(spark, texts))) == expected


def test_supports_full_notice_as_template(spark):
    notice = prose(1, 300)
    texts = [
        f"{prose(2, offset)} {notice} {prose(3, 700)}" for offset in (0, 400, 511, 900)
    ]
    docs = documents(spark, [*texts, notice[: len(notice) // 2]])
    assert collect_license_labels(scan_licenses(docs, {notice: "long"})) == [
        {"long"}
    ] * 4 + [set()]


def test_phrases_match_reference_sql_on_sample_data(spark, data_dir):
    result = queries.license_labels(spark, data_dir).toArrow()
    assert_matches_sql(result, queries_sql.LICENSE_PHRASES, data_dir)


def test_returns_one_result_per_edge_case_row(odd_docs):
    assert values(scan_licenses(odd_docs), "doc_id") == values(odd_docs, "doc_id")
    assert scan_licenses(odd_docs.limit(0)).count() == 0


def test_rejects_template_too_long_for_stride(odd_docs):
    with pytest.raises(ValueError, match="stride"):
        scan_licenses(odd_docs, {prose(1): "long"}, stride=32)
