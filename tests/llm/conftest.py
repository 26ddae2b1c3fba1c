"""Fixtures for the edge-case corpus that every operator must handle."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    make_edge_case_rows,
    with_conflicting_columns,
    write_table,
)
from wardlens.llm.queries import read_documents


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    valid_labels = [(n, n % 2) for n in range(9)]
    write_table(
        corpus_dir, "labels", LABELS, [(None, 1), (1, None), (2, 7), *valid_labels]
    )
    return write_table(corpus_dir, "documents", DOCUMENTS, make_edge_case_rows())


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir) -> DataFrame:
    """Return the edge-case documents with extra columns that collide with operator column names."""
    return with_conflicting_columns(read_documents(spark, odd_dir))
