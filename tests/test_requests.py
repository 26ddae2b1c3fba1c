"""Tests for submitting, updating and listing complaints."""

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.rows import at, city, complaints, collect_records, table, values
from wardlens import schemas
from wardlens.operators.requests import list_page
from wardlens.sources.store import TableStore


@pytest.fixture
def store_dir(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for table_name, df in city(spark, [{"description": "kept"}, {}])._asdict().items():
        store.append(table_name, df)
    store.publish()
    return str(tmp_path)


def request_log(spark, http_method, bodies):
    rows = [
        {"request_id": n, "received_at": at(n), "verb": http_method, **body}
        for n, body in enumerate(bodies, 1)
    ]
    return table(spark, schemas.COMPLAINT_REQUESTS, rows * 2)


def test_pagination_is_stable_with_tied_timestamps(spark):
    complaints_df = complaints(spark, [{"created_at": at(n // 3)} for n in range(7)])
    pages = [
        collect_records(list_page(complaints_df, limit=3, offset=offset))
        for offset in (0, 3, 6, 9)
    ]
    assert [[row["complaint_id"] for row in page] for page in pages] == [
        [7, 4, 5],
        [6, 1, 2],
        [3],
        [],
    ]


def test_paginates_large_offset_without_top_k(spark):
    complaints_df = complaints(spark, [{}]).withColumn(
        "complaint_id", explode(sequence(lit(1), lit(150_000)))
    )
    page_df = list_page(complaints_df, "OPEN", limit=2, offset=120_000)
    assert values(page_df, "list_position", "complaint_id") == [
        (120_001,) * 2,
        (120_002,) * 2,
    ]


@pytest.mark.parametrize(("limit", "offset"), [(0, 0), (201, 0), (10, -1)])
def test_rejects_invalid_limit_or_offset(spark, limit, offset):
    with pytest.raises(ValueError):
        list_page(complaints(spark, []), limit=limit, offset=offset)
