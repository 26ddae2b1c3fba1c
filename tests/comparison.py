"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from collections.abc import Callable
from contextlib import suppress
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa

from wardlens import queries


def get_queries_with_reference_sql() -> dict[str, tuple[Callable, str]]:
    """Return ``{name: (query, sql)}`` for every query with reference SQL of the same name."""
    queries_by_name = {}
    for module_name in queries.QUERY_MODULES:
        for name, sql in vars(
            import_module(f"wardlens.queries.{module_name}_sql")
        ).items():
            with suppress(LookupError):
                queries_by_name[name.lower()] = (queries.get_query(name.lower()), sql)
    return queries_by_name


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that types and rows match for the columns the SQL returns, ignoring row order."""
    expected = run_sql(sql, data_dir)
    actual = result.select(expected.column_names)
    for found, wanted in zip(actual.schema, expected.schema):
        assert _normalize_type_name(found.type) == _normalize_type_name(
            wanted.type
        ), f"{found} is not {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(found, wanted), f"{found} is not {wanted}"


def _normalize_type_name(dtype: pa.DataType) -> str:
    return (
        f"list of {dtype.value_type}"
        if pa.types.is_list(dtype)
        else str(dtype).partition(",")[0]
    )


def _sorted_rows(table: pa.Table) -> list[list]:
    """Sort rows by all non-list columns, with floats last because their low bits may differ."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_keys])
    return [list(row.values()) for row in sorted_table.to_pylist()]


def _values_match(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-13)
    return found == wanted
