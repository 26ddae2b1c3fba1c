"""Every report and job, exposed as a function taking a SparkSession and a data directory.

The data directory holds the input tables as ``<name>.parquet``. Reports read them directly. Jobs
write to scratch directories and return their output, so the data directory is never modified.
The ``*_sql`` modules provide equivalent DuckDB queries that the tests use as a reference.
"""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "deliveries",
    "operations",
    "warehouse",
    "reports",
    "hotspots",
    "learning",
    "streams",
)


def get_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a public query function by name in this package's query modules."""
    for module_name in QUERY_MODULES:
        module = import_module(f"{__name__}.{module_name}")
        query = getattr(module, name, None)
        if (
            not name.startswith("_")
            and getattr(query, "__module__", None) == module.__name__
        ):
            return query
    raise LookupError(f"there is no query {name!r}")
