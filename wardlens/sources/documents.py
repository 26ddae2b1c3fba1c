"""Writer for reports exported as a single JSON document."""

from pyspark.sql import DataFrame


def write_document(report: DataFrame, path: str) -> None:
    """Write the single-row ``report`` as one JSON file, overwriting the directory ``path``."""
    report.write.mode("overwrite").json(path, ignoreNullFields=False)
