"""Parsers for raw string fields in input files. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, concat, lit, trim, when

# Strings that upstream sources use for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_DECIMAL_PATTERN = r"\A *[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)? *\z"
_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})? *\z"


def is_missing(cell: Column) -> Column:
    """Return true for null or a null marker. Whitespace-only values do not count as missing."""
    return cell.isNull() | _is_null_marker(cell)


def read_text(cell: Column) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return when(~_is_null_marker(cell), cell)


def read_number(cell: Column) -> Column:
    """Parse a decimal string as a double. A cast alone would also accept ``inf`` and ``12d``."""
    return when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast("double"))


def read_time(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` as a UTC timestamp; also accepts a ``T`` separator."""
    utc_string = concat(trim(cell), lit("Z"))
    return when(cell.rlike(_TIMESTAMP_PATTERN), utc_string.try_cast("timestamp"))


def _is_null_marker(cell: Column) -> Column:
    # Avoid ``isin``: it generates a comparison per marker and column, which exceeds the JVM's
    # code size limit for compilation.
    return array_contains(lit(list(NULL_MARKERS)), cell)
