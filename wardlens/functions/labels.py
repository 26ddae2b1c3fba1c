"""Label normalization, validation and mapping."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lpad,
    regexp_replace,
    substring,
    trim,
    upper,
    when,
)

from wardlens.domain import SEVERITIES, SEVERITY_SCORES

# The lookbehind keeps matching time linear on long runs of internal whitespace.
_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"


def normalize_label(label: Column) -> Column:
    """Trim leading and trailing Unicode whitespace and convert to uppercase."""
    return upper(regexp_replace(label, _TRIM_PATTERN, ""))


def normalize_category(label: Column) -> Column:
    """Normalize a label to upper snake case, e.g. `` water - leak`` becomes WATER_LEAK."""
    return regexp_replace(normalize_label(label), r"(?U)[\s-]+", "_")


def normalize_category_ascii(label: Column) -> Column:
    """Normalize a category for the bulk transform.

    This lighter variant trims only spaces and recognizes only ASCII whitespace.
    """
    return upper(regexp_replace(trim(label), r"[\s-]+", "_"))


def pad_ward_code(ward: Column) -> Column:
    """Zero-pad an event's ward code to the stored format (W7 to W007); leave other text as is."""
    padded = concat(lit("W"), lpad(substring(ward, 2, 2), 3, "0"))
    return when(ward.rlike(r"\AW[0-9]{1,2}\z"), padded).otherwise(ward)


def is_one_of(label: Column, allowed: Iterable[str]) -> Column:
    """Test membership like ``isin``, but return false for null."""
    return coalesce(label.isin(*allowed), lit(False))


def translate(label: Column, mapping: Mapping[str, Any]) -> Column:
    """Look up the label in ``mapping``, returning null if it is not found."""
    return coalesce(
        *[when(label == name, lit(value)) for name, value in mapping.items()]
    )


def severity_score(severity: Column) -> Column:
    """Map a severity to a score from 0.25 (LOW) to 1 (CRITICAL), or null if unknown."""
    return translate(severity, SEVERITY_SCORES)


def severity_level(severity: Column) -> Column:
    """Map a severity to an ordinal from 0 (LOW) to 3 (CRITICAL), or null if unknown."""
    return translate(severity, {name: level for level, name in enumerate(SEVERITIES)})


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
