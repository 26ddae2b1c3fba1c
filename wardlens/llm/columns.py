"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    transform,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def split_into_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split text on the regex character class ``separators``, dropping empty tokens."""
    return array_remove(split(text, f"[{separators}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_indices(items: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.slice(sequence(lit(0), size(items)), 1, size(items))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, overwriting columns of the same name."""
    temp_col = unique_column_name(df, "record")
    # Filters and projections are not pushed through a generator, so the struct is built only once.
    return flatten_struct(df.withColumn(temp_col, explode(array(struct))), temp_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace ``struct_col`` with its fields, overwriting columns of the same name."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col
    )
