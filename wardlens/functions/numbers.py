"""Ratio and rounding helpers that match exact decimal arithmetic.

Reports round ties away from zero, but a floating-point sum can fall on either side of a tie
depending on row order. To avoid this, values with two decimal places are summed as integer
hundredths, and each ratio is a single division of integers, which cannot produce a false tie.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, try_divide

# Floating-point error from a few operations on values near 1 is far below this precision.
_RELIABLE_DECIMAL_PLACES = 12


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def sum_hundredths(value: Column | str) -> Column:
    """Sum values with two decimal places as a whole number of hundredths."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(rint(value * 100))


def exact_mean(value: Column | str) -> Column:
    """Return the unrounded mean of values with two decimal places, or null if there are none."""
    return try_divide(sum_hundredths(value), count(value) * 100)


def rounded_mean(value: Column | str, decimals: int) -> Column:
    """Return the rounded mean of values with two decimal places, or null if there are none."""
    return rounded_ratio(sum_hundredths(value), count(value) * 100, decimals)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the rounded ratio of two integers, or null if the denominator is 0."""
    scale = float(10**decimals)
    return F.round(try_divide(numerator * scale, denominator)) / scale


def rounded_score(score: Column, decimals: int) -> Column:
    """Round a score near 1 after removing accumulated floating-point error."""
    return F.round(F.round(score, _RELIABLE_DECIMAL_PLACES), decimals)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent_change(
    current: Column, previous: Column, decimals: int | None = None
) -> Column:
    """Return the percent change between two counts, or null if ``previous`` is 0 or null."""
    change = (current - previous) * 100
    if decimals is None:
        return try_divide(change, previous)
    return rounded_ratio(change, previous, decimals)


def min_max_scaled(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale so that ``min_value`` is 0 and ``max_value`` is 1; nulls or equal bounds give 0."""
    return ratio_or_zero(value - min_value, max_value - min_value)
