"""Per-document text statistics as Spark expressions, each no more costly than sorting the words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    concat,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from wardlens.llm.columns import WHITE_SPACE, array_sum, let, array_indices

# Letters in caseless scripts count as lowercase; ``other`` is mostly symbols.
CHARACTER_CLASSES = ("lower", "space", "upper", "digit", "punctuation", "other")
_LOWER = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_UPPER = r"\p{Lu}\p{Lt}"
_DIGIT = r"\p{N}"
_PUNCTUATION = r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}¿„…、。，"""


def count_characters(text: Column, char_class: str) -> Column:
    """Count the characters in the text that match the regex character class ``char_class``."""
    return length(regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def count_word_characters(words: Column) -> Column:
    return length(array_join(words, "")).cast("long")


def remove_lowercase_and_whitespace(text: Column) -> Column:
    """Remove lowercase letters and whitespace. For prose, this leaves little text to scan."""
    return regexp_replace(
        regexp_replace(text, "[ a-z]+", ""), f"[{WHITE_SPACE}{_LOWER}]+", ""
    )


def character_histogram(text: Column, residual: Column, word_chars: Column) -> Column:
    """Count the characters in each of the ``CHARACTER_CLASSES``.

    ``residual`` is the text after ``remove_lowercase_and_whitespace``.
    """
    regex_counts = array(
        *[count_characters(residual, c) for c in (_UPPER, _DIGIT, _PUNCTUATION)]
    )
    lower_space_counts = array(word_chars - length(residual), length(text) - word_chars)
    return let(
        regex_counts,
        lambda n: concat(
            lower_space_counts, n, array(length(residual) - n[0] - n[1] - n[2])
        ),
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram of ``ngram_size`` words that occurs more than once.

    N-grams are compared by 64-bit hash. ``words`` must be cheap to evaluate (see ``let``).
    """
    first_words = F.slice(words, 1, greatest(size(words) - ngram_size + 1, lit(0)))
    ngram_hashes = transform(
        first_words,
        lambda word, i: xxhash64(word, *[words[i + k] for k in range(1, ngram_size)]),
    )

    def count_covered_words(hashes: Column) -> Column:
        pairs = arrays_zip(hashes.alias("value"), array_indices(hashes).alias("place"))
        starts = let(sort_array(pairs), _find_duplicate_positions)
        num_covered = let(
            starts, lambda positions: _window_union_size(positions, ngram_size)
        )
        return when(size(array_distinct(hashes)) < size(hashes), num_covered).otherwise(
            0
        )

    return let(ngram_hashes, count_covered_words).cast("long")


def _find_duplicate_positions(pairs: Column) -> Column:
    """Return the sorted positions of all duplicated values, given sorted (value, position) pairs."""
    duplicate_indices = F.filter(
        sequence(lit(1), size(pairs) - 1),
        lambda i: pairs[i].value == pairs[i - 1].value,
    )
    position_pairs = transform(
        duplicate_indices, lambda i: array(pairs[i - 1].place, pairs[i].place)
    )
    return sort_array(array_distinct(flatten(position_pairs)))


def _window_union_size(starts: Column, width: int) -> Column:
    """Return the size of the union of fixed-width windows, given their sorted start positions."""
    return array_sum(
        transform(
            starts, lambda start, i: least(lit(width), start - get(starts, i - 1))
        )
    )
