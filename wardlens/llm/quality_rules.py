"""Detect low-quality text by comparing its character and word histograms with language profiles.

The assessment is a single expression of built-in Spark functions: one scan and no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    greatest,
    lit,
    log2,
    map_from_entries,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from wardlens.llm import text_statistics
from wardlens.llm.columns import (
    array_sum,
    let,
    sanitized_text,
    with_struct_fields,
    split_into_words,
)
from wardlens.llm.language_references import DEFAULT_LANGUAGE_PROFILES, LanguageProfile

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Sampling noise alone makes n draws from a histogram of k + 1 bins diverge from it by about
    k / (8 n ln 2) bits. A text may exceed a squared distance threshold by ``chance_multiple`` times
    that, so short texts are not penalized for their length. With one bin per common word, this
    tolerance would pass a short text with no common words, so the pooled two-bin histogram (common
    vs. other words) must also meet the threshold.
    """

    references: Sequence[LanguageProfile] = DEFAULT_LANGUAGE_PROFILES
    least_words: int = 50
    most_repeated_percent: int = 50
    most_character_distance: float = 0.18
    most_word_distance: float = 0.3
    chance_multiple: float = 3.0


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add text metrics, language profile distances and pass/fail flags to each document.

    - ``n_words`` and ``word_chars``: number of words, split on ASCII whitespace, and their total
      length in code points.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in a repeated trigram, including its first occurrence.
    - ``base_failed``: true if there are too few words or too many repeated words.
    - ``character_distance`` and ``word_distance``: Jensen-Shannon distances, from 0 to 1, to the
      nearest profile, and ``language``: the language with the lowest word distance. All three are
      null if the text has too few words. Ties go to the language that sorts first.
    - ``kept``: true if ``base_failed`` is false, both distances are within their thresholds, and
      the fraction of common words is close enough to that of ``language``.

    The result depends only on the full text: a null or incorrect ``lang``, ids and duplicate rows
    have no effect. A null or empty text has counts of 0 and is not kept.
    """
    return with_struct_fields(docs, _build_assessment(rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, with their columns unchanged."""
    return docs.filter(_build_assessment(rules).kept)


def jensen_shannon_distance(counts: Column, probabilities: Sequence[float]) -> Column:
    """Compute the base-2 Jensen-Shannon distance of a non-empty histogram from a distribution."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def normalize(histogram: Column) -> Column:
        return let(
            array_sum(histogram),
            lambda total: transform(histogram, lambda count: count / total),
        )

    terms = zip_with(
        let(counts, normalize),
        lit(list(probabilities)),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(greatest(array_sum(terms) / 2, lit(0.0)))


def _build_assessment(rules: QualityRules) -> Column:
    if not rules.references:
        raise ValueError("at least one language reference is needed")
    text_metrics = let(
        sanitized_text(), lambda text: _compute_text_metrics(text, rules.references)
    )
    return let(text_metrics, lambda metrics: _apply_quality_rules(metrics, rules))


def _compute_text_metrics(text: Column, profiles: Sequence[LanguageProfile]) -> Column:
    """Build a struct of all metrics that require a pass over the text."""
    vocabulary = sorted({word for profile in profiles for word in profile.words})

    def build_metrics(words: Column, residual_chars: Column) -> Column:
        word_chars = text_statistics.count_word_characters(words)
        common_words = F.filter(words, lambda word: word.isin(vocabulary))
        histogram = let(
            word_chars,
            lambda n: text_statistics.character_histogram(text, residual_chars, n),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            word_chars.alias("word_chars"),
            text_statistics.count_characters(residual_chars, SYMBOLS).alias(
                "n_symbols"
            ),
            text_statistics.count_duplicate_lines(text).alias("n_dup_lines"),
            text_statistics.count_repeated_ngram_words(words, REPEAT_WINDOW).alias(
                "n_repeat_words"
            ),
            histogram.alias("characters"),
            let(common_words, _count_word_frequencies).alias("common"),
        )

    residual_chars = text_statistics.remove_lowercase_and_whitespace(text)
    return let(
        split_into_words(text),
        lambda words: let(residual_chars, lambda chars: build_metrics(words, chars)),
    )


def _count_word_frequencies(words: Column) -> Column:
    """Build a map from word to count. Intended for small vocabularies only."""
    return map_from_entries(
        transform(
            array_distinct(words),
            lambda word: struct(word, size(words) - size(array_remove(words, word))),
        )
    )


def _apply_quality_rules(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics.n_words
    too_short = n_words < max(rules.least_words, 1)
    base_failed = too_short | (
        100 * metrics.n_repeat_words > rules.most_repeated_percent * n_words
    )
    word_bins = max(len(profile.words) for profile in rules.references)
    character_bins = len(text_statistics.CHARACTER_CLASSES) - 1

    def is_within_threshold(
        distance: Column, threshold: float, bins: int, sample_size: Column
    ) -> Column:
        tolerance = rules.chance_multiple * bins / (8 * math.log(2))
        return (distance * distance - threshold**2) * sample_size <= tolerance

    def build_result(nearest: Column) -> Column:
        n_chars = array_sum(metrics.characters)
        matches_profile = (
            is_within_threshold(
                nearest.character_distance,
                rules.most_character_distance,
                character_bins,
                n_chars,
            )
            & is_within_threshold(
                nearest.words.distance, rules.most_word_distance, word_bins, n_words
            )
            & is_within_threshold(
                nearest.words.pooled_distance, rules.most_word_distance, 1, n_words
            )
        )
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return struct(
            *[metrics[name].alias(name) for name in count_fields],
            base_failed.alias("base_failed"),
            (~base_failed & matches_profile).alias("kept"),
            nearest.words.language.alias("language"),
            nearest.character_distance.alias("character_distance"),
            nearest.words.distance.alias("word_distance"),
        )

    return let(
        when(~too_short, _nearest_profile_distances(metrics, rules.references)),
        build_result,
    )


def _nearest_profile_distances(
    metrics: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    character_distances = [
        jensen_shannon_distance(metrics.characters, p.characters) for p in profiles
    ]
    word_distances = [_word_distances(metrics, p) for p in profiles]
    return struct(
        array_min(array(*character_distances)).alias("character_distance"),
        array_min(array(*word_distances)).alias("words"),
    )


def _word_distances(metrics: Column, profile: LanguageProfile) -> Column:
    """Compute the per-word and pooled Jensen-Shannon distances to a language profile.

    The per-word histogram has a bin for each profile word and one for all other words. The pooled
    histogram has just two bins: profile words and other words.
    """
    counts = transform(
        lit(list(profile.words)),
        lambda word: coalesce(try_element_at(metrics.common, word), lit(0)).cast(
            "double"
        ),
    )
    word_probs = list(profile.words.values())
    other_prob = max(1 - sum(word_probs), 0.0)

    def compute_distances(word_counts: Column, n_common: Column) -> Column:
        n_other = metrics.n_words - n_common
        distance = jensen_shannon_distance(
            array_append(word_counts, n_other), [*word_probs, other_prob]
        )
        pooled = jensen_shannon_distance(
            array(n_common, n_other), [1.0 - other_prob, other_prob]
        )
        return struct(
            distance.alias("distance"),
            lit(profile.language).alias("language"),
            pooled.alias("pooled_distance"),
        )

    return let(
        counts,
        lambda word_counts: let(
            array_sum(word_counts), lambda n: compute_distances(word_counts, n)
        ),
    )
