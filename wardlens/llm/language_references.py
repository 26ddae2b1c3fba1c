"""Reference language profiles: character class and common word frequencies in typical prose."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, row_number, size

from wardlens.llm import text_statistics
from wardlens.llm.columns import sanitized_text, split_into_words


class LanguageProfile(NamedTuple):
    """Relative frequency of each character class, and of each common word among all words."""

    language: str
    characters: tuple[float, ...]
    words: dict[str, float]


# Approximate character class frequencies in Latin-script prose. German capitalizes its nouns.
_DEFAULT_CHARACTER_SHARES = (0.775, 0.165, 0.025, 0.004, 0.03, 0.001)
_GERMAN_CHARACTER_SHARES = (0.775, 0.145, 0.05, 0.004, 0.025, 0.001)


def _zipf_frequencies(words: str) -> dict[str, float]:
    """Estimate relative frequencies with Zipf's law, given words listed most frequent first."""
    return {word: 0.06 / rank**0.85 for rank, word in enumerate(words.split(), 1)}


# The 20 most frequent words in each language.
_ENGLISH_COMMON_WORDS = (
    "the of and to a in is that it for was on with as by be at this are from"
)
_FRENCH_COMMON_WORDS = (
    "de la le et les des en un du une que est pour qui dans par sur pas au avec"
)
_GERMAN_COMMON_WORDS = (
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als"
)
_SPANISH_COMMON_WORDS = (
    "de la que el en y a los se del las un por con no una su para es al"
)

DEFAULT_LANGUAGE_PROFILES = (
    LanguageProfile(
        "de", _GERMAN_CHARACTER_SHARES, _zipf_frequencies(_GERMAN_COMMON_WORDS)
    ),
    LanguageProfile(
        "en", _DEFAULT_CHARACTER_SHARES, _zipf_frequencies(_ENGLISH_COMMON_WORDS)
    ),
    LanguageProfile(
        "es", _DEFAULT_CHARACTER_SHARES, _zipf_frequencies(_SPANISH_COMMON_WORDS)
    ),
    LanguageProfile(
        "fr", _DEFAULT_CHARACTER_SHARES, _zipf_frequencies(_FRENCH_COMMON_WORDS)
    ),
)


def fit_language_profiles(
    trusted_docs: DataFrame, languages: list[str], common_words: int = 20
) -> list[LanguageProfile]:
    """Fit a profile for each of ``languages`` from all ``trusted_docs`` with that ``lang``.

    Languages with no words are omitted. Ties in word frequency are broken by code point order.
    """
    texts = trusted_docs.filter(col("lang").isin(languages)).select(
        "lang", sanitized_text().alias("text")
    )
    text = col("text")

    grouped_words = texts.select(
        "lang", explode(split_into_words(text)).alias("word")
    ).groupBy("lang", "word")
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    # Spark also applies this limit before the shuffle, so no task receives a full vocabulary.
    top_words = (
        grouped_words.count()
        .withColumn("rank", rank)
        .filter(col("rank") <= common_words)
    )
    word_counts = top_words.orderBy("rank").collect()

    histogram = text_statistics.character_histogram(
        text,
        text_statistics.remove_lowercase_and_whitespace(text),
        text_statistics.count_word_characters(split_into_words(text)),
    )
    doc_stats = texts.select(
        "lang", histogram.alias("counts"), size(split_into_words(text)).alias("size")
    )
    class_indices = range(len(text_statistics.CHARACTER_CLASSES))
    totals = doc_stats.groupBy("lang").agg(
        array(*[F.sum(col("counts")[k]) for k in class_indices]),
        F.sum("size").alias("size"),
    )
    return [
        LanguageProfile(
            language,
            tuple(count / sum(char_counts) for count in char_counts),
            {
                row.word: row["count"] / total_words
                for row in word_counts
                if row.lang == language
            },
        )
        for language, char_counts, total_words in totals.filter("size > 0")
        .orderBy("lang")
        .collect()
    ]
