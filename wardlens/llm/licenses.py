"""Detect license notices with an exact set-similarity join between text blocks and templates.

Containment is defined as |block ∩ template| / |template|, over distinct words.
Words are sorted by ascending document frequency. Prefix, length and positional filters then prune
only pairs that cannot reach the threshold (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008), and the remaining candidates are verified. The scan uses only built-in
Spark functions, reads the texts once and never shuffles them.
"""

import json
import math
import operator
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from wardlens.llm.columns import let, array_indices, sanitized_text, split_into_words
from wardlens.llm.license_templates import PHRASES, TEMPLATES
from wardlens.sources.scratch import materialize

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# Templates this short can match by chance, so their words must also be in order and close together.
SHORT_TEMPLATE_WORDS = 5
_MAX_EXTRA_WORDS = 8


class _Template(NamedTuple):
    label: str
    words: frozenset[str]
    needed: int
    stride: int
    in_order: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    stride: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` and ``notices`` for each input row.

    ``phrases`` lists the zero-based ``word`` offset and ``label`` of every exact phrase match.
    ``notices`` lists the ``word`` offset, ``label`` and ``containment`` of every block whose
    containment of a template is at least ``threshold``. Both arrays are sorted. Blocks are sliding
    windows of ``2 * stride`` words starting every ``stride`` words, so any passage of up to
    ``stride`` words falls entirely within a block, regardless of line breaks.

    Templates can be any length: each is compared with blocks whose stride is a power of two scaled
    to that length. If a template has at most ``SHORT_TEMPLATE_WORDS`` words and all are required,
    they must appear in order within a window twice its length. An explicit ``stride`` overrides
    both rules with a single block size and no order or proximity check.

    Rows are never deduplicated: rows with null or duplicate ids and duplicate rows are each scanned
    independently. Null or empty text gives zero words and empty arrays. Other columns are ignored.
    """
    parsed_templates = _parse_templates(templates, threshold, stride)
    vocabulary = sorted(
        frozenset().union(*[template.words for template in parsed_templates])
    )

    def extract_features(words: Column) -> Column:
        def build_struct(masked_words: Column, present_words: Column) -> Column:
            return struct(
                size(words).cast("long").alias("n_words"),
                _find_phrase_positions(words, phrases).alias("phrases"),
                present_words.alias("present"),
                _build_text_blocks(masked_words, present_words, parsed_templates).alias(
                    "blocks"
                ),
            )

        def bind_present_words(masked_words: Column) -> Column:
            return let(
                array_compact(array_distinct(masked_words)),
                lambda present: build_struct(masked_words, present),
            )

        return let(
            transform(words, lambda w: when(w.isin(vocabulary), w)), bind_present_words
        )

    words = split_into_words(
        translate(sanitized_text(), ascii_uppercase, ascii_lowercase), SEPARATORS
    )
    features = docs.select("doc_id", inline(array(let(words, extract_features))))
    features = materialize(
        features.withColumn("row", monotonically_increasing_id()), "blocks"
    )

    matches = _containment_join(
        features, parsed_templates, _sort_by_document_frequency(features, vocabulary)
    )
    notice = struct(col("start").cast("long").alias("word"), "label", "containment")
    notices = matches.groupBy("row").agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    return features.join(notices, "row", "left").select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


def _parse_templates(
    templates: Mapping[str, str], threshold: float, stride: int | None
) -> list[_Template]:
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "there must be templates, and a threshold above 0 and at most 1"
        )
    parsed = []
    for text, label in templates.items():
        words = _tokenize(text)
        if not words:
            raise ValueError(f"a template needs a word: {text!r}")
        if stride is not None and len(words) > stride:
            raise ValueError(
                f"a template has more words than the stride of {stride}: {text!r}"
            )
        min_overlap = math.ceil(Fraction(str(threshold)) * len(set(words)))
        max_span = len(words) + min(len(words), _MAX_EXTRA_WORDS)
        block_stride = stride or 1 << (max_span - 1).bit_length()
        requires_order = (
            stride is None
            and len(words) <= SHORT_TEMPLATE_WORDS
            and min_overlap == len(set(words))
        )
        parsed.append(
            _Template(
                label,
                frozenset(words),
                min_overlap,
                block_stride,
                words if requires_order else [],
            )
        )
    return parsed


def _tokenize(text: str) -> list[str]:
    return re.findall(f"[^{SEPARATORS}]+", text.encode().lower().decode())


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_matches(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            conditions = [
                get(words, start + k) == word for k, word in enumerate(phrase)
            ]
            return reduce(operator.and_, conditions)

        matches = transform(
            F.filter(array_indices(words), matches_at),
            lambda start: struct(
                start.cast("long").alias("word"), lit(label).alias("label")
            ),
        )
        return when(array_contains(words, max(phrase, key=len)), matches).otherwise(
            array()
        )

    empty = array().cast("array<struct<word: long, label: string>>")
    return sort_array(
        concat(
            empty, *[find_matches(_tokenize(p), label) for p, label in phrases.items()]
        )
    )


def _build_text_blocks(
    masked_words: Column, present_words: Column, templates: Sequence[_Template]
) -> Column:
    """Build (``stride``, ``start``, ``passage``) blocks, with out-of-vocabulary words as nulls.

    A block can only match if the full text does, so strides with no possible match are skipped.
    """

    def build_blocks(stride: int) -> Column:
        def build_block(start: Column) -> Column:
            passage = F.slice(masked_words, start + 1, 2 * stride).alias("passage")
            return struct(lit(stride).alias("stride"), start.alias("start"), passage)

        overlap_checks = [
            size(
                array_intersect(
                    present_words, split(lit(" ".join(sorted(t.words))), " ")
                )
            )
            >= t.needed
            for t in templates
            if t.stride == stride
        ]
        max_start = greatest(size(masked_words) - stride - 1, lit(0))
        blocks = transform(sequence(lit(0), max_start, lit(stride)), build_block)
        return when(reduce(operator.or_, overlap_checks), blocks).otherwise(array())

    return concat(
        *map(build_blocks, sorted({template.stride for template in templates}))
    )


def _sort_by_document_frequency(
    features: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """Sort words by ascending document frequency. Collects one row per word to the driver."""
    occurrences = features.select(explode("present").alias("word"))
    frequency = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _containment_join(
    features: DataFrame, templates: Sequence[_Template], word_order: list[str]
) -> DataFrame:
    """Return ``row``, ``start``, ``label`` and ``containment`` for pairs meeting the threshold."""
    entries = _build_prefix_index(templates, word_order)
    min_overlap = min(template.needed for template in templates)
    prefix_words = sorted({word_order[entry["rank"] - 1] for entry in entries})

    blocks = features.select("row", inline("blocks"))
    blocks = blocks.withColumn("words", array_compact(array_distinct("passage")))
    is_candidate = (size("words") >= min_overlap) & exists(
        "words", lambda word: word.isin(prefix_words)
    )
    ranks = sort_array(
        transform("words", lambda word: array_position(lit(word_order), word))
    )
    ranked = blocks.filter(is_candidate).select(
        "row", "stride", "start", "passage", ranks.alias("ranks")
    )
    prefix = F.slice("ranks", 1, size("ranks") - min_overlap + 1)
    probes = ranked.select("*", posexplode(prefix).alias("position", "rank"))

    # Each pair is matched on its rarest shared word, so all other shared words must rank after it.
    length_filter = size("ranks") >= col("needed")
    positional_filter = size("ranks") - col("position") >= col("needed")
    # Safe to broadcast: the index has a few rows per template, regardless of corpus size.
    index = broadcast(_create_literal_df(features.sparkSession, entries))
    candidates = probes.join(index, ["stride", "rank"]).filter(
        length_filter & positional_filter
    )
    overlap = array_intersect("ranks", "members")
    is_match = (size(overlap) >= col("needed")) & (array_min(overlap) == col("rank"))
    containment = size(overlap) / size("members")
    verified = candidates.filter(
        is_match & _words_appear_in_order(col("in_order"), col("passage"))
    )
    return verified.select("row", "start", "label", containment.alias("containment"))


def _words_appear_in_order(words: Column, passage: Column) -> Column:
    """Check that ``words`` is empty or a subsequence of a ``passage`` window twice its length."""

    def advance_match(num_matched: Column, word: Column) -> Column:
        return when(word == get(words, num_matched), num_matched + 1).otherwise(
            num_matched
        )

    def matches_at(start: Column) -> Column:
        span = F.slice(passage, start + 1, 2 * size(words))
        return aggregate(span, lit(0), advance_match) == size(words)

    return (size(words) == 0) | exists(array_indices(passage), matches_at)


def _build_prefix_index(
    templates: Sequence[_Template], word_order: Sequence[str]
) -> list[dict]:
    """Index enough of each template's rarest words that any match must contain at least one."""
    rank_by_word = {word: rank for rank, word in enumerate(word_order, 1)}
    entries = []
    for label, words, min_overlap, stride, ordered_words in templates:
        ranks = sorted(rank_by_word[word] for word in words)
        entry = dict(
            label=label,
            members=ranks,
            needed=min_overlap,
            stride=stride,
            in_order=ordered_words,
        )
        for rank in ranks[: len(ranks) - min_overlap + 1]:
            entries.append({"rank": rank, **entry})
    return entries


def _create_literal_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    """Build a DataFrame of ``entries`` without the Python worker that ``createDataFrame`` needs."""
    schema = (
        "array<struct<rank: long, label: string, members: array<long>, needed: int, stride: int, "
        "in_order: array<string>>>"
    )
    return spark.range(1).select(inline(from_json(lit(json.dumps(entries)), schema)))
