"""Replace PII with format-preserving pseudonyms.

A pseudonym depends only on the key and the value, so equal values map consistently across
documents, tasks and runs without a lookup table or a shuffle.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from wardlens.llm.columns import sanitized_text, with_struct_fields
from wardlens.llm.feistel import Permutation
from wardlens.llm.personal_formats import PII_FORMATS

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "pseudonyms": pa.list_(_SPAN_TYPE)}
)

# Every PII format contains one of these characters, and none spans multiple lines.
_PREFILTER_PATTERN = "[0-9@]"
_CANDIDATE_LINE_PATTERN = re.compile(f"{_PREFILTER_PATTERN}.*")
_PII_ALTERNATIVES = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items()
)
_PII_PATTERN = re.compile(f"(?<![0-9A-Za-z])(?:{_PII_ALTERNATIVES})", re.ASCII)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``, the kind and span of each replacement.

    Covers email and IPv4 addresses, dates, IBANs, and card, phone and social security numbers.
    A value that fails its format's validation is left unchanged; a pseudonym passes that validation
    and differs from the original. Spans are end-exclusive code point offsets into the new text.

    Rows are processed independently, so ids, duplicate rows and other columns have no effect.
    Texts are never truncated. A null or empty text is returned unchanged with no pseudonyms.
    """
    return _rewrite_documents(docs, Permutation(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize``. A restored date may be zero-padded or use the full month name."""
    return _rewrite_documents(docs, Permutation(key, backward=True))


def _rewrite_documents(docs: DataFrame, permutation: Permutation) -> DataFrame:
    @arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [rewrite_text(text.as_py(), permutation) for text in texts],
            _REWRITE_RESULT_TYPE,
        )

    # Prefilter in the JVM so that texts without a digit or @ are never serialized to Python.
    result = rewrite_batch(
        when(col("text").rlike(_PREFILTER_PATTERN), sanitized_text()).otherwise("")
    )
    text = when(size(result.pseudonyms) > 0, result.text).otherwise(col("text"))
    return with_struct_fields(
        docs, struct(text.alias("text"), result.pseudonyms.alias("pseudonyms"))
    )


def rewrite_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII values permuted, and a (kind, start, end) span for each."""
    segments = []
    spans = []
    input_pos = 0
    output_pos = 0
    for match in _find_pii_matches(text):
        _, permute = PII_FORMATS[match.lastgroup]
        if pseudonym := permute(match[0], permutation):
            start = output_pos + match.start() - input_pos
            segments += [text[input_pos : match.start()], pseudonym]
            input_pos = match.end()
            output_pos = start + len(pseudonym)
            spans.append((match.lastgroup, start, output_pos))
    return "".join([*segments, text[input_pos:]]), spans


def _find_pii_matches(text: str) -> Iterator[re.Match]:
    for candidate in _CANDIDATE_LINE_PATTERN.finditer(text):
        yield from _PII_PATTERN.finditer(
            text, text.rfind("\n", 0, candidate.start()) + 1, candidate.end()
        )
