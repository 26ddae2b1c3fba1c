"""Detect and redact credentials in text, including those inside arbitrarily nested encodings."""

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from wardlens.llm.columns import sanitized_text
from wardlens.llm.layers import ENCODED, decode_layers
from wardlens.session import limit_arrow_batch_size

# Plaintext regex for each kind of secret.
PATTERNS = {
    "assign": re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
KINDS = (*PATTERNS, *(f"decoded_{kind}" for kind in PATTERNS), "unopened")
MASK = "[REDACTED]"
EXTRA_DECODE_CHARACTERS = 4 * 2**20

_PREFILTER_PATTERN = "|".join(
    [ENCODED, *[pattern.pattern for pattern in PATTERNS.values()]]
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_MAX_EXPANSION_RATIO = 32
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "route": pa.string(),
        }
    )
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    route: str


def find_secrets(
    docs: DataFrame, spare_characters: int = EXTRA_DECODE_CHARACTERS
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end, route) sorted by start, then ``KINDS`` order.

    Offsets are in code points and the end is exclusive. A plaintext secret's kind is a key of
    ``PATTERNS``. A secret found only after decoding has its kind prefixed with ``decoded_``, the
    span of the encoded text, and a decoding route such as ``url>base64>gzip``.

    Decoded output is limited to 32 times the text length plus ``spare_characters``, so that a
    decompression bomb cannot exhaust an executor. A larger stream is scanned in overlapping chunks,
    up to 64 times that limit. A secret may span chunks or lie beyond them, so the entire stream is
    also reported as ``unopened``, like any other layer that exceeds the limit.

    Each row is scanned in full and independently, without a shuffle, so ids, duplicate rows and
    other columns do not affect the result. Null or empty text has no secrets.
    """

    @arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text, spare_characters) for text in _prefilter_texts(texts)],
            _SECRETS_TYPE,
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("secrets", scan_batch(sanitized_text()))


def redact_secrets(
    docs: DataFrame, spare_characters: int = EXTRA_DECODE_CHARACTERS
) -> DataFrame:
    """Replace each span that ``find_secrets`` reports in ``text`` with ``MASK``, merging overlaps.

    No rows are dropped. Text without secrets, including null text, is left unchanged.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text, spare_characters) for text in _prefilter_texts(texts)],
            "string",
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("text", coalesce(redact_batch(sanitized_text()), "text"))


def scan_text(
    text: str, spare_characters: int = EXTRA_DECODE_CHARACTERS
) -> list[Secret]:
    """Return the secrets in a text, attributing any found in multiple layers to the outermost."""
    secrets = {}
    for layer, is_fully_decoded in decode_layers(
        text, spare_characters + _MAX_EXPANSION_RATIO * len(text)
    ):
        undecoded_spans = (
            [] if is_fully_decoded else [("unopened", 0, len(layer.content))]
        )
        for kind, start, end in chain(
            _find_secret_matches(layer.content), undecoded_spans
        ):
            source_span = layer.locate(start, end)
            reported_kind = (
                f"decoded_{kind}" if layer.route and kind in PATTERNS else kind
            )
            secrets.setdefault(
                (kind, source_span),
                Secret(reported_kind, *source_span, ">".join(layer.route)),
            )
    return sorted(secrets.values(), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def _prefilter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text, or an empty string if one regex pass finds nothing to report or decode."""
    for text, has_match in zip(
        texts, pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    ):
        yield text.as_py() if has_match else ""


def _find_secret_matches(content: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(content):
            if kind != "assign" or len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH:
                yield kind, *match.span()


def _redact_text(text: str, spare_characters: int) -> str | None:
    """Return the redacted text, or None if it has no secrets to avoid sending it back to the JVM."""
    segments, offset = [], 0
    for secret in scan_text(text, spare_characters):
        if secret.start >= offset:
            segments += [text[offset : secret.start], MASK]
        offset = max(offset, secret.end)
    return "".join([*segments, text[offset:]]) if segments else None
