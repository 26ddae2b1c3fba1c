"""Tests for secret detection in plaintext and nested encodings. All credentials are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from itertools import product

import pytest

from tests.llm.corpus import documents, get_physical_plan
from tests.rows import collect_records, values
from wardlens.llm import layers, queries
from wardlens.llm.secret_scan import MASK, find_secrets, redact_secrets, scan_text

SECRET = "password=hunter2hunter2"


def encode_base64(content: bytes) -> str:
    return base64.b64encode(content).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "html": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "base64": lambda text: encode_base64(text.encode()),
    "wrapped": lambda text: base64.encodebytes(f"{'pad ' * 12}{text}".encode())
    .decode()
    .strip(),
    "utf16": lambda text: encode_base64(text.encode("utf-16-le")),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "xz": lambda text: "".join(f"%{byte:02x}" for byte in lzma.compress(text.encode())),
}


def find_plaintext_spans(text: str) -> list[str]:
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.mark.parametrize(
    "text",
    [
        '😀 API_KEY\' : "abc.def" apikey=short',
        "token=token = swallowed",
        "\u017fecret=abcdefgh to\u212aen=abcdefgh",
        f"secret={'a1' * 12} {'b' * 23} {'C' * 30}",
        f"AKIA{'A' * 15} xAKIAAKIA{'7' * 12}y",
    ],
)
def test_plaintext_secrets_are_leftmost_matches_meeting_min_length(text):
    assert [
        f"{s.kind}:{s.start}:{s.end}" for s in scan_text(text)
    ] == find_plaintext_spans(text)


def test_detects_and_redacts_double_encoded_secrets(spark):
    blobs = [
        outer(inner(SECRET)) for outer, inner in product(ENCODERS.values(), repeat=2)
    ]
    docs = documents(spark, [f"é before {blob} after" for blob in blobs])
    for blob, row in zip(
        blobs, collect_records(find_secrets(docs), "doc_id"), strict=True
    ):
        assert "decoded_assign" in {secret["kind"] for secret in row["secrets"]}, blob
        assert all(
            9 <= span["start"] < span["end"] <= 9 + len(blob) for span in row["secrets"]
        )
    for (text,) in values(redact_secrets(docs), "text"):
        assert MASK in text and text.endswith(" after") and not scan_text(text)


@pytest.mark.parametrize(
    ("hidden", "route"),
    [
        ("token%25253Dabcdefg", "url>url>url"),
        ("pass\u200bword\uff1dabcdefg", "fullwidth+invisible+url"),
        ('secret\\": \\"abcdef\\x67', "backslash+unicode+url"),
    ],
)
def test_decoded_span_maps_to_exact_source_offsets(hidden, route):
    assert scan_text(f"%41 {hidden} %42") == [
        ("decoded_assign", 4, 4 + len(hidden), route)
    ]


def test_base64_span_covers_only_the_secret():
    text = "path/" + encode_base64(f"{' ' * 30}{SECRET}x{' ' * 30}".encode())
    ((_, start, end, route),) = scan_text(text)
    assert (
        route == "base64" and base64.b64decode(text[start:end]).decode() == f"{SECRET}x"
    )


def test_deeply_nested_encoding_is_fully_decoded():
    (secret,) = scan_text(f"token&{'amp;' * 1200}#61;abcdefg")
    assert secret.route.count("html") == 1201


def test_deeply_nested_secrets_in_long_text_have_exact_spans():
    encoded_secret, filler = (
        f"token&{'amp;' * 100}#61;abcdefg",
        "\nsome plain words" * 20_000,
    )
    text = f"{encoded_secret}{filler}\n{encoded_secret}{filler}"
    findings = [(kind, text[start:end]) for kind, start, end, _ in scan_text(text)]
    assert findings == [("decoded_assign", encoded_secret)] * 2


def test_word_list_after_base64_like_line_is_not_flagged():
    assert scan_text("\n".join(["Zz9" * 22, *[f"word{n}" for n in range(2000)]])) == []


@pytest.mark.parametrize("place", [75, 77])
def test_detects_secret_with_escape_next_to_line_wrap(place):
    blob = ENCODERS["wrapped"](SECRET)
    text = f"one.\ntwo.\n{blob[:place]}{ENCODERS['url'](blob[place])}{blob[place + 1 :]}\n.\n."
    assert [secret.route for secret in scan_text(text)] == ["url>wrapped>base64"]


def test_layer_that_decodes_to_itself_is_expanded_once(monkeypatch):
    monkeypatch.setattr(layers, "_layers_below", lambda layer, budget: iter([layer]))
    assert [is_decoded for _, is_decoded in layers.decode_layers("quine", 10**9)] == [
        True,
        True,
    ]


def test_compression_bomb_is_reported_and_not_decompressed():
    bomb = encode_base64(bz2.compress(b" " * 5_000_000 + SECRET.encode()))
    assert [secret.kind for secret in scan_text(bomb, spare_characters=1000)] == [
        "unopened"
    ]


@pytest.mark.parametrize("encoding", ["gzip", "zlib", "bzip2", "xz"])
def test_stream_too_large_to_buffer_is_fully_scanned(encoding):
    key_at_chunk_boundary = f"{' ' * (2**20 - 10)}AKIA{'7' * 16}"
    large_blob = ENCODERS[encoding](
        f"{key_at_chunk_boundary}{' ' * 5_000_000}{ENCODERS['base64'](SECRET)}"
    )
    small_blob = ENCODERS["gzip"](SECRET)
    text = f"{large_blob} and {small_blob}"
    assert [(kind, text[start:end]) for kind, start, end, _ in scan_text(text)] == [
        *[
            (kind, large_blob.rstrip("="))
            for kind in ("decoded_assign", "decoded_access", "unopened")
        ],
        ("decoded_assign", small_blob.rstrip("=")),
    ]


def test_entire_stream_is_flagged_when_decompression_limit_is_reached(monkeypatch):
    monkeypatch.setattr(layers, "_INFLATED_PER_HELD", 1, raising=False)
    noise = bytes(random.Random(1).choices(b"ghijklmnopqrstuv ", k=40_000))
    content = b" " * 3_000_000 + noise + SECRET.encode()
    blob = encode_base64(gzip.compress(content, mtime=0)).rstrip("=")
    text = f"before {blob} between {blob} after"
    findings = [(kind, text[start:end]) for kind, start, end, _ in scan_text(text, 0)]
    assert findings == [("unopened", blob)] * 2


def test_edge_case_documents_pass_through_without_shuffle(odd_docs):
    result = redact_secrets(odd_docs)
    assert result.columns == odd_docs.columns and "Exchange" not in get_physical_plan(
        result
    )
    assert values(result, "doc_id", "text") == values(odd_docs, "doc_id", "text")
    assert not any(row["secrets"] for row in collect_records(find_secrets(odd_docs)))
    assert find_secrets(odd_docs.limit(0)).count() == 0


def test_query_matches_reference_regex_search(spark, data_dir):
    texts = values(queries.read_documents(spark, data_dir), "doc_id", "text")
    rows = collect_records(queries.secret_spans(spark, data_dir), "doc_id")
    assert any(row["spans"] for row in rows)
    for (_, text), row in zip(texts, rows, strict=True):
        expected_spans = ",".join(find_plaintext_spans(text))
        assert row["spans"] == expected_spans
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )
