"""Decode nested encodings in a text, tracking the source offsets of each decoded character.

Decoded bytes are stored as Latin-1 text so that every layer is a string.
"""

import base64
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_FULLWIDTH = "\uff01-\uff5e"
_INVISIBLE = "\\x00\xad\u200b-\u200d\u2060\ufeff"
# (encoding, pattern, decoder) for each escape type. A decoder returns at most one character.
_ESCAPES = (
    ("url", r"%[0-9A-Fa-f]{2}", lambda code: chr(int(code[1:], 16))),
    (
        "unicode",
        r"\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}",
        lambda code: chr(int(code[2:].strip("{}"), 16)),
    ),
    ("backslash", r"""\\[\\/"'n]""", lambda code: code[1].replace("n", "\n")),
    (
        "html",
        r"&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|amp|apos|colon|equals|quot);",
        html.unescape,
    ),
    ("fullwidth", f"[{_FULLWIDTH}]", lambda code: unicodedata.normalize("NFKC", code)),
    ("invisible", f"[{_INVISIBLE}]+", lambda code: ""),
    ("utf8", r"[\xe2\xef][\x80-\xbf]{2}", lambda code: code.encode("latin-1").decode()),
    ("wrapped", r"(?<=[A-Za-z0-9+/]{60})(?:\r?\n[A-Za-z0-9+/]+)++", lambda code: ""),
)
_ESCAPE_START = re.compile(rf"[%\\&\r\n\xe2\xef{_INVISIBLE}{_FULLWIDTH}]")
_ESCAPE = re.compile("|".join(f"({pattern})" for _, pattern, _ in _ESCAPES))
_LINE_END = re.compile(r"\r?\n")
_THROUGH_NEXT_LINE = re.compile(r".*\n?.*")

# (encoding, magic bytes, decompressor factory) for each compression format.
_COMPRESSIONS = (
    ("gzip", r"\x1f\x8b\x08", lambda: zlib.decompressobj(wbits=31)),
    ("zlib", r"\x78[\x01\x5e\x9c\xda]", lambda: zlib.decompressobj()),
    ("bzip2", r"BZh[1-9]1AY&SY", lambda: bz2.BZ2Decompressor()),
    ("xz", r"\xfd7zXZ\x00", lambda: lzma.LZMADecompressor(memlimit=1 << 27)),
)
_COMPRESSED = re.compile("|".join(pattern for _, pattern, _ in _COMPRESSIONS))
_BYTES = re.compile(r"[\x00-\xff]{1,4096}")
_ALL_BYTES = re.compile(r"[\x00-\xff]*")
# Streams that exceed the memory budget are read in overlapping chunks.
_PART = 2**20
_OVERLAP = 2**16
_INFLATED_PER_HELD = 64

_IN_BASE64 = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(f"{_IN_BASE64}{{16,}}")
_PLAIN_WORD = re.compile(".[a-z]+")
# Distinguish text from noise by requiring 12 consecutive ASCII, UTF-16 or UTF-8 characters.
_READABLE = re.compile(r"(?:[\t-\r -~]\x00?|[\xc2-\xf4][\x80-\xbf]{1,3}){12}")

# RE2 prefilter that matches every text containing a decodable layer.
ENCODED = "|".join(
    [
        *[pattern for encoding, pattern, _ in _ESCAPES if encoding != "wrapped"],
        *[
            f"{_IN_BASE64}{{{k}}}[A-Z0-9+/_-]{_IN_BASE64}{{{15 - k}}}"
            for k in range(1, 16)
        ],
        _COMPRESSED.pattern,
    ]
)


class Layer(NamedTuple):
    """Decoded content with its chain of encodings and its offsets in the original text.

    ``origin`` holds a start and end offset per character, or is None for the original text.
    A ``partial`` layer is one chunk of a compressed stream too large to keep in memory.
    """

    content: str
    route: tuple[str, ...] = ()
    origin: np.ndarray | None = None
    partial: bool = False

    def locate(self, start: int, end: int) -> tuple[int, int]:
        """Return the span of the original text that encodes ``content[start:end]``."""
        if self.origin is None:
            return start, end
        return int(self.origin[start, 0]), int(self.origin[end - 1, 1])

    def decoded(
        self, content: str, encoding: str, starts: np.ndarray, ends: np.ndarray
    ) -> "Layer":
        """Create a child layer whose characters were decoded from the given spans of this layer."""
        if self.origin is not None:
            starts = self.origin[starts, 0]
            ends = self.origin[ends - 1, 1]
        return Layer(
            content,
            (*self.route, encoding),
            np.stack([starts, ends], 1, dtype=np.int32),
        )


class _Escape(NamedTuple):
    encoding: str
    start: int
    end: int
    meaning: str


@dataclass
class _DecodeBudget:
    """Remaining budget of in-memory characters (``held``) and decompressed bytes (``inflated``)."""

    held: int
    inflated: int


def decode_layers(text: str, max_chars: int) -> Iterator[tuple[Layer, bool]]:
    """Yield ``(layer, is_complete)`` for every layer of a text, outermost first.

    ``is_complete`` says whether the layer was expanded in full. Traversal ends when no decoder
    produces a new layer. Layers are deduplicated by content and source span to break cycles.

    After ``max_chars`` decoded characters, further layers are yielded but not expanded.
    Compressed streams continue in overlapping chunks, each decoded independently and then
    discarded, until 64 times ``max_chars`` bytes have been decompressed.
    """
    return _unwrapped(
        Layer(text), True, _DecodeBudget(max_chars, _INFLATED_PER_HELD * max_chars)
    )


def _unwrapped(
    root: Layer, is_complete: bool, budget: _DecodeBudget
) -> Iterator[tuple[Layer, bool]]:
    queue, seen = deque([(root, is_complete)]), set()
    while queue:
        layer, is_complete = queue.popleft()
        yield layer, is_complete
        for child in _layers_below(layer, budget):
            digest = hashlib.blake2b(
                child.content.encode(errors="surrogatepass")
            ).digest()
            dedup_key = (child.locate(0, len(child.content)), digest)
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            remaining_chars = budget.held
            if len(child.content) > remaining_chars:
                yield child, False
                continue
            budget.held -= len(child.content)
            if child.partial:
                yield from _unwrapped(child, False, budget)
                budget.held = remaining_chars
            else:
                queue.append((child, True))


def _layers_below(layer: Layer, budget: _DecodeBudget) -> Iterator[Layer]:
    for escapes in _group_escapes_by_passage(layer.content):
        yield from _decode_escapes(layer, escapes)
    for match in _BASE64.finditer(layer.content):
        if not _PLAIN_WORD.fullmatch(match[0]):
            yield from _decode_base64(layer, match)
    for header in _COMPRESSED.finditer(layer.content):
        yield from _decompress_stream(layer, header, budget)


def _find_escapes(text: str) -> Iterator[_Escape]:
    """Yield escapes from left to right. All line breaks in wrapped base64 count as one level."""
    offset = 0
    for candidate in _ESCAPE_START.finditer(text):
        if candidate.start() >= offset and (
            match := _ESCAPE.match(text, candidate.start())
        ):
            encoding, _, decode = _ESCAPES[match.lastindex - 1]
            tokens = (
                _LINE_END.finditer(text, *match.span())
                if encoding == "wrapped"
                else [match]
            )
            for token in tokens:
                yield _Escape(encoding, *token.span(), decode(token[0]))
            offset = match.end()


def _group_escapes_by_passage(text: str) -> Iterator[list[_Escape]]:
    """Yield groups of escapes separated by at least two lines without escapes."""
    group = []
    for escape in _find_escapes(text):
        if group and text.count("\n", group[-1].end, escape.start) > 2:
            yield group
            group = []
        group.append(escape)
    if group:
        yield group


def _decode_escapes(layer: Layer, escapes: list[_Escape]) -> Iterator[Layer]:
    """Decode one level of escapes in a passage, including one line of context on each side.

    The rest of the layer is unchanged and omitted, so deep nesting never copies a long text.
    """
    text = layer.content
    prev_newline = max(text.rfind("\n", 0, escapes[0].start), 0)
    low = text.rfind("\n", 0, prev_newline) + 1
    high = _THROUGH_NEXT_LINE.match(text, escapes[-1].end).end()

    keep_mask = np.ones(high - low, bool)
    ends = np.arange(low + 1, high + 1, dtype=np.int32)
    parts, offset = [], low
    for _, start, end, replacement in escapes:
        parts += [text[offset:start], replacement]
        keep_mask[start - low + len(replacement) : end - low] = False
        ends[start - low] = offset = end
    if content := "".join([*parts, text[offset:high]]):
        encodings = "+".join(sorted({escape.encoding for escape in escapes}))
        yield layer.decoded(
            content, encodings, low + keep_mask.nonzero()[0], ends[keep_mask]
        )


def _decode_base64(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """Decode at all four alignments, since the match may start with other text, such as a path."""
    for start in range(match.start(), match.start() + 4):
        end = match.end() - ((match.end() - start) % 4 == 1)
        content = base64.urlsafe_b64decode(layer.content[start:end] + "==").decode(
            "latin-1"
        )
        if _READABLE.search(content) or _COMPRESSED.search(content):
            starts = start + np.arange(len(content)) * 4 // 3
            yield layer.decoded(content, "base64", starts, starts + 2)


def _decompress_stream(
    layer: Layer, header: re.Match, budget: _DecodeBudget
) -> Iterator[Layer]:
    """Decompress a stream into one layer if it fits the memory budget, otherwise into chunks.

    Every output byte maps to the span of the entire stream. If the decompression budget runs out,
    the stream's end is unknown, so it is assumed to cover the rest of the contiguous byte sequence.
    """
    encoding, _, make_decompressor = next(
        codec for codec in _COMPRESSIONS if re.match(codec[1], header[0])
    )
    size, end, truncated = 0, header.end(), False
    for chunk, end in _iter_decompressed_chunks(
        layer.content, header.start(), make_decompressor
    ):
        size += len(chunk)
        budget.inflated -= len(chunk)
        if chunk and budget.inflated < 0:
            end = _ALL_BYTES.match(layer.content, end).end()
            truncated = True
            break
    span = layer.locate(header.start(), end)
    partial = truncated or size > budget.held

    content = bytearray()
    chunks = _iter_decompressed_chunks(layer.content, header.start(), make_decompressor)
    while size:
        chunk, _ = next(chunks)
        content += chunk
        size -= len(chunk)
        if not size or (partial and len(content) >= _PART):
            origin = np.broadcast_to(span, (len(content), 2))
            yield Layer(
                content.decode("latin-1"), (*layer.route, encoding), origin, partial
            )
            del content[:-_OVERLAP]


def _iter_decompressed_chunks(
    content: str, start: int, make_decompressor: Callable
) -> Iterator[tuple[bytes, int]]:
    """Yield decompressed chunks of bounded size, each with the input offset reached so far.

    A truncated or corrupt stream yields whatever could be decompressed.
    """
    decompressor, end = make_decompressor(), start
    while not decompressor.eof and (block := _BYTES.match(content, end)):
        pending_input = block[0].encode("latin-1")
        has_more = True
        while has_more:
            try:
                chunk = decompressor.decompress(pending_input, _OVERLAP)
            except (zlib.error, lzma.LZMAError, OSError):
                return
            end = block.end() - len(decompressor.unused_data)
            yield chunk, end
            # Only zlib returns unconsumed input; bz2 and lzma buffer it internally.
            pending_input = getattr(decompressor, "unconsumed_tail", b"")
            has_more = len(chunk) == _OVERLAP and not decompressor.eof
