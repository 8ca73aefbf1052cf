"""Decoders for encodings that can conceal secrets. Each detects and decodes a single layer.

A decoder takes the input bytes and ``room``, the remaining budget for decoded bytes. For each
decodable segment it yields the decoded bytes and a function that maps a span of them back to the
corresponding input span.
"""

import binascii
import bz2
import lzma
import re
import struct
import sys
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import zstandard

SpanLocator = Callable[[int, int], tuple[int, int]]


class DecodedSegment(NamedTuple):
    data: bytes
    locate: SpanLocator


class _Decompressor(Protocol):
    """The interface shared by the standard library's incremental decompressors."""

    eof: bool
    unused_data: bytes

    def decompress(self, data: bytes, max_length: int, /) -> bytes: ...


class _ZstandardDecompressor:
    """A ``_Decompressor`` for one frame. Each small input chunk expands to at most about 2 MB."""

    def __init__(self) -> None:
        self._frame = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, data: bytes, max_length: int, /) -> bytes:
        decompressed = self._frame.decompress(data)
        self.eof, self.unused_data = self._frame.eof, self._frame.unused_data
        return decompressed[:max_length]


Decoder = Callable[[bytes, int], Iterator[DecodedSegment]]

_PERCENT_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")
_FORM_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})|\+")
_BACKSLASH_ESCAPE = re.compile(
    rb"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|x([0-9A-Fa-f]{2})|u\{([0-9A-Fa-f]{1,6})\}"
    rb"""|["'/\\nrt])|&(?:#[xX]([0-9A-Fa-f]{1,6})|#(?P<decimal>[0-9]{1,7})|amp|apos|quot);"""
)
# String literal escapes and HTML entities that do not specify a numeric code point.
_NAMED_ESCAPES = {
    rb"\"": b'"',
    rb"\'": b"'",
    rb"\/": b"/",
    rb"\\": b"\\",
    rb"\n": b"\n",
    rb"\r": b"\r",
    rb"\t": b"\t",
    b"&amp;": b"&",
    b"&apos;": b"'",
    b"&quot;": b'"',
}

# At least 12 bytes encoded as standard or URL-safe base64. Only long lines are treated as wrapped.
_BASE64 = re.compile(rb"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+={0,2}")
_URL_SAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")
_UTF16_TEXT = re.compile(rb"[\t-\r -~](?:\0[\t-\r -~]){11,}+")
# Magic bytes for gzip, zlib, bzip2, xz and Zstandard, plus the local header of a deflated zip
# entry, which ends with the lengths of the entry's file name and extra field.
_COMPRESSION_MAGIC = re.compile(
    rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\0|\x28\xb5\x2f\xfd"
    rb"|PK\x03\x04(?s:.{4}\x08\0.{16}(?P<zip_lengths>.{4}))"
)
_SCANNABLE_CONTENT = re.compile(
    b"|".join([rb"[ -~]{12}", _UTF16_TEXT.pattern, _COMPRESSION_MAGIC.pattern])
)
_CONTROL_BYTE = re.compile(rb"[\0-\x08\x0e-\x1f]")
_DECOMPRESSION_ERRORS = (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError)
_XZ_MEMORY_LIMIT = 128 << 20
_INPUT_CHUNK_BYTES = 64


def percent_escapes(data: bytes, room: int) -> Iterator[DecodedSegment]:
    """Decode each percent-encoded line, reading ``+`` both literally and as a form-encoded space."""

    def decode_byte(escape: re.Match) -> bytes:
        return binascii.unhexlify(escape[1] or b"20")

    for start, end in _find_matching_lines(_PERCENT_ESCAPE, data):
        yield _decode_escapes(data, start, end, _PERCENT_ESCAPE, decode_byte)
        if data.find(b"+", start, end) >= 0:
            yield _decode_escapes(data, start, end, _FORM_ESCAPE, decode_byte)


def unicode_escapes(data: bytes, room: int) -> Iterator[DecodedSegment]:
    """Decode each line that contains JSON, JavaScript, Python or HTML escapes."""

    def decode_character(escape: re.Match) -> bytes:
        if not escape.lastindex:
            return _NAMED_ESCAPES[escape[0]]
        code_point = int(escape[escape.lastindex], 10 if escape["decimal"] else 16)
        return chr(min(code_point, sys.maxunicode)).encode(errors="replace")

    if b"\\" in data or b"&" in data:
        for start, end in _find_matching_lines(_BACKSLASH_ESCAPE, data):
            yield _decode_escapes(data, start, end, _BACKSLASH_ESCAPE, decode_character)


def wide_characters(data: bytes, room: int) -> Iterator[DecodedSegment]:
    """Decode each run of ASCII text encoded as UTF-16, in either byte order."""

    def locate(offset: int, start: int, end: int) -> tuple[int, int]:
        return offset + 2 * start, offset + 2 * end - 1

    if b"\0" in data:
        for match in _UTF16_TEXT.finditer(data):
            yield DecodedSegment(match[0][::2], partial(locate, match.start()))


def base64_runs(data: bytes, room: int) -> Iterator[DecodedSegment]:
    """Decode each base64 run that contains text or a compressed stream.

    All four alignments are tried, because a run may directly follow a path or a word.
    """
    for match in _BASE64.finditer(data):
        encoded = match[0].translate(_URL_SAFE_TO_STANDARD, b"\r\n=")
        for skipped in range(4):
            usable_end = len(encoded) - ((len(encoded) - skipped) % 4 == 1)
            decoded = binascii.a2b_base64(encoded[skipped:usable_end] + b"==")
            if (
                _SCANNABLE_CONTENT.search(decoded)
                or not skipped
                and _decompress_raw_deflate(decoded, room)
            ):
                unwrapped = _decode_escapes(
                    data, *match.span(), re.compile(rb"[\r\n]+"), lambda _: b""
                )
                yield DecodedSegment(
                    decoded, partial(_locate_base64_span, unwrapped.locate, skipped)
                )


def compressed_streams(data: bytes, room: int) -> Iterator[DecodedSegment]:
    """Decompress each gzip, zlib, bzip2, xz, Zstandard or raw deflate stream, and each zip entry.

    Any decoded span maps back to the whole stream. A truncated or corrupt stream yields the bytes
    decompressed before the error.
    """
    if not _CONTROL_BYTE.search(data):
        return
    if decompressed := _decompress_raw_deflate(data, room):
        yield DecodedSegment(decompressed, lambda *_: (0, len(data)))
    end = 0
    while magic := _COMPRESSION_MAGIC.search(data, end):
        decompressor, start = _create_decompressor(magic)
        decompressed, stream_end = _decompress_stream(decompressor, data, start, room)
        if decompressed:
            yield DecodedSegment(
                decompressed, lambda *_, span=(magic.start(), stream_end): span
            )
        room = max(0, room - len(decompressed))
        end = stream_end if decompressor.eof else magic.end()


DECODERS: dict[str, Decoder] = {
    "url": percent_escapes,
    "unicode": unicode_escapes,
    "utf16": wide_characters,
    "base64": base64_runs,
    "compressed": compressed_streams,
}


def _find_matching_lines(pattern: re.Pattern, data: bytes) -> Iterator[tuple[int, int]]:
    end = 0
    while match := pattern.search(data, end):
        end = data.find(b"\n", match.end()) % (len(data) + 1)
        yield data.rfind(b"\n", 0, match.start()) + 1, end


def _decode_escapes(
    data: bytes,
    start: int,
    end: int,
    pattern: re.Pattern,
    unescape: Callable[[re.Match], bytes],
) -> DecodedSegment:
    """Replace each match of ``pattern`` in ``data[start:end]``, tracking the source offsets.

    The offset arrays alternate between literal and replaced chunks, starting with a literal one.
    """
    result = bytearray()
    decoded_offsets = array("q", [0])
    source_offsets = array("q", [start])
    for match in pattern.finditer(data, start, end):
        for chunk in (data[source_offsets[-1] : match.start()], unescape(match)):
            result += chunk
            decoded_offsets.append(len(result))
        source_offsets.extend(match.span())
    result += data[source_offsets[-1] : end]

    def locate_byte(offset: int) -> tuple[int, int]:
        index = bisect_right(decoded_offsets, offset) - 1
        position = source_offsets[index] + offset - decoded_offsets[index]
        return (
            (source_offsets[index], source_offsets[index + 1])
            if index % 2
            else (position, position + 1)
        )

    return DecodedSegment(
        bytes(result), lambda low, high: (locate_byte(low)[0], locate_byte(high - 1)[1])
    )


def _locate_base64_span(
    unwrapped: SpanLocator, skipped: int, start: int, end: int
) -> tuple[int, int]:
    """Map a decoded span to all characters that encode any of its bits (four per three bytes)."""
    return unwrapped(skipped + 4 * start // 3, skipped + (4 * end + 2) // 3)


def _create_decompressor(magic: re.Match) -> tuple[_Decompressor, int]:
    """Return the decompressor for a ``_COMPRESSION_MAGIC`` match and its input's start offset."""
    if lengths := magic["zip_lengths"]:
        return zlib.decompressobj(-zlib.MAX_WBITS), magic.end() + sum(
            struct.unpack("<2H", lengths)
        )
    if magic[0].startswith(b"BZh"):
        return bz2.BZ2Decompressor(), magic.start()
    if magic[0].startswith(b"\xfd"):
        return lzma.LZMADecompressor(memlimit=_XZ_MEMORY_LIMIT), magic.start()
    if magic[0].startswith(b"\x28"):
        return _ZstandardDecompressor(), magic.start()
    return zlib.decompressobj(zlib.MAX_WBITS | 32), magic.start()


def _decompress_raw_deflate(data: bytes, room: int) -> bytes:
    """Decompress a raw deflate stream, or return empty bytes if the data does not look like one.

    With no header to validate, a stream is accepted only if it ends cleanly or exceeds ``room``.
    """
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    decompressed, _ = _decompress_stream(decompressor, data, 0, room)
    return decompressed if decompressor.eof or len(decompressed) > room else b""


def _decompress_stream(
    decompressor: _Decompressor, data: bytes, start: int, room: int
) -> tuple[bytes, int]:
    """Return up to ``room + 1`` decompressed bytes and the offset where the stream's input ends."""
    decompressed = bytearray()
    for offset in range(start, len(data), _INPUT_CHUNK_BYTES):
        chunk = data[offset : offset + _INPUT_CHUNK_BYTES]
        try:
            decompressed += decompressor.decompress(chunk, room + 1 - len(decompressed))
        except _DECOMPRESSION_ERRORS:
            break
        if decompressor.eof:
            return bytes(decompressed), offset + len(chunk) - len(
                decompressor.unused_data
            )
        if len(decompressed) > room:
            break
    return bytes(decompressed), len(data)
