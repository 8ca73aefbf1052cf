"""Encode and decode fetches as WARC records (WARC 1.1, ISO 28500), one gzip member per record."""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from http import HTTPStatus
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Extension header for values that have no standard WARC field. Other readers ignore it.
_CUSTOM_HEADER = "Shopdex-Fetch"
_CUSTOM_HEADER_COLUMNS = ("fetch_id", "url", "host", "final_url", "elapsed_ms")

_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_REASON_PHRASES = {status.value: status.phrase for status in HTTPStatus}
_GZIP_MAGIC = b"\x1f\x8b\x08"
# The longest run of body bytes that can appear verbatim in a gzip member (one stored block).
_MAX_STORED_BLOCK_BYTES = 0xFFFF
_READ_BUFFER_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not in the format its extension indicates."""


class Record(NamedTuple):
    """A WARC record: header ``fields`` keyed by lowercase name, and the content ``block``."""

    fields: dict[str, str]
    block: bytes


def encode_gzip_record(fetch: dict) -> bytes:
    """Encode a fetch as a gzipped response record, or as a metadata record if it has no status."""
    block = (fetch["html"] or "").encode()
    status = fetch["status"]
    if status is not None:
        http_headers = {
            "Content-Type": _HTML_CONTENT_TYPE,
            "Content-Length": len(block),
        }
        block = (
            _head(
                f"HTTP/1.1 {status:03d} {_REASON_PHRASES.get(status, '')}", http_headers
            )
            + block
        )
    metadata = {name: fetch[name] for name in _CUSTOM_HEADER_COLUMNS} | {
        "has_html": fetch["html"] is not None
    }
    metadata = json.dumps(metadata)
    fetched_at = fetch["fetched_at"].astimezone(UTC).replace(tzinfo=None)
    digest = hashlib.sha1(block, usedforsecurity=False).digest()
    fields = {
        "WARC-Type": "metadata" if status is None else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{fetched_at} {metadata}').urn}>",
        "WARC-Date": f"{fetched_at.isoformat()}Z",
        "WARC-Target-URI": _encode_uri(fetch["url"]),
        "WARC-Block-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": (
            _HTML_CONTENT_TYPE
            if status is None
            else "application/http;msgtype=response"
        ),
        _CUSTOM_HEADER: metadata,
        "Content-Length": len(block),
    }
    return gzip.compress(
        _head("WARC/1.1", fields) + block + b"\r\n\r\n", compresslevel=6, mtime=0
    )


def record_to_fetch(record: Record) -> dict | None:
    """Convert a record to a fetch without ``status`` and ``html``, or None if it is not a fetch.

    For responses from other crawlers, the id is derived from the record id and the host from the URL.
    """
    fields = record.fields
    if metadata := fields.get(_CUSTOM_HEADER.lower()):
        fetch = json.loads(metadata)
    elif fields.get("warc-type") == "response" and record.block.startswith(b"HTTP/"):
        url = fields["warc-target-uri"].strip("<>")
        digest = hashlib.sha256(fields["warc-record-id"].encode()).digest()
        host = re.split("[/?#]", url.partition("://")[2])[0].lower()
        fetch = {"fetch_id": int.from_bytes(digest[:8]) >> 1, "url": url, "host": host}
    else:
        return None
    return fetch | {"fetched_at": datetime.fromisoformat(fields["warc-date"])}


def with_http_response(fetch: dict, record: Record) -> dict:
    """Add ``status`` and ``html`` to a fetch, decoding any chunked or compressed body."""
    status, body, headers = None, record.block, {}
    if record.fields["warc-type"] == "response":
        stream = io.BytesIO(record.block)
        status = int(stream.readline().split()[1])
        headers = _fields(stream)
        is_chunked = "chunked" in headers.get("transfer-encoding", "").lower()
        body = b"".join(_decode_chunked_body(stream)) if is_chunked else stream.read()
    if headers.get("content-encoding", "").lower() in ("gzip", "deflate"):
        with suppress(zlib.error):
            body = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(body)
    html = body.decode(errors="replace")
    if charset := re.search(
        r'(?i)charset="?(?!utf-8)([\w-]+)', headers.get("content-type", "")
    ):
        with suppress(LookupError):
            html = body.decode(charset[1], errors="replace")
    return fetch | {
        "status": status,
        "html": html if fetch.get("has_html", True) else None,
    }


def read_uncompressed_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records delimited by their Content-Length, so a body may contain arbitrary bytes."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = _fields(stream)
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
        block = stream.read(size := int(fields["content-length"]))
        if len(block) < size:
            raise CorruptArchiveError("a record is cut off")
        yield Record(fields, block)


def read_records_in_range(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records of a compressed file whose gzip members start in the given byte range.

    Adjacent ranges yield every record exactly once, or one of them raises ``CorruptArchiveError``.
    """
    boundaries = (
        offset
        for offset in _find_candidate_offsets(file, start, end)
        if _is_record_boundary(file, offset)
    )
    first_offset = next(boundaries, None) if start else 0
    if first_offset is None:
        return
    for member_end, contents in _iter_gzip_members(file, first_offset):
        yield from read_uncompressed_records(io.BytesIO(contents))
        if member_end >= end:
            if not _is_record_boundary(file, member_end):
                raise CorruptArchiveError(
                    f"the records after byte {member_end} cannot be read"
                )
            return


def _find_candidate_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BUFFER_BYTES):
        file.seek(chunk_start)
        data = file.read(
            min(_READ_BUFFER_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
        )
        yield from (
            chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, data)
        )


def _is_record_boundary(file: BinaryIO, offset: int) -> bool:
    """Check that consecutive records run from ``offset`` to EOF or for more than one stored block.

    This rules out false matches from a fetched archive that is nested in a record's body.
    """
    try:
        for member_end, contents in _iter_gzip_members(file, offset):
            if not contents.startswith(b"WARC/"):
                return False
            if member_end - offset > _MAX_STORED_BLOCK_BYTES:
                break
    except CorruptArchiveError:
        return False
    return True


def _iter_gzip_members(file: BinaryIO, offset: int) -> Iterator[tuple[int, bytes]]:
    """Yield the end offset and decompressed contents of each gzip member, starting at ``offset``."""
    file.seek(offset)
    data = b""
    while data := data or file.read(_READ_BUFFER_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        while not decompressor.eof:
            if not (data := data or file.read(_READ_BUFFER_BYTES)):
                raise CorruptArchiveError("the file ends inside a record")
            try:
                chunks.append(decompressor.decompress(data))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"damaged data after byte {offset}"
                ) from error
            offset = offset + len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data
        yield offset, b"".join(chunks)


def _head(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join([*lines, "", ""]).encode()


def _fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _decode_chunked_body(stream: BinaryIO) -> Iterator[bytes]:
    """Decode a chunked HTTP body.

    Some crawlers keep the header but store the body already decoded. Such bodies pass through as is.
    """
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,8}) *(?:;.*)?\r?\n", line := stream.readline()
    ):
        if not int(size_match[1], 16):
            return
        yield stream.read(int(size_match[1], 16))
        stream.readline()
    yield line + stream.read()


def _encode_uri(url: str) -> str:
    return quote(re.sub("%(?![0-9A-Fa-f]{2})", "%25", url), safe="%/:?#[]@!$&'()*+,;=")
