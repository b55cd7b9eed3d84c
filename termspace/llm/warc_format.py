"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterable, Iterator, Mapping

RECORD_START = b"WARC/1."

_CRLF = b"\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = (
        line.partition(":")
        for line in _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
            "\r\n"
        )[1:]
    )
    return {name.strip().lower(): value.strip(" \t") for name, _, value in lines}


def frame_records(
    fragments: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the header fields and block of each record, given the fragments of a file split on ``RECORD_START``.

    The delimiter can also occur inside a record, so fragments are concatenated until the declared content length is
    reached. The block is None if the file is truncated or the length is missing or invalid.
    """
    fragments = iter(fragments)
    for first_fragment in fragments:
        if not first_fragment:
            continue
        record = bytearray(first_fragment)
        while (header_end := record.find(_HEADER_TERMINATOR)) < 0 and (
            fragment := next(fragments, None)
        ) is not None:
            record += RECORD_START + fragment
        fields = parse_header_fields(record[:header_end] if header_end >= 0 else record)
        if header_end < 0 or not fields.get("content-length", "").isdecimal():
            yield fields, None
            continue
        start = header_end + len(_HEADER_TERMINATOR)
        end = start + int(fields["content-length"])
        while len(record) < end and (fragment := next(fragments, None)) is not None:
            record += RECORD_START + fragment
        yield fields, bytes(record[start:end]) if len(record) >= end else None


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the body of an HTTP message with any chunked encoding removed, or None if the chunks are malformed.

    Chunk extensions and trailers are skipped. A content encoding such as gzip is part of the payload and is preserved.
    """
    header, _, body = message.partition(_HEADER_TERMINATOR)
    if (
        "chunked"
        not in parse_header_fields(header).get("transfer-encoding", "").lower()
    ):
        return body
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + len(_CRLF)] != _CRLF:
            break
        chunks.append(body[size_line.end() : end])
        position = end + len(_CRLF)
    return None
