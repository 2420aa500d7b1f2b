"""Encode and parse WARC records, reading content blocks lazily."""

from __future__ import annotations

import gzip
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

# A record's headers keyed by lowercase name, and a callable that reads its content block.
Record = tuple[dict[str, str], Callable[[], bytes]]

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "ML", followed by the member length as eight bytes.
# Standard gzip readers ignore the field; this one uses it to skip a record without decompressing.
_SIZED_MEMBER_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00" + b"ML\x08\x00"
)
_MEMBER_HEAD = len(_SIZED_MEMBER_HEADER) + 8
_MEMBER_TAIL = 8
_RAW_DEFLATE_WBITS = -zlib.MAX_WBITS
_READ_CHUNK_BYTES = 512
_MAX_HEADER_BYTES = 2**24


class WarcError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one WARC/1.1 record. Control characters in headers are percent-encoded."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items()]
    escaped_lines = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    ]
    return (
        "\r\n".join(["WARC/1.1", *escaped_lines]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def encode_gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, _RAW_DEFLATE_WBITS)
    length_field = struct.pack("<Q", _MEMBER_HEAD + len(compressed) + _MEMBER_TAIL)
    trailer = struct.pack("<II", zlib.crc32(record), len(record) % 2**32)
    return _SIZED_MEMBER_HEADER + length_field + compressed + trailer


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file. A block is readable until iteration advances.

    Unread blocks are skipped, though gzip files without the "ML" field must still decompress them.
    """
    file_size, offset = file.seek(0, 2), 0
    while offset < file_size:
        file.seek(offset)
        member_header = file.read(_MEMBER_HEAD)
        if not member_header.startswith(_SIZED_MEMBER_HEADER):
            file.seek(offset)
            is_gzip = member_header.startswith(_GZIP_MAGIC)
            yield from _read_streamed_records(
                gzip.GzipFile(fileobj=file) if is_gzip else file
            )
            return
        offset += int.from_bytes(member_header[len(_SIZED_MEMBER_HEADER) :], "little")
        if not file.tell() < offset <= file_size:
            raise WarcError("the file ends inside a record")
        yield _read_sized_record(file, member_header, offset)


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into head and body, decoding any chunked transfer encoding."""
    separator = re.search(rb"\r?\n\r?\n|\Z", block)
    head = block[: separator.start()]
    body = block[separator.end() :]
    if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        chunks, offset = [], 0
        while size_match := re.compile(rb"\s*([0-9a-fA-F]+)(?:;.*)? *\r?\n").match(
            body, offset
        ):
            offset = size_match.end() + int(size_match[1], 16)
            chunks.append(body[size_match.end() : offset])
        body = b"".join(chunks) if chunks else body
    return head.decode("latin-1"), body


def _read_sized_record(file: BinaryIO, member_header: bytes, end_offset: int) -> Record:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    buffer = decompressor.decompress(member_header)
    while BLANK_LINE not in buffer:
        chunk = file.read(
            min(max(_READ_CHUNK_BYTES, len(buffer)), end_offset - file.tell())
        )
        if not chunk:
            raise WarcError("a record has no end of headers")
        buffer += decompressor.decompress(chunk)
    raw_headers, _, block_prefix = buffer.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)

    def read_block() -> bytes:
        remainder = decompressor.decompress(file.read(end_offset - file.tell()))
        if not decompressor.eof:
            raise WarcError("a record is damaged")
        return (block_prefix + remainder)[: int(headers["content-length"])]

    return headers, read_block


def _read_streamed_records(stream: BinaryIO) -> Iterator[Record]:
    raw_headers = b""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.strip(b"\r\n"):
            raw_headers += line
            if len(raw_headers) >= _MAX_HEADER_BYTES or not raw_headers.startswith(
                b"WARC/"
            ):
                raise WarcError("expected the headers of a record")
        elif raw_headers:
            headers = _parse_headers(raw_headers)
            raw_headers = b""
            content_length = int(headers["content-length"])
            end_offset = stream.tell() + content_length
            yield headers, partial(stream.read, content_length)
            stream.seek(end_offset)
            if stream.read(1) not in (b"\r", b"\n"):
                raise WarcError("a record does not have the length that it declares")
    if raw_headers:
        raise WarcError("the file ends inside a record")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse record headers, unfolding continuation lines and comma-joining repeated headers."""
    headers = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("a record has no Content-Length")
    return headers
