"""Encode WARC 1.1 records as gzip members and locate them from any byte offset in an archive."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_LINE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n"
)
_GZIP_WBITS = 31
_READ_BYTES = 8 << 10

# Deflate may store a payload uncompressed, but only in blocks of up to this size, so gzip members
# embedded in a payload cannot form a longer contiguous sequence.
_MAX_STORED_BLOCK_SIZE = 65_535


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete gzip member with one WARC record."""


class Record(NamedTuple):
    """A WARC record and the byte range of its gzip member. ``fields`` has lowercase keys."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block or, for HTTP messages, the body without chunked transfer encoding."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        header, *rest = _HTTP_HEADER_END_PATTERN.split(self.block, maxsplit=1)
        body = b"".join(rest)
        return (
            _decode_chunked_body(body)
            if _CHUNKED_ENCODING_PATTERN.search(header)
            else body
        )


def encode_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode one WARC record as a gzip member."""
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return zlib.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, level, _GZIP_WBITS
    )


def read_records_in_range(
    archive: pa.NativeFile, start: int, end: int
) -> Iterator[Record]:
    """Yield the records that begin at ``start <= offset < end``, even if they extend past ``end``.

    The task reading the next range would skip a corrupt member while scanning for its first
    record. That boundary is validated here, so corruption raises instead of silently losing data.
    """
    offset = _find_first_member_offset(archive, start, end) if start else 0
    if offset is None:
        return
    while offset < end:
        record = _read_record_at(archive, offset)
        yield record
        offset = record.end
    _validate_record_boundary(archive, offset)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it has no valid chunk framing.

    Some crawlers decode the body but keep the ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    while offset < len(body):
        size_match = _CHUNK_SIZE_LINE_PATTERN.match(body, offset)
        if not size_match:
            return body if body[offset:].strip() else b"".join(chunks)
        if not (size := int(size_match[1], 16)):
            break
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks)


def _find_first_member_offset(
    archive: pa.NativeFile, start: int, end: int
) -> int | None:
    for read_offset in range(start, end, _READ_BYTES):
        data = archive.read_at(
            min(_READ_BYTES, end - read_offset) + len(GZIP_MAGIC) - 1, read_offset
        )
        for candidate in re.finditer(GZIP_MAGIC, data):
            try:
                _validate_record_boundary(archive, read_offset + candidate.start())
            except CorruptArchiveError:
                continue
            return read_offset + candidate.start()
    return None


def _validate_record_boundary(archive: pa.NativeFile, offset: int) -> None:
    """Raise unless valid records run from ``offset`` to EOF or beyond the stored block size limit.

    Reading that far rules out false positives from records embedded in a payload.
    """
    validation_end = min(offset + _MAX_STORED_BLOCK_SIZE + 1, archive.size())
    while offset < validation_end:
        offset = _read_record_at(archive, offset).end


def _read_record_at(archive: pa.NativeFile, start: int) -> Record:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    offset = start
    while not decompressor.eof:
        data = archive.read_at(_READ_BYTES, offset)
        if not data:
            raise CorruptArchiveError(f"the member at byte {start} is cut short")
        offset += len(data)
        try:
            content += decompressor.decompress(data)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no valid gzip member at byte {start}: {error}"
            ) from error
        if (len(content) > 16 or decompressor.eof) and not _VERSION_LINE_PATTERN.match(
            content
        ):
            raise CorruptArchiveError(
                f"the member at byte {start} holds no WARC record"
            )

    header, _, rest = bytes(content).partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    block = rest.removesuffix(BLANK_LINE)
    if fields.get("content-length") != str(len(block)):
        raise CorruptArchiveError(
            f"the member at byte {start} is not one record of its stated length"
        )
    return Record(start, offset - len(decompressor.unused_data), fields, block)
