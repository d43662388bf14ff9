"""The WARC binary format (ISO 28500): encode records and recover all valid records from a corrupt file."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

MAX_HEADER_BYTES = 1 << 20

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HEADER_FIELD_PATTERN = re.compile(r"([\w.-]+):(.*)", re.DOTALL)
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_CHUNK_BYTES = 1 << 14

# Header fields that the standard requires in every record, and those it allows to repeat.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REPEATABLE_HEADERS = ("warc-concurrent-to", "warc-protocol")


class Record(NamedTuple):
    """A valid record with its byte range in the file, or that of its gzip member. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range outside any valid record, with the validation error raised at its start."""

    offset: int
    length: int
    problem: str


class CorruptRecordError(ValueError):
    """Raised when a record fails validation."""


class BufferedFileView:
    """A sliceable view of a random-access file that buffers one window in memory."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = 1 << 22) -> None:
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._start, self._window = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, end, _ = byte_range.indices(self._size)
        if start < self._start or end > self._start + len(self._window):
            self._start, self._window = start, self._file.read_at(
                max(end - start, self._window_bytes), start
            )
        return self._window[start - self._start : end - self._start]


def sha1_base32(content: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record with its non-null headers, length and digest, gzipped unless `gzip_level` is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _DOUBLE_CRLF])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def scan_records(
    source: bytes | BufferedFileView,
    max_bytes: int,
    start: int = 0,
    end: int | None = None,
    members: bool = True,
) -> Iterator[Record | Gap]:
    """Yield the valid records in a file and the gaps between them, which together cover every byte.

    After a validation failure, scanning resumes at the next gzip magic number or WARC version line, since the
    corrupt record's declared length cannot be trusted. `max_bytes` limits the size of a record and of a
    decompressed gzip member. Only records that begin in `[start, end)` are read; the last may extend past `end`.
    """
    offset, gap = start, None
    end = len(source) if end is None else end
    while offset < end:
        try:
            is_gzip = (
                members and source[offset : offset + len(_GZIP_MAGIC)] == _GZIP_MAGIC
            )
            entries = (
                _parse_gzip_member(source, offset, max_bytes)
                if is_gzip
                else [_parse_record(source, offset, max_bytes)]
            )
        except CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(source, offset + 1, end)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap = offset + entries[0].length, None
    if gap:
        yield gap._replace(length=offset - gap.offset)


def _find_next_record_start(
    source: bytes | BufferedFileView, offset: int, end: int
) -> int:
    overlap = len(b"WARC/1.1\r\n")
    for start in range(offset, end, _CHUNK_BYTES):
        if match := _RECORD_START_PATTERN.search(
            source[start : start + _CHUNK_BYTES + overlap]
        ):
            return min(start + match.start(), end)
    return end


def _parse_gzip_member(
    source: bytes | BufferedFileView, offset: int, max_bytes: int
) -> list[Record | Gap]:
    """Parse the entries in a gzip member, usually one record. Each gets the member's offset and length."""
    decompressor, parts, size, end = zlib.decompressobj(_GZIP_WBITS), [], 0, offset
    while not decompressor.eof:
        if not (chunk := source[end : end + _CHUNK_BYTES]):
            raise CorruptRecordError("gzip member is cut off")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise CorruptRecordError("gzip member is corrupt") from None
        size, end = size + len(parts[-1]), end + len(chunk) - len(
            decompressor.unused_data
        )
        if size > max_bytes:
            raise CorruptRecordError("gzip member is too large")
    if not size:
        raise CorruptRecordError("gzip member is empty")
    entries = scan_records(b"".join(parts), max_bytes, members=False)
    return [entry._replace(offset=offset, length=end - offset) for entry in entries]


def _parse_record(
    source: bytes | BufferedFileView, offset: int, max_bytes: int
) -> Record:
    headers, start = _parse_headers(source, offset)
    end = start + int(headers["content-length"])
    if source[end : end + len(_DOUBLE_CRLF)] != _DOUBLE_CRLF:
        raise CorruptRecordError("block does not end at its length")
    if end - offset > max_bytes:
        raise CorruptRecordError("record is too large")
    payload = block = source[start:end]
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_DOUBLE_CRLF)[2]
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif "warc-payload-digest" in headers and headers["warc-type"] != "revisit":
        _check_digest(headers["warc-payload-digest"], payload)
    return Record(offset, end + len(_DOUBLE_CRLF) - offset, headers, payload)


def _parse_headers(
    source: bytes | BufferedFileView, offset: int
) -> tuple[dict[str, str], int]:
    """Return the header fields of the record at `offset` and the start offset of its content block."""
    buffer = source[offset : offset + _CHUNK_BYTES]
    if not _VERSION_LINE.match(buffer):
        raise CorruptRecordError("no version line")
    if _DOUBLE_CRLF not in buffer:
        buffer = source[offset : offset + MAX_HEADER_BYTES]
    if (length := buffer.find(_DOUBLE_CRLF)) < 0:
        raise CorruptRecordError("header does not end")
    headers = {}
    for line in _HEADER_FOLD_PATTERN.sub(
        " ", buffer[:length].decode(errors="replace")
    ).split("\r\n")[1:]:
        field = _HEADER_FIELD_PATTERN.fullmatch(line)
        # A truncated header runs into the next record's header, which shows up as duplicate fields.
        if not field or (
            (name := field[1].lower()) in headers and name not in _REPEATABLE_HEADERS
        ):
            raise CorruptRecordError("header is malformed")
        headers[name] = field[2].strip(" \t")
    if not all(
        map(headers.get, _REQUIRED_HEADERS)
    ) or not _CONTENT_LENGTH_PATTERN.fullmatch(headers["content-length"]):
        raise CorruptRecordError("header lacks a mandatory field")
    return headers, offset + length + len(_DOUBLE_CRLF)


def _check_digest(expected_digest: str, content: bytes) -> None:
    """Verify `content` against an `algorithm:value` digest in base32 or hex. Unknown algorithms are skipped."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("digest does not match")
