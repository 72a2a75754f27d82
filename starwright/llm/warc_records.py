"""Serialize and validate individual WARC records (ISO 28500), and find the next valid record after corruption."""

import io
import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from hashlib import new as new_hash
from typing import BinaryIO

# Records with a larger declared or decompressed size are treated as corrupt, so a bad length cannot exhaust memory.
MAX_RECORD_BYTES = 1 << 29

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_READ_BYTES = 1 << 13


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record with lowercase header names. The payload is the block as stored, minus any HTTP header."""

    headers: Mapping[str, str]
    payload: bytes


@dataclass(frozen=True)
class ArchiveSegment:
    """A byte range with valid `records` or an error (`problem`). Only a multi-record gzip member can have both."""

    start: int
    end: int
    records: tuple[WarcRecord, ...] = ()
    problem: str | None = None


def digest(data: bytes) -> str:
    return f"sha1:{b32encode(new_hash('sha1', data).digest()).decode()}"


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR,
        level,
        wbits=31,
    )


def recover_records(
    archive: BinaryIO, start: int, end: int, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[ArchiveSegment]:
    """Yield ordered, contiguous segments for the records that start in [`start`, `end`) and the gaps between them.

    After a validation failure, scanning resumes at the next byte, looking for a gzip member or version line that passes
    all checks. A corrupt record's length is never trusted, so records that it would skip over are still recovered.
    A member with a valid checksum is scanned the same way, so one corrupt record in it does not discard the others.
    """
    return _scan_segments(_read_segment, archive, start, end, max_bytes)


def _scan_segments(
    read: Callable[[BinaryIO, int, int], ArchiveSegment],
    archive: BinaryIO,
    start: int,
    end: int,
    max_bytes: int,
) -> Iterator[ArchiveSegment]:
    offset, gap_start, problem = start, start, None
    while offset < end:
        try:
            segment = read(archive, offset, max_bytes)
        except CorruptRecordError as error:
            problem, offset = problem or str(error), _find_next_candidate_start(
                archive, offset + 1, end
            )
            continue
        if problem:
            yield ArchiveSegment(gap_start, offset, problem=problem)
        yield segment
        offset = segment.end
        gap_start = segment.end
        problem = None
    if problem:
        yield ArchiveSegment(gap_start, end, problem=problem)


def _find_next_candidate_start(archive: BinaryIO, start: int, end: int) -> int:
    for offset in range(start, end, _READ_BYTES):
        archive.seek(offset)
        if match := _RECORD_START_PATTERN.search(
            archive.read(_READ_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return offset + match.start()
    return end


def _read_segment(archive: BinaryIO, start: int, max_bytes: int) -> ArchiveSegment:
    archive.seek(start)
    if archive.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return _read_uncompressed(archive, start, max_bytes)
    archive.seek(start)
    content = _inflate(archive, max_bytes)
    segments = list(
        _scan_segments(
            _read_uncompressed, io.BytesIO(content), 0, len(content), max_bytes
        )
    )
    records = tuple(record for segment in segments for record in segment.records)
    problem = next((segment.problem for segment in segments if segment.problem), None)
    return ArchiveSegment(start, archive.tell(), records, problem)


def _read_uncompressed(stream: BinaryIO, start: int, max_bytes: int) -> ArchiveSegment:
    stream.seek(start)
    record = _read_record(stream, max_bytes)
    return ArchiveSegment(start, stream.tell(), (record,))


def _inflate(archive: BinaryIO, max_bytes: int) -> bytes:
    """Decompress one gzip member, verify its checksum and size, and leave `archive` positioned at the member's end."""
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        if not (data := archive.read(_READ_BYTES)):
            raise CorruptRecordError("truncated member")
        try:
            content += decompressor.decompress(data)
        except zlib.error as error:
            raise CorruptRecordError("corrupt member") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("oversized member")
    archive.seek(archive.tell() - len(decompressor.unused_data))
    return bytes(content)


def _read_record(stream: BinaryIO, max_bytes: int) -> WarcRecord:
    if not _VERSION_LINE.fullmatch(stream.read(_MAX_START_MARKER_BYTES)):
        raise CorruptRecordError("no version line")
    headers = _read_headers(stream, max_bytes)
    if (
        not re.fullmatch("[0-9]{1,18}", headers["content-length"])
        or int(headers["content-length"]) > max_bytes
    ):
        raise CorruptRecordError("bad length")
    block = stream.read(int(headers["content-length"]))
    if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise CorruptRecordError("bad length")
    payload = (
        block.partition(_RECORD_TERMINATOR)[2]
        if headers.get("content-type", "").startswith("application/http")
        else block
    )
    _check_digest(headers.get("warc-block-digest"), block, "wrong block digest")
    # Revisit, truncated and segmented records do not contain the full payload, so its digest cannot be verified.
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(
            headers.get("warc-payload-digest"), payload, "wrong payload digest"
        )
    return WarcRecord(headers, payload)


def _read_headers(stream: BinaryIO, max_bytes: int) -> dict[str, str]:
    headers, name = {}, None
    while (line := stream.readline(max_bytes).decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        name = name.lower()
        if (
            not colon
            or not line.endswith("\r\n")
            or name in _REQUIRED_HEADERS
            and name in headers
        ):
            raise CorruptRecordError("broken header")
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    if not all(map(headers.get, _REQUIRED_HEADERS)):
        raise CorruptRecordError("missing header")
    return headers


def _check_digest(expected: str | None, data: bytes, error_message: str) -> None:
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = new_hash(algorithm, data).digest()
        if value.rstrip("=") not in (
            b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise CorruptRecordError(error_message)
