"""Encode and parse WARC records (ISO 28500), and scan archives that may be corrupt."""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE)
_FIELD_LINE = re.compile(r"[!#-'*+.0-9A-Z^-z|~-]+:[^\x00-\x08\x0a-\x1f]*")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}

_MAX_HEADER_BYTES = 1 << 22
_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A validated WARC record. Field names are lowercase."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block, without the HTTP headers if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


class Segment(NamedTuple):
    """A byte range of an archive: a valid record, or corrupt data with the first error found."""

    offset: int
    length: int
    record: Record | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


def labelled_digest(content: bytes) -> str:
    """Return the SHA-256 digest in WARC's `algorithm:value` format."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def encode_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialise a record with its length and block digest, optionally as its own gzip member."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not compress:
        return record
    compressor = zlib.compressobj(4, wbits=31)
    return compressor.compress(record) + compressor.flush()


def scan_archive(
    file: BinaryIO, max_record_bytes: int, start: int = 0, stop: float = math.inf
) -> Iterator[Segment]:
    """Yield the valid records and corrupt byte ranges of a seekable archive, in order.

    Records may be uncompressed or in gzip members. After a validation failure the scan resumes at
    the next gzip header or version line that begins a valid record, so the segments cover the
    whole file. Records in the same member share its offset and length. The scan begins at `start`
    and ends before the first record that begins at or after `stop`.
    """
    size = file.seek(0, 2)
    offset, corrupt_start, problem = start, start, None
    while offset < size:
        try:
            records, end = _read_records_at(file, offset, size, max_record_bytes)
        except _CorruptRecordError as error:
            problem = problem or str(error)
            offset = _find_next_record_offset(file, offset + 1, size)
            continue
        if problem:
            yield Segment(corrupt_start, offset - corrupt_start, problem=problem)
        if offset >= stop:
            return
        yield from (Segment(offset, end - offset, record) for record in records)
        offset, corrupt_start, problem = end, end, None
    if problem:
        yield Segment(corrupt_start, size - corrupt_start, problem=problem)


def _read_at(file: BinaryIO, offset: int, n_bytes: int) -> bytes:
    file.seek(offset)
    return file.read(n_bytes)


def _find_next_record_offset(file: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _CHUNK_BYTES):
        if match := _RECORD_START.search(
            _read_at(file, start, _CHUNK_BYTES + len(_VERSION_LINE))
        ):
            return start + match.start()
    return size


def _read_records_at(
    file: BinaryIO, offset: int, size: int, limit: int
) -> tuple[list[Record], int]:
    """Read one uncompressed record or gzip member and return the records and the end offset."""
    if _read_at(file, offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        record, end = _read_record(file, offset, size, limit)
        return [record], end
    content, end = _decompress_gzip_member(file, offset, limit)
    member = BytesIO(content)
    records = []
    member_offset = 0
    while member_offset < len(content) or not records:
        record, member_offset = _read_record(member, member_offset, len(content), limit)
        records.append(record)
    return records, end


def _decompress_gzip_member(
    file: BinaryIO, offset: int, limit: int
) -> tuple[bytes, int]:
    """Return a gzip member's content and end offset, verifying its CRC and length."""
    file.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := file.read(_CHUNK_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(content) > limit:
            raise _CorruptRecordError("record too large")
    return bytes(content), file.tell() - len(decompressor.unused_data)


def _read_record(
    file: BinaryIO, offset: int, size: int, limit: int
) -> tuple[Record, int]:
    buffer = _read_at(file, offset, _CHUNK_BYTES)
    if not re.match(_VERSION_LINE, buffer):
        raise _CorruptRecordError("no version line")
    if _BLANK_LINE not in buffer:
        buffer = _read_at(file, offset, _MAX_HEADER_BYTES)
    header, terminator, _ = buffer.partition(_BLANK_LINE)
    if not terminator:
        raise _CorruptRecordError("header without end")
    fields = _parse_fields(header.decode(errors="replace"))
    start = offset + len(header) + len(terminator)
    length = int(fields["content-length"])
    end = start + length + len(_BLANK_LINE)
    if end > size or _read_at(file, start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not end at its length")
    if length > limit:
        raise _CorruptRecordError("record too large")
    block = _read_at(file, start, length)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("block digest mismatch")
    return Record(fields, block), end


def _parse_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")[1:]:
        name, _, value = line.partition(":")
        # A truncated header runs into the next record, producing gzip bytes or duplicate fields.
        is_duplicate = name.lower() in fields and name.lower() in _REQUIRED_FIELDS
        if is_duplicate or not _FIELD_LINE.fullmatch(line):
            raise _CorruptRecordError("malformed header")
        fields[name.lower()] = value.strip()
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("required field missing")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")
    return fields


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check the block against a hex or Base32 digest. Unknown algorithms pass unverified."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
