"""WARC record (ISO 28500) serialization and parsing, with a file scanner that tolerates corruption."""

import base64
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from itertools import chain
from tempfile import SpooledTemporaryFile
from typing import BinaryIO, NamedTuple

from rowtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = zlib.MAX_WBITS | 16
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
# Reject control characters so that a gzip member after a spurious version line is not consumed as headers.
HEADER_LINE = re.compile(rb"(?:[\w!#$%&'*+.^`|~-]+:|[ \t])[^\x00-\x08\x0a-\x1f]*\r\n")
MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
TRUNCATED_MEMBER_ERROR = "gzip member is cut short"
CHUNK_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 22
# A gzip member whose decompressed size exceeds this spills to a temporary file.
IN_MEMORY_BYTES = 1 << 25


class Record(NamedTuple):
    """A record with lowercase header names. ``offset`` and ``length`` locate it, or its gzip member, in the file."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, or its enclosing gzip member. ``damage`` is the first validation error."""

    offset: int
    length: int
    damage: str


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset fail validation."""


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    all_headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE, level, GZIP_WBITS
    )


def scan(
    file: BinaryIO, max_record_bytes: int, start: int = 0, stop: int = sys.maxsize
) -> Iterator[Record | Gap]:
    """Yield records and gaps that together cover every byte of a seekable plain or gzipped file.

    After a validation failure, scanning resumes at the next possible start of a gzip member or version line.
    Unverified lengths are never trusted, so a truncated record does not cause the next record to be skipped.

    The same search runs inside gzip members of any size, whose records and gaps all report the member's offset and
    length. Records recovered from a member that fails to decompress have length zero, and the member is also reported
    as a gap.

    Scanning a byte range yields every record that starts in it, in full, along with any gap that follows the record.
    """
    size = file.seek(0, io.SEEK_END)
    offset = start
    pending_gap = None
    emit_gaps = start == 0
    recovered_hashes = set()
    recovered_end = 0
    while offset < (limit := size if emit_gaps else min(size, stop)):
        with SpooledTemporaryFile(IN_MEMORY_BYTES) as decompressed:
            try:
                entries, end, gzip_error = _read_at(
                    file, offset, max_record_bytes, decompressed
                )
                # Deduplicate: if a corrupt member is stored uncompressed, the search finds its recovered records again.
                if offset < recovered_end and not decompressed.tell():
                    entries = _require_record(
                        entry
                        for entry in entries
                        if _record_hash(entry) not in recovered_hashes
                    )
            except CorruptRecordError as error:
                if emit_gaps:
                    pending_gap = pending_gap or Gap(offset, 0, str(error))
                offset = _find_next_start(file, offset + 1, limit)
                continue
            if pending_gap:
                yield pending_gap._replace(length=offset - pending_gap.offset)
            if offset >= stop:
                return
            for entry in entries:
                if gzip_error:
                    recovered_hashes.add(_record_hash(entry))
                yield entry
        if gzip_error:
            pending_gap = Gap(offset, 0, gzip_error)
            recovered_end = end
            offset = _find_next_start(file, offset + 1, size)
            emit_gaps = True
        else:
            offset, pending_gap, emit_gaps = end, None, True
    if pending_gap:
        yield pending_gap._replace(length=size - pending_gap.offset)


def _record_hash(entry: Record | Gap) -> int | None:
    return (
        hash((*entry.headers.items(), entry.block))
        if isinstance(entry, Record)
        else None
    )


def _find_next_start(
    file: BinaryIO, offset: int, limit: int, pattern: re.Pattern = RECORD_START
) -> int:
    for chunk_start in range(offset, limit, CHUNK_BYTES):
        file.seek(chunk_start)
        if match := pattern.search(file.read(CHUNK_BYTES + MAX_START_MARKER_BYTES)):
            return chunk_start + match.start()
    return limit


def _read_at(
    file: BinaryIO, offset: int, max_bytes: int, decompressed: BinaryIO
) -> tuple[Iterator[Record | Gap], int, str | None]:
    """Read the record or gzip member at an offset, returning its entries, the offset reached and any gzip error."""
    file.seek(offset)
    is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(offset)
    if not is_gzip:
        record = _read_record(file, max_bytes)
        return iter([Record(offset, file.tell() - offset, *record)]), file.tell(), None
    gzip_error = _inflate_member(file, decompressed)
    end = file.tell()
    entries = _read_member_entries(
        decompressed, max_bytes, offset, 0 if gzip_error else end - offset
    )
    return (
        _require_record(
            (
                _recover_records(entries, decompressed, gzip_error)
                if gzip_error
                else entries
            ),
            gzip_error,
        ),
        end,
        gzip_error,
    )


def _inflate_member(file: BinaryIO, decompressed: BinaryIO) -> str | None:
    """Write as much of a gzip member as possible to ``decompressed``. Return an error message, or None on success."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof:
        if not (chunk := file.read(CHUNK_BYTES)):
            return TRUNCATED_MEMBER_ERROR
        checkpoint = decompressor.copy()
        try:
            decompressed.write(decompressor.decompress(chunk))
        except zlib.error:
            with suppress(zlib.error):
                for index in range(len(chunk)):
                    decompressed.write(checkpoint.decompress(chunk[index : index + 1]))
            return "gzip member is corrupt"
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return None


def _read_member_entries(
    decompressed: BinaryIO, max_bytes: int, offset: int, length: int
) -> Iterator[Record | Gap]:
    size = decompressed.seek(0, io.SEEK_END)
    position = 0
    in_gap = False
    while position < size:
        decompressed.seek(position)
        try:
            record = _read_record(decompressed, max_bytes)
        except CorruptRecordError as error:
            if not in_gap:
                yield Gap(offset, length, str(error))
            position, in_gap = (
                _find_next_start(decompressed, position + 1, size, VERSION_LINE),
                True,
            )
        else:
            position, in_gap = decompressed.tell(), False
            yield Record(offset, length, *record)


def _recover_records(
    entries: Iterator[Record | Gap], decompressed: BinaryIO, gzip_error: str
) -> Iterator[Record]:
    """Yield the records that can be trusted without a valid gzip checksum.

    A record needs an adjacent entry in its member, and a block digest unless the member is merely truncated. A member's
    only record is therefore never recovered after a checksum failure, as the corruption may be in its headers.
    """
    for index, entry in enumerate(entries):
        if isinstance(entry, Record):
            has_digest = (
                entry.headers.get("warc-block-digest", "").lower().partition(":")[0]
                in DIGEST_ALGORITHMS
            )
            has_adjacent_entry = index or VERSION_LINE.fullmatch(
                decompressed.read(MAX_START_MARKER_BYTES)
            )
            if has_adjacent_entry and (
                has_digest or gzip_error == TRUNCATED_MEMBER_ERROR
            ):
                yield entry


def _require_record(
    entries: Iterator[Record | Gap], error_message: str | None = None
) -> Iterator[Record | Gap]:
    """Return the same entries, or raise ``CorruptRecordError`` if none of them is a record."""
    gaps = []
    for entry in entries:
        if isinstance(entry, Record):
            return chain(gaps, [entry], entries)
        gaps.append(entry)
    raise CorruptRecordError(
        error_message or (gaps[0].damage if gaps else "no version line")
    )


def _read_record(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], bytes]:
    if not VERSION_LINE.fullmatch(stream.read(MAX_START_MARKER_BYTES)):
        raise CorruptRecordError("no version line")
    headers = _read_headers(stream)
    if (
        not re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        or "warc-type" not in headers
    ):
        raise CorruptRecordError("a required header is missing")
    if int(headers["content-length"]) > max_bytes:
        raise CorruptRecordError("record is too large")
    block = stream.read(int(headers["content-length"]))
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("record does not end at its length")
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise CorruptRecordError("block digest differs")
    return headers, block


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        is_folded = text.startswith((" ", "\t"))
        if not HEADER_LINE.fullmatch(line) or (is_folded and not name):
            raise CorruptRecordError("headers are malformed")
        if is_folded:
            headers[name] += f" {text.strip()}"
            continue
        name, _, value = text.partition(":")
        name = name.lower()
        if name == "warc-type" and name in headers:
            raise CorruptRecordError("headers run into those of the next record")
        headers[name] = value.strip()
    return headers


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check a block against a hex or Base32 digest. Return True if the digest is absent or its algorithm is unknown."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
