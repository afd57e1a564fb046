"""Reader for versions 1 and 2 of the ARC format used by early web crawls.

A file is a sequence of records, each with a header line, content of the declared length and a
newline. The leading `filedesc://` record declares the version of the headers that follow.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

# Header fields by version. URLs and content types in old files may contain spaces, so parsing
# relies on the fixed-format fields instead of splitting on whitespace.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_V2_FIELDS_PATTERN = r"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<filename>\S+)"
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS_PATTERN} (?P<length>\d{{1,18}})", re.ASCII),
    2: re.compile(
        rf"{_COMMON_FIELDS_PATTERN} {_V2_FIELDS_PATTERN} (?P<length>\d{{1,18}})",
        re.ASCII,
    ),
}
_READ_BYTES = 1 << 20


class ArcRecord(NamedTuple):
    """An ARC record starting at byte `offset` of the uncompressed file.

    `date` is None if the header date is invalid. `truncated` is True if the file ends mid-record.
    """

    offset: int
    version: int
    url: str
    ip: str
    date: datetime | None
    content_type: str
    content: bytes
    truncated: bool


class CorruptRegion(NamedTuple):
    """Bytes starting at `offset` that could not be parsed as a record."""

    offset: int
    problem: str


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRegion]:
    """Yield a file's records and corrupt regions, resuming at the next header after corruption."""
    offset = 0
    version = None
    in_corrupt_region = False
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        text = line.decode(errors="backslashreplace").rstrip("\r\n")
        if not text:
            continue
        # Try both versions before the first version block and for a version block's own header.
        is_version_block = text.startswith("filedesc://")
        versions = [version] if version and not is_version_block else [2, 1]
        matches = ((v, _HEADER_PATTERNS[v].fullmatch(text)) for v in versions)
        record_version, fields = next(
            (match for match in matches if match[1]), (None, None)
        )
        if not fields:
            if not in_corrupt_region:
                yield CorruptRegion(start, "not a header line")
            in_corrupt_region = True
            continue
        declared_length = int(fields["length"])
        content = read_up_to(stream, declared_length)
        offset = offset + len(content)
        in_corrupt_region = False
        if is_version_block:
            record_version = version = (
                int(content[:1]) if content[:2] in (b"1 ", b"2 ") else record_version
            )
        url, ip, date, content_type = fields.group("url", "ip", "date", "content_type")
        truncated = len(content) < declared_length
        yield ArcRecord(
            start,
            record_version,
            url,
            ip,
            _parse_date(date),
            content_type,
            content,
            truncated,
        )


def read_up_to(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read up to `n_bytes` in chunks, so a corrupt length cannot preallocate a huge buffer."""
    chunks = []
    while n_bytes and (chunk := stream.read(min(n_bytes, _READ_BYTES))):
        chunks.append(chunk)
        n_bytes -= len(chunk)
    return b"".join(chunks)


def _parse_date(digits: str) -> datetime | None:
    """Parse YYYYMMDDhhmmss as UTC. Some crawlers omitted trailing fields or added milliseconds."""
    digits = digits.ljust(14, "0")
    fields = [digits[:4], *(digits[start : start + 2] for start in range(4, 14, 2))]
    try:
        return datetime(*map(int, fields), tzinfo=UTC)
    except ValueError:
        return None
