"""Parser for legacy ARC files: a version block, then captures with a header line and payload."""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from emberlake.llm.archives.stream import ArchiveStream

UNKNOWN_DATE = datetime(1970, 1, 1)

# Old crawlers wrote spaces in URLs and content types, so the pattern anchors on the date field.
_COMMON_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>[0-9]{8,14}) (?P<content_type>\S.{0,200}?)"
)
_V2_FIELDS = r"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:[0-9]+|-) \S+"
_LENGTH_FIELD = r"(?P<length>[0-9]{1,18})\r?\n"
_HEADER_PATTERNS = {
    b"1": re.compile(f"{_COMMON_FIELDS} {_LENGTH_FIELD}"),
    b"2": re.compile(f"{_COMMON_FIELDS} {_V2_FIELDS} {_LENGTH_FIELD}"),
}
_VERSION_BLOCK_PREFIX = "filedesc:"


class ArcRecord(NamedTuple):
    """A capture or version block, located at `offset` in the uncompressed file.

    `checksum` is only set in version 2. `truncated` means the content is shorter than declared.
    """

    offset: int
    url: str
    ip: str
    date: datetime
    content_type: str
    checksum: str | None
    content: bytes
    truncated: bool

    @property
    def is_version_block(self) -> bool:
        """Whether this record holds file metadata rather than crawled content."""
        return self.url.startswith(_VERSION_BLOCK_PREFIX)


def read_arc(stream: ArchiveStream) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file, parsing headers according to the latest version block.

    Defaults to version 1. A malformed header line is skipped and marks the stream as damaged, and
    parsing resumes at the next capture. An invalid date falls back to the previous record's date.
    """
    version, date = b"1", UNKNOWN_DATE
    while True:
        offset = stream.offset
        line = stream.line().decode(errors="backslashreplace")
        if not line:
            return
        # Parse a version block's own header with the v1 pattern, which matches both versions.
        header = _HEADER_PATTERNS[
            b"1" if line.startswith(_VERSION_BLOCK_PREFIX) else version
        ].fullmatch(line)
        if not header:
            stream.damaged |= not line.isspace()
            continue
        fields = header.groupdict()
        length = int(header["length"])
        content = stream.take(length)
        date = _parse_date(fields["date"]) or date
        checksum = fields.get("checksum", "-")
        record = ArcRecord(
            offset,
            fields["url"],
            fields["ip"],
            date,
            fields["content_type"],
            None if checksum == "-" else checksum,
            content,
            len(content) < length,
        )
        if record.is_version_block:
            version = content.partition(b" ")[0]
            if version not in _HEADER_PATTERNS:
                stream.damaged = True
                return
        yield record


def _parse_date(digits: str) -> datetime | None:
    padded = digits.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{padded[:8]}T{padded[8:]}")
    except ValueError:
        return None
