"""Parse WARC 1.1 records (ISO 28500) and build them from ARC records."""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

from emberlake.llm.archives.arc import ArcRecord
from emberlake.llm.archives.stream import ArchiveStream

_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_END_OF_HEADERS = re.compile(rb"\n\r?\n")
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;=~"
_MISSING_IP_VALUES = ("0.0.0.0", "0", "-")


class WarcRecord(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    def compressed(self, level: int) -> bytes:
        """Serialize the record as a separate gzip member so that readers can seek to it."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        serialized = b"".join(
            [f"WARC/1.1\r\n{header_lines}\r\n".encode(), self.block, b"\r\n\r\n"]
        )
        return gzip.compress(serialized, level, mtime=0)


def compute_digest(data: bytes) -> str:
    """Return the SHA-256 digest in lowercase hex, prefixed with `sha256:`."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a response into (status line and headers, payload). A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def get_record_identity(record: ArcRecord, file_name: str) -> dict[str, str]:
    """Return a record's `record_id`, `target_uri` and `date`, all deterministic across runs."""
    return {
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file_name}#{record.offset}').urn}>",
        "target_uri": quote(record.url, _URI_SAFE_CHARACTERS),
        "date": f"{record.date.isoformat()}Z",
    }


def from_arc(
    record: ArcRecord, file_name: str, original: Mapping[str, str] | None
) -> WarcRecord:
    """Convert an ARC record to a record for the WARC file `file_name`.

    A version block becomes `warcinfo`, an HTTP capture `response`, and anything else `resource`. If
    `original` identifies a record with the same payload, the capture becomes a `revisit` of it and
    keeps only its HTTP headers.
    """
    identity = get_record_identity(record, file_name)
    if record.is_version_block:
        description = " ".join(record.content.decode(errors="replace").split())
        info_lines = f"format: WARC File Format 1.1\r\nsource: {identity['target_uri']} {description}\r\n"
        warc_type, block = "warcinfo", info_lines.encode()
        extra_fields = {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
    else:
        headers, payload = split_http(record.content)
        warc_type = "response" if headers else "resource"
        block = record.content
        extra_fields = {
            "WARC-Target-URI": identity["target_uri"],
            "WARC-IP-Address": None if record.ip in _MISSING_IP_VALUES else record.ip,
            "WARC-Payload-Digest": compute_digest(payload),
            "WARC-Truncated": "unspecified" if record.truncated else None,
            "ARC-Checksum": record.checksum,
            "Content-Type": (
                _HTTP_RESPONSE_CONTENT_TYPE
                if headers
                else " ".join(record.content_type.split())
            ),
        }
        if original:
            warc_type, block = "revisit", headers
            extra_fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
            extra_fields["WARC-Refers-To"] = original["record_id"]
            extra_fields["WARC-Refers-To-Target-URI"] = original["target_uri"]
            extra_fields["WARC-Refers-To-Date"] = original["date"]
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": identity["record_id"],
        "WARC-Date": identity["date"],
    }
    fields |= {name: value for name, value in extra_fields.items() if value is not None}
    return WarcRecord({**fields, "WARC-Block-Digest": compute_digest(block)}, block)


def read_warc(stream: ArchiveStream) -> Iterator[WarcRecord]:
    """Yield a file's records with lowercased field names, skipping any lines between records."""
    while line := stream.line():
        if not line.startswith(b"WARC/"):
            continue
        fields, name = {}, ""
        while (line := stream.line().decode(errors="replace")).strip():
            if line[0] in " \t" and name:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        length = fields.get("content-length", "")
        yield WarcRecord(
            fields, stream.take(int(length)) if length.isdecimal() else b""
        )
