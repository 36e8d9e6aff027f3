"""Tests for ARC and WARC archives. All crawls are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberlake.llm.archives import warc
from emberlake.llm.archives.arc import read_arc
from emberlake.llm.archives.convert import (
    convert_to_warc,
    read_archive_files,
    read_warc_records,
)
from emberlake.llm.archives.stream import ArchiveStream
from tests.llm.corpus import table, with_clashing_columns
from tests.support import rows_of

FILE_SCHEMA = "name string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def make_arc_record(
    url: str, content: bytes, version: int = 1, date: str = "19961104142103"
) -> bytes:
    v2_fields = " 200 fac069 - 209 test.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version: int = 1) -> bytes:
    return make_arc_record(
        "filedesc://test.arc", f"{version} 0 Test\nURL IP-address\n".encode(), version
    )


@given(st.lists(st.binary(max_size=200)), st.sampled_from((1, 2)), st.booleans())
def test_arc_to_warc_conversion_preserves_payloads(payloads, version, compressed):
    payloads = [
        *payloads,
        b"\n" + make_arc_record("http://inner.example/", b"WARC/1.1\r\n\r\n"),
    ]
    records = [
        make_arc_record("http://a.example/a b", HTTP_HEADER + payload, version)
        for payload in payloads
    ]
    records = [make_version_block(version), *records]
    stream = ArchiveStream(
        b"".join(map(gzip.compress, records) if compressed else records)
    )
    converted = [
        warc.from_arc(arc_record, "new.warc.gz", None).compressed(1)
        for arc_record in read_arc(stream)
    ]
    warcinfo, *responses = warc.read_warc(ArchiveStream(b"".join(converted)))
    assert not stream.damaged and warcinfo.fields["warc-type"] == "warcinfo"
    assert [warc.split_http(record.block)[1] for record in responses] == payloads
    assert len({record.fields["warc-record-id"] for record in responses}) == len(
        payloads
    )


def test_converted_record_matches_expected_bytes():
    _, arc_record = read_arc(
        ArchiveStream(
            make_version_block(2)
            + make_arc_record("http://a.example/a b", HTTP_HEADER + b"hi", 2)
        )
    )
    warc_record = warc.from_arc(arc_record, "new.warc.gz", None)
    assert zlib.decompress(warc_record.compressed(1), wbits=31).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\n"
        f"WARC-Record-ID: <urn:uuid:{warc_record.fields['WARC-Record-ID'][10:46]}>\r\n"
        "WARC-Date: 1996-11-04T14:21:03Z\r\n"
        "WARC-Target-URI: http://a.example/a%20b\r\n"
        "WARC-IP-Address: 192.0.2.7\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'hi').hexdigest()}\r\n"
        "ARC-Checksum: fac069\r\n"
        "Content-Type: application/http;msgtype=response\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(HTTP_HEADER + b'hi').hexdigest()}\r\n"
        f"Content-Length: 35\r\n\r\n{HTTP_HEADER.decode()}hi\r\n\r\n"
    )


@pytest.mark.parametrize(
    "content, expected",
    [
        (
            make_arc_record("dns:a", b"one")
            + b"\xff no header\n"
            + make_arc_record("dns:b", b"two"),
            [b"one", b"two"],
        ),
        (
            make_arc_record("dns:a", b"one")
            + make_arc_record("dns:b", b"cut off")[:-5],
            [b"one", b"cut"],
        ),
        (
            gzip.compress(make_arc_record("dns:a", b"one")) + b"\x1f\x8b broken",
            [b"one"],
        ),
        (b"dns:a 0 19961104142103 text/dns 999999999999999999\nshort", [b"short"]),
        (make_version_block(3) + make_arc_record("dns:a", b"one"), []),
    ],
    ids=["stray line", "cut off", "broken gzip", "false length", "unknown version"],
)
def test_flags_corruption_and_reads_recoverable_records(content, expected):
    stream = ArchiveStream(content)
    assert [
        record.content for record in read_arc(stream)
    ] == expected and stream.damaged


def test_duplicates_across_files_become_revisits_of_earliest_capture(spark, tmp_path):
    large = b"x" * 100
    small = b"y" * 99
    huge = bytes(range(256)) * 40_000
    late_records = [
        make_arc_record("http://late/", HTTP_HEADER + large),
        make_arc_record("http://small/1", HTTP_HEADER + small),
    ]
    late_records += [
        make_arc_record("dns:late", large, date="19961399000000"),
        make_arc_record("http://huge/", HTTP_HEADER + huge),
    ]
    early_records = [
        make_arc_record("http://early/", HTTP_HEADER + large, 2, "199501010000")
    ]
    early_records += [
        make_arc_record("http://small/2", HTTP_HEADER + small, 2),
        make_arc_record("http://blank/", HTTP_HEADER, 2),
    ]
    duplicate_file = ("same.arc", make_version_block() + b"".join(late_records))
    rows = [
        duplicate_file,
        duplicate_file,
        ("same.arc", gzip.compress(make_version_block(2) + b"".join(early_records))),
    ]
    rows += [(None, b"rubbish\n"), ("none.arc", None), ("../empty.arc", b"")]
    files_df = with_clashing_columns(table(spark, rows, FILE_SCHEMA))

    report_df = convert_to_warc(files_df, str(tmp_path))
    assert rows_of(report_df, "captures", "revisits", "damaged") == [
        (0, 0, False),
        (0, 0, True),
        (3, 0, False),
        (4, 1, False),
    ]
    records = read_warc_records(
        read_archive_files(spark, str(tmp_path), "warc")
    ).collect()
    records_by_uri = {
        row.target_uri: row for row in records if row.record_type != "warcinfo"
    }
    assert len(records) == 9 and all(row.intact for row in records)
    assert {
        uri: (row.record_type, row.payload) for uri, row in records_by_uri.items()
    } == {
        "http://early/": ("response", large),
        "http://late/": ("revisit", b""),
        "http://small/1": ("response", small),
        "http://small/2": ("response", small),
        "http://blank/": ("response", b""),
        "http://huge/": ("response", huge),
        "dns:late": ("resource", large),
    }
    assert (
        records_by_uri["http://late/"].refers_to
        == records_by_uri["http://early/"].record_id
    )
    assert records_by_uri["dns:late"].date == "1996-11-04T14:21:03Z"

    first_run_output = {path: path.read_bytes() for path in tmp_path.iterdir()}
    convert_to_warc(files_df.repartition(2), str(tmp_path))
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == first_run_output


def test_detects_modified_block_and_handles_empty_input(spark, tmp_path):
    (arc_record,) = read_arc(
        ArchiveStream(make_arc_record("http://a/", HTTP_HEADER + b"right"))
    )
    warc_bytes = gzip.decompress(
        warc.from_arc(arc_record, "a.warc", None).compressed(1)
    )
    files = [
        ("a", warc_bytes),
        ("b", warc_bytes.replace(b"right", b"wrong")),
        ("c", None),
    ]
    records_df = read_warc_records(table(spark, files, FILE_SCHEMA))
    assert rows_of(records_df, "name", "intact") == [("a", True), ("b", False)]
    assert convert_to_warc(table(spark, [], FILE_SCHEMA), str(tmp_path)).count() == 0
    assert (
        read_warc_records(read_archive_files(spark, str(tmp_path), "warc")).count() == 0
    )
