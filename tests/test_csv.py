"""Tests for reading CSV exports and archives, using synthetic valid and malformed files."""

import csv
import gzip
import io
from itertools import product
from random import Random
from unittest.mock import patch

import pytest

from emberlake.functions import csv_text
from emberlake.functions.cells import NULL_TOKENS
from emberlake.operators.exports import find_rejected_rows
from emberlake.plans.scans import scan_archive
from emberlake.queries import inputs
from emberlake.schema import COLUMNS, HEADER_COLUMNS
from emberlake.session import settings
from emberlake.sources import csv_archive, csv_export
from emberlake.sources.csv_export import read_export, write_export
from emberlake.sources.tables import read_table
from emberlake.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    read_rows,
    rows_of,
    count_returned_and_scanned_rows,
)

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]
SPLIT_SIZES = pytest.mark.parametrize(
    "split_bytes", [10**8, 23], ids=["whole files", "slices"]
)


def read_in_splits(spark, export_dir, split_bytes: int, **options):
    """Read an export, applying the split size to the CSV files but not to derived scratch tables."""
    read_lines = csv_export._lines

    def read_lines_in_splits(*args):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
            return materialize(read_lines(*args))

    with patch.object(csv_export, "_lines", read_lines_in_splits):
        return read_export(spark, str(export_dir), **options)


def parse_reference_csv_files(data_dir: str):
    """Yield each file's ID, header and records, parsed with Python's `csv` module."""
    for file in read_rows(data_dir, "export_files"):
        buffer = io.StringIO(
            file["csv_text"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *records = [line for line in csv.reader(buffer) if line] or [[]]
        yield file["file_id"], header, records


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_archive_scan_matches_python_csv_reader(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result_df = inputs.csv_snapshot_scan(spark, data_dir)
    selected_columns = result_df.columns[1:-1]
    expected = []
    for file_id, header, records in parse_reference_csv_files(data_dir):
        for record in (record for record in records if len(record) <= len(header)):
            values = {
                HEADER_COLUMNS[name]: cell
                for index, (name, cell) in enumerate(zip(header, record))
                if name in HEADER_COLUMNS
                and name not in header[:index]
                and cell not in NULL_TOKENS
            }
            other_fields = "|".join(
                f"{name}={values[name]}"
                for name in sorted(set(values) - set(selected_columns))
            )
            expected.append((file_id, *map(values.get, selected_columns), other_fields))
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_header_report_matches_python_csv_reader(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for file_id, header, _ in parse_reference_csv_files(data_dir):
        for ordinal, name in enumerate(header, start=1):
            status = "mapped" if name in HEADER_COLUMNS else "unmapped"
            expected.append(
                (file_id, ordinal, HEADER_COLUMNS.get(name, name), name, status)
            )
        missing_columns = set(COLUMNS) - set(map(HEADER_COLUMNS.get, header))
        expected += [
            (file_id, None, column, None, "missing") for column in missing_columns
        ]
    assert_same_rows(rows_of(inputs.rename_columns(spark, data_dir)), expected)


def test_archive_flags_overlong_records_and_reads_very_long_cells(spark, tmp_path):
    long_cell = 'a "b",\n' * 200_000
    escaped = long_cell.replace('"', '""')
    (tmp_path / "archive-0042.csv").write_text(f'ID,Address\n1,x,\n2,"{escaped}"\n3\n')
    records_df = csv_archive.split_records(
        csv_archive.read_archive(spark, str(tmp_path))
    )
    assert rows_of(records_df, "file_id", "record_no", "overlong", "id", "address") == [
        (42, 1, True, "1", "x"),
        (42, 2, False, "2", long_cell),
        (42, 3, False, "3", None),
    ]


@SPLIT_SIZES
def test_export_columns_are_mapped_by_per_file_headers(spark, tmp_path, split_bytes):
    export_dir = tmp_path / "an export"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        'ID,City,Notes\n001,"Port, ""Old""\ntown",x\n002\n003,c,x,\n'
    )
    (export_dir / "b 2.csv").write_text(
        "\r\nCity,ID,ID\r\nEast\\,004,no\r\n", "utf-8-sig", newline=""
    )
    (export_dir / "c.csv.gz").write_bytes(
        gzip.compress("ID,zipcode\n005,007\n".encode("utf-8-sig"))
    )
    (export_dir / "d.csv").write_text("ID,City\n")
    export_df = read_in_splits(spark, export_dir, split_bytes)
    assert export_df.columns == ["row_id", *COLUMNS, "overlong", "unclosed"]
    assert rows_of(export_df, "id", "city", "zipcode", "overlong") == [
        ("001", 'Port, "Old"\ntown', None, False),
        ("002", None, None, False),
        ("003", "c", None, True),
        ("004", "East\\", None, False),
        ("005", None, "007", False),
    ]
    assert [key for _, key in rows_of(export_df, "row_id", "id")] == [
        "001",
        "002",
        "003",
        "004",
        "005",
    ]


def test_large_file_is_splittable_inside_quoted_cells(spark, awkward_dir, tmp_path):
    source_df = read_table(spark, awkward_dir, "incident_export")
    write_export(source_df.coalesce(1), f"{tmp_path}/export")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        assert spark.read.text(f"{tmp_path}/export").rdd.getNumPartitions() > 20
        export_df = read_export(spark, f"{tmp_path}/export")
    assert rows_of(export_df) == rows_of(
        source_df.replace("", None).selectExpr("*", "false", "false")
    )


@SPLIT_SIZES
def test_read_export_matches_python_csv_reader(spark, tmp_path, split_bytes):
    rng = Random(0)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", "é", " ", "\\", "\0", '","']
    bodies = [
        '1,5" pipe\n2,b\n3,c\n4,6" pipe\n5,e\n',
        '1,"a\r\nb"\r\n2,"\n\n"\r\n',
        "ID,Address\n1,a",
        # The suffix closes any open quote and is otherwise parsed as literal text.
        *("".join(rng.choices(tokens, k=150)) + 'x"\n' for _ in range(8)),
    ]
    expected = []
    for index, body in enumerate(bodies):
        (tmp_path / f"{index:02d}.csv").write_text(f"ID,Address\r\n{body}", newline="")
        for record in filter(None, csv.reader(io.StringIO(body, newline=""))):
            expected.append(
                (*(cell or None for cell in [*record, ""][:2]), len(record) > 2, False)
            )
    export_df = read_in_splits(spark, tmp_path, split_bytes)
    actual = rows_of(export_df, "row_id", "id", "address", "overlong", "unclosed")
    assert [row[1:] for row in actual] == expected


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    valid_lines = "".join(f"{number},fine\n" for number in range(2, 40))
    (tmp_path / "export.csv").write_text(
        f'ID,City\n1,"stray\n{valid_lines}40,5" wide\n41,"cut\n42,last'
    )
    export_df = read_in_splits(spark, tmp_path, 100, max_record_bytes=200)
    assert rows_of(export_df.selectExpr("int(id)", "unclosed")) == [
        (number, number in (1, 41)) for number in range(1, 43)
    ]


def test_export_without_header_raises(spark, tmp_path):
    (tmp_path / "failed-download.csv").touch()
    with pytest.raises(ValueError, match="header"):
        read_export(spark, str(tmp_path))


def test_overlong_archive_records_are_quarantined_with_file_metadata(
    spark, namespace, tmp_path
):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "old-7.csv").write_text("ID\nkept\ntoo,long\n")
    valid_df = scan_archive(spark, f"{tmp_path}/archive", f"{namespace}.old")
    assert rows_of(valid_df, "id") == [("kept",)]
    quarantine_df = spark.table(f"{namespace}.old_archive_quarantine")
    assert rows_of(quarantine_df) == [(7, "old-7.csv", 2, "too,long")]


def test_parsing_matches_python_csv_reader_for_all_short_lines(spark):
    def parse_reference(line: str) -> list[list[str]]:
        return list(csv.reader([f"{line}\n", "next\n"]))

    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('",é', repeat=length)
    ]
    parsers = csv_text.opens_quote, csv_text.keeps_quote_open, csv_text.cells
    lines_df = make_df(spark, [(line,) for line in lines], "line string")
    parsed_df = lines_df.selectExpr("line", *(parser("line") for parser in parsers))
    for line, opens_quote, keeps_quote_open, cells in parsed_df.collect():
        assert opens_quote == (len(parse_reference(line)) == 1), line
        assert keeps_quote_open == (len(parse_reference(f'"a{line}')) == 1), line
        assert opens_quote or cells == parse_reference(line)[0], line


def test_read_export_scans_materialized_lines_once(spark, tmp_path):
    single_line_records = "".join(f'"{number}","Ash Lane"\n' for number in range(500))
    (tmp_path / "export.csv").write_text(
        f'ID,Address\n{single_line_records}"last","two\nlines"\n'
    )
    returned, scanned = count_returned_and_scanned_rows(
        read_export(spark, str(tmp_path)).select("id", "address")
    )
    assert returned == 501
    assert scanned < 550


def test_find_rejected_rows_avoids_shuffle_for_few_rejections(spark):
    rows = [
        (1, "a", ""),
        (2, "a", ""),
        (3, "a", "box"),
        (4, "b", "box"),
        (5, None, ""),
        (6, "c", ""),
    ]
    rejected_df = find_rejected_rows(
        make_df(spark, rows, "row_id bigint, id string, bad_columns string")
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(rejected_df)
    assert rows_of(rejected_df, "row_id", "reason", "kept_row_id") == [
        (1, "duplicate_id", 2),
        (3, "bad_value", 2),
        (4, "bad_value", None),
        (5, "missing_id", None),
    ]
