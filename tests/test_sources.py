"""Tests for paginated extracts and the database copy. Pages come from files, so no port is opened."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from emberlake.operators.checks import CheckFailed
from emberlake.plans.daily_load import load_day
from emberlake.plans.extract import deliver_batch, extract_pages
from emberlake.plans.history import get_history_table
from emberlake.sources.feed import list_batch_dates, read_batches
from emberlake.sources.paged import TableSource, UrlSource
from emberlake.sources.tables import read_table
from emberlake.storage.scratch import ScratchSpace
from tests.support import make_df, get_physical_plan, rows_of

DAY = date(2025, 6, 1)


def test_extract_and_load_round_trip_preserves_rows(
    spark, namespace, awkward_dir, tmp_path
):
    incidents_df = read_table(spark, awkward_dir, "incidents")
    extract = extract_pages(
        spark, TableSource(incidents_df), f"{tmp_path}/pages", DAY, page_size=7
    )
    pages = [json.loads(path.read_text()) for path in Path(extract.folder).iterdir()]
    assert sorted(map(len, pages))[1:] == [7] * (extract.fetched_pages - 1)
    assert deliver_batch(spark, extract, f"{tmp_path}/feed", DAY)
    assert not deliver_batch(spark, extract, f"{tmp_path}/feed", DAY)

    load_day(spark, f"{tmp_path}/feed", f"{namespace}.incidents", DAY)
    changed_df = incidents_df.filter("data_as_of >= TIMESTAMP_NTZ'2025-05-30'")
    assert rows_of(spark.table(f"{namespace}.incidents")) == rows_of(changed_df)
    assert extract.total_records == changed_df.count() > 20


def test_empty_extract_delivers_empty_batch(spark, empty_dir, tmp_path):
    source = TableSource(read_table(spark, empty_dir, "incidents"))
    extract = extract_pages(spark, source, f"{tmp_path}/pages", DAY)
    assert deliver_batch(spark, extract, f"{tmp_path}/feed", DAY)
    assert read_batches(spark, f"{tmp_path}/feed", [DAY]).isEmpty()


def test_table_source_does_not_broadcast_pages(spark):
    updated_at = datetime(2025, 6, 1)
    df = make_df(
        spark,
        [(key, updated_at) for key in "edcba"],
        "id string, data_as_of timestamp_ntz",
    )
    offsets_df = spark.range(2, 8, 2).toDF("page_offset")
    with ScratchSpace(spark) as scratch:
        pages_df = TableSource(df).select(updated_at, scratch).fetch(offsets_df, 2)
        # Only the requested offsets may be broadcast, for the semi join that selects their records.
        broadcast_joins = [
            line
            for line in get_physical_plan(pages_df).splitlines()
            if "BroadcastHashJoin" in line
        ]
        assert all("LeftSemi" in line for line in broadcast_joins)
        page_ids = {
            offset: [record["id"] for record in json.loads(text)]
            for offset, text in pages_df.collect()
        }
    assert page_ids == {2: ["c", "d"], 4: ["e"], 6: []}


@pytest.fixture
def served(tmp_path):
    """Return a file-backed URL source of five records and its directory, with the last page missing."""
    source_dir = tmp_path / datetime(2025, 5, 30).isoformat(timespec="microseconds")
    source_dir.mkdir()
    (source_dir / "count").write_text('[{"count": "5"}]')
    (source_dir / "2-from-0").write_text('[{"id": "a"}, {"id": "b"}]')
    (source_dir / "2-from-2").write_text('[{"id": "c"}, {"id": "d"}]')
    base_url = f"file://{tmp_path}/{{cutoff}}"
    return (
        UrlSource(
            f"{base_url}/count", f"{base_url}/{{limit}}-from-{{offset}}", connections=1
        ),
        source_dir,
    )


def test_resumed_extract_fetches_only_missing_pages(spark, served, tmp_path):
    source, source_dir = served
    with pytest.raises(PythonException, match="2-from-4"):
        extract_pages(spark, source, f"{tmp_path}/pages", DAY, page_size=2)
    saved_page_count = len(list(tmp_path.glob("pages/*/pull_*.json")))
    (source_dir / "2-from-4").write_text('[{"id": "e"}]')
    resumed_extract = extract_pages(
        spark, source, f"{tmp_path}/pages", DAY, page_size=2
    )
    assert resumed_extract.fetched_pages == 3 - saved_page_count

    next(tmp_path.glob("pages/*/pull_*_offset_2_*.json")).unlink()
    extract = extract_pages(spark, source, f"{tmp_path}/pages", DAY, page_size=2)
    assert extract.fetched_pages == 1
    deliver_batch(spark, extract, f"{tmp_path}/feed", DAY)
    batch_df = read_batches(spark, f"{tmp_path}/feed", [DAY])
    assert rows_of(batch_df, "record_id", "page_no", "payload") == [
        (index, index // 2, f'{{"id":"{key}"}}') for index, key in enumerate("abcde")
    ]


def test_malformed_page_is_rejected_and_refetched(spark, served, tmp_path):
    source, source_dir = served
    (source_dir / "2-from-4").write_text('{"error": "made up for the test"}')
    with pytest.raises(CheckFailed):
        extract_pages(spark, source, f"{tmp_path}/pages", DAY, page_size=2)
    assert list_batch_dates(spark, f"{tmp_path}/feed") == []
    (source_dir / "2-from-4").write_text('[{"id": "e"}]')
    assert (
        extract_pages(
            spark, source, f"{tmp_path}/pages", DAY, page_size=2
        ).fetched_pages
        == 1
    )


def test_record_lost_to_pagination_drift_blocks_delivery(spark, served, tmp_path):
    source, source_dir = served
    (source_dir / "2-from-0").write_text('[{"id": "b"}, {"id": "c"}]')
    (source_dir / "2-from-4").write_text('[{"id": "e"}]')
    extract = extract_pages(spark, source, f"{tmp_path}/pages", DAY, page_size=2)
    assert (extract.status, extract.total_records, extract.distinct_ids) == (
        "shifted",
        5,
        4,
    )
    with pytest.raises(CheckFailed, match="lacks 1"):
        deliver_batch(spark, extract, f"{tmp_path}/feed", DAY)


@pytest.mark.parametrize("tells_total", [True, False])
def test_extract_resumes_after_source_grows(
    spark, namespace, served, tmp_path, tells_total
):
    source, source_dir = served
    source = source if tells_total else replace(source, count_url=None)
    options = {"page_size": 2, "table": f"{namespace}.incidents"}
    partial_extract = extract_pages(
        spark, source, f"{tmp_path}/pages", DAY, stop_at_page=1, **options
    )
    with pytest.raises(CheckFailed, match="unfinished"):
        deliver_batch(spark, partial_extract, f"{tmp_path}/feed", DAY)

    all_records = [{"id": key} for key in ["a", "aa", *"bcdefghijklmnopqrs"]]
    (source_dir / "count").write_text("8")
    (source_dir / "2-from-0").write_text("must not be fetched again")
    for offset in range(2, 60, 2):
        (source_dir / f"2-from-{offset}").write_text(
            json.dumps(all_records[offset : offset + 2])
        )
    extract = extract_pages(spark, source, f"{tmp_path}/pages", DAY, **options)
    assert deliver_batch(spark, extract, f"{tmp_path}/feed", DAY)
    assert read_batches(spark, f"{tmp_path}/feed", [DAY]).count() == 20

    extract_log_df = spark.table(f"{namespace}.incidents_pulls").filter("seconds > 0")
    assert rows_of(
        extract_log_df, "status", "requests", "total_records", "distinct_ids"
    ) == [
        ("shifted", 11, 20, 19),
        ("unfinished", 1, 2, 2),
    ]
    history_df = (
        get_history_table(spark, namespace).read().filter("duration_seconds > 0")
    )
    assert rows_of(history_df, "node_name", "row_count") == [
        ("model.extract", 2),
        ("model.extract", 20),
    ]
