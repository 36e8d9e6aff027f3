"""Tests that loads, compactions and replays avoid redundant scans and still detect data loss.

All records are synthetic, including the malformed ones.
"""

from datetime import date
from pathlib import Path

import pytest

from emberlake.operators.checks import CheckFailed
from emberlake.plans import daily_load, replay, upserts
from emberlake.plans.batches import check_feed
from emberlake.plans.compaction import compact
from emberlake.schema import INCIDENT_SCHEMA
from emberlake.sources.feed import write_feed
from emberlake.storage import incidents as incident_storage
from emberlake.storage.incidents import IncidentTable
from emberlake.storage.layout import clustered
from emberlake.storage.scratch import ScratchSpace
from tests.support import (
    get_parquet_mtimes,
    make_feed_df,
    make_incidents_df,
    rows_of,
    count_rows_read,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 6, day) for day in (2, 3, 4))
LARGE_ROW_COUNT = 2_000


@pytest.fixture
def adopt(spark, namespace, tmp_path):
    """Return a factory that creates an incident table from unvalidated files with the given IDs."""

    def create_table(ids) -> str:
        df = make_incidents_df(
            spark, *({"id": key, "city": "Old", "box": "1"} for key in ids)
        )
        df.repartition(8).write.parquet(f"{tmp_path}/base")
        table = IncidentTable(spark, f"{namespace}.incidents")
        return table.adopt(f"{tmp_path}/base", INCIDENT_SCHEMA).name

    return create_table


def load(spark, table: str, batches: dict) -> list[dict]:
    return daily_load.load_feed(spark, make_feed_df(spark, batches), table)


def test_load_and_compaction_avoid_table_scan_for_row_count(spark, adopt):
    table = adopt(map(str, range(LARGE_ROW_COUNT)))
    load(spark, table, {MONDAY: [{"id": "0"}, {"id": "new"}]})
    batches = {TUESDAY: [{"id": "0"}, {"id": "1"}, {"id": "newer"}]}
    assert (
        LARGE_ROW_COUNT
        <= count_rows_read(spark, lambda: load(spark, table, batches))
        < 1.5 * LARGE_ROW_COUNT
    )
    # Allow one scan each to compute range boundaries, write the data and validate the primary key.
    assert count_rows_read(spark, lambda: compact(spark, table)) < 3.5 * LARGE_ROW_COUNT
    assert (
        IncidentTable(spark, table).row_count()
        == spark.table(table).count()
        == LARGE_ROW_COUNT + 2
    )


def test_load_prunes_stored_columns_that_are_always_overwritten(
    spark, adopt, monkeypatch
):
    table = adopt("abc")
    saved_dfs = []
    original_save = ScratchSpace.save
    monkeypatch.setattr(
        ScratchSpace,
        "save",
        lambda self, df: saved_dfs.append(df) or original_save(self, df),
    )
    monday_batch = [{"id": "a", "city": "Mon", "box": "2"}, {"id": "c"}]
    tuesday_batch = [{"id": "a", "city": None}, {"id": "b", "city": "Tue"}, {"id": "d"}]
    load(
        spark,
        table,
        {MONDAY: monday_batch, TUESDAY: tuesday_batch, WEDNESDAY: ["{", None]},
    )
    (fetched_columns,) = (df.columns for df in saved_dfs if "layer" in df.columns)
    assert "box" in fetched_columns and "city" not in fetched_columns
    expected = [
        ("a", None, "2"),
        ("b", "Tue", "1"),
        ("c", None, None),
        ("d", None, None),
    ]
    assert rows_of(spark.table(table), "id", "city", "box") == expected


def test_row_count_handles_null_and_duplicate_ids_in_adopted_table(spark, adopt):
    table = adopt(["a", "twice", "twice", None, None, ""])
    (entry,) = load(
        spark, table, {MONDAY: [{"id": "a"}, {"id": "b"}, {"id": "b"}, {"id": None}]}
    )
    assert entry["post_count"] == spark.table(table).count() == 7
    batches = {TUESDAY: [{"id": "twice"}, {"id": "a"}]}
    with pytest.raises(CheckFailed, match="left 6 rows, expected 7"):
        load(spark, table, batches)
    for _ in range(2):
        upserts.replace_rows(spark, make_feed_df(spark, batches), table)
        assert (
            IncidentTable(spark, table).row_count() == spark.table(table).count() == 6
        )


@pytest.mark.parametrize("from_list", [False, True], ids=["rows", "superseded"])
def test_load_fails_when_write_drops_a_row(spark, adopt, monkeypatch, from_list):
    def cluster_and_drop_row(df, *sort_columns):
        is_superseded_list = "city" not in df.columns
        return clustered(
            df.filter("id != 'a'") if is_superseded_list == from_list else df,
            *sort_columns,
        )

    table = adopt("ab")
    monkeypatch.setattr(incident_storage, "clustered", cluster_and_drop_row)
    with pytest.raises(CheckFailed, match="expected 2"):
        load(spark, table, {MONDAY: [{"id": key, "city": "New"} for key in "ab"]})
    assert rows_of(spark.table(table), "city") == [("Old",), ("Old",)]


def test_missing_file_fails_row_count_check_and_compaction(spark, adopt, tmp_path):
    table = adopt(map(str, range(100)))
    load(spark, table, {MONDAY: [{"id": "new"}]})
    IncidentTable(spark, table).require_row_count()
    Path(min(get_parquet_mtimes(tmp_path / "base"))).unlink()
    with pytest.raises(CheckFailed, match="expected 101"):
        IncidentTable(spark, table).require_row_count()
    with pytest.raises(CheckFailed, match="of 101 rows"):
        compact(spark, table)


def replay_zones(spark, table: str, feed_dir: str) -> int:
    return replay.replay_quarantine(
        spark, table, feed_dir, f"{table}_feed_quarantine", {"z": "zone"}
    )


def test_replay_validates_only_relevant_records(spark, adopt, tmp_path, monkeypatch):
    def check_feed_spy(feed_df, *args):
        checked_counts.append(feed_df.count())
        return check_feed(feed_df, *args)

    table = adopt("abc")
    feed_dir = f"{tmp_path}/feed"
    checked_counts = []
    quarantined_records = [
        {"id": key, "z": "Z", "city": "Mon", "box": "2"}
        for key in ("a", "a", "b", None)
    ]
    unrelated_records = [
        {"id": str(index), "city": "Mon", "box": "3"} for index in range(200)
    ]
    # In Tuesday's batch, `box` appears only in an unrelated record and `city` only in a stale one.
    stale_record = {"id": "b", "city": "Stale", "data_as_of": "2020-01-01"}
    tuesday_batch = [
        {"id": "a"},
        {"id": "a"},
        {"id": "c", "box": None},
        stale_record,
        "{",
        "{}",
        None,
    ]
    write_feed(
        make_feed_df(
            spark,
            {
                MONDAY: [*quarantined_records, *unrelated_records],
                TUESDAY: tuesday_batch,
            },
        ),
        feed_dir,
    )
    daily_load.load_pending(spark, feed_dir, table)

    monkeypatch.setattr(replay, "check_feed", check_feed_spy)
    assert replay_zones(spark, table, feed_dir) == 3
    expected = [
        ("a", "Mon", None, "Z"),
        ("b", "Mon", "2", "Z"),
        ("c", "Old", None, None),
    ]
    assert (
        rows_of(spark.table(table).filter("id >= 'a'"), "id", "city", "box", "zone")
        == expected
    )
    assert sum(checked_counts) < 20


def test_replay_ignores_late_arriving_invalid_records(spark, adopt, tmp_path):
    table, feed_dir = adopt("ab"), f"{tmp_path}/feed"
    monday_batch = [{"id": "a", "z": "Z", "city": "Mon", "box": "2"}]
    tuesday_batch = [{"id": "a"}, {"id": "b", "box": "3"}]
    write_feed(
        make_feed_df(spark, {MONDAY: monday_batch, TUESDAY: tuesday_batch}), feed_dir
    )
    daily_load.load_pending(spark, feed_dir, table)
    late_record = {"id": "c", "city": "Late", "box": "4", "ems_units": "?"}
    write_feed(make_feed_df(spark, {TUESDAY: [late_record]}), feed_dir)

    assert replay_zones(spark, table, feed_dir) == 1
    expected = [("a", "Mon", None, "Z"), ("b", "Old", "3", None)]
    assert rows_of(spark.table(table), "id", "city", "box", "zone") == expected
