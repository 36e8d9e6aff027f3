"""Tests for incremental loads, compaction, late-arriving batches and quarantine replay.

All records are synthetic, including the malformed ones.
"""

from datetime import date, datetime
from pathlib import Path

import pytest

from emberlake.operators.checks import CheckFailed
from emberlake.plans import daily_load
from emberlake.plans.compaction import compact
from emberlake.plans.history import get_history_table
from emberlake.plans.replay import replay_quarantine, get_unreleased_records
from emberlake.plans.serving import store_clustered
from emberlake.queries.trial import read_feed
from emberlake.schema import COLUMN_TYPES
from emberlake.session import settings
from emberlake.sources.feed import write_feed
from emberlake.sources.tables import read_table
from emberlake.storage import incidents as incident_storage
from emberlake.storage import published
from emberlake.storage.incidents import IncidentTable
from tests.support import (
    get_parquet_mtimes,
    make_feed_df,
    drop_catalog_entries,
    make_incidents_df,
    get_physical_plan,
    rows_of,
    count_returned_and_scanned_rows,
    get_shuffle_write_bytes,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 6, day) for day in (2, 3, 4, 5))
MIDNIGHT = datetime(2024, 3, 10)
NOON = datetime(2024, 3, 10, 12)


@pytest.fixture
def table(spark, namespace):
    """Create a table with one row at midnight, one at noon and one with a null date."""
    id_dates = zip("abc", (MIDNIGHT, NOON, None))
    df = make_incidents_df(
        spark,
        *({"id": key, "incident_date": ts, "city": "Old"} for key, ts in id_dates),
    )
    return store_clustered(spark, df, f"{namespace}.incidents").name


def test_single_record_load_writes_only_changed_row(spark, namespace, large_sample_dir):
    incidents_df = read_table(spark, large_sample_dir, "incidents")
    base_table = store_clustered(spark, incidents_df, f"{namespace}.incidents")
    mtimes_before = get_parquet_mtimes(base_table.home)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    key = incidents_df.first().id
    daily_load.load_feed(
        spark,
        make_feed_df(spark, {MONDAY: [{"id": key, "city": "New"}]}),
        base_table.name,
    )
    # Shuffling just the base table's IDs would write ten times as many bytes.
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 40_000

    mtimes_after = get_parquet_mtimes(base_table.home)
    assert mtimes_before.items() <= mtimes_after.items()
    assert rows_of(
        spark.read.parquet(*mtimes_after.keys() - mtimes_before.keys()), "id"
    ) == [(key,), (key,)]
    assert rows_of(spark.table(base_table.name).filter(f"id = '{key}'"), "city") == [
        ("New",)
    ]
    history_df = (
        get_history_table(spark, namespace).read().filter("duration_seconds > 0")
    )
    assert rows_of(history_df, "node_name", "status", "row_count") == [
        ("model.daily_load", "success", 1)
    ]


def test_sql_date_filter_uses_data_skipping_at_every_stage(
    spark, namespace, sample_dir
):
    table = f"{namespace}.incidents"
    first_load_date = date(2025, 6, 1)
    stages = (
        lambda: store_clustered(
            spark, read_table(spark, sample_dir, "incidents"), table
        ),
        lambda: daily_load.load_feed(
            spark, read_feed(spark, sample_dir, last=first_load_date), table
        ),
        lambda: daily_load.load_feed(
            spark, read_feed(spark, sample_dir, MONDAY, MONDAY), table
        ),
        lambda: compact(spark, table),
    )
    quarter_filter = "incident_date >= '2024-07-01' AND incident_date < '2024-10-01'"
    for stage in stages:
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            stage()
        returned, scanned = count_returned_and_scanned_rows(
            spark.sql(f"SELECT id FROM {table} WHERE {quarter_filter}")
        )
        assert 0 < returned <= scanned < spark.table(table).count() / 3


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["broadcast", "shuffle"])
def test_compaction_preserves_query_results(
    spark, namespace, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(incident_storage, "BROADCAST_BYTES", broadcast_bytes)
    date_updates = {
        MONDAY: {"a": None, "b": MIDNIGHT, "d": MIDNIGHT},
        TUESDAY: {"a": MIDNIGHT, "d": NOON},
    }
    for day, dates in date_updates.items():
        batch = [
            {"id": key, "incident_date": ts and ts.isoformat()}
            for key, ts in dates.items()
        ]
        daily_load.load_feed(spark, make_feed_df(spark, {day: batch}), table)
    rows_before = rows_of(spark.table(table))
    dates = [("a", MIDNIGHT), ("b", MIDNIGHT), ("c", None), ("d", NOON)]
    assert rows_of(spark.table(table), "id", "incident_date") == dates
    assert rows_of(IncidentTable(spark, table).pending_ids()) == [
        ("a",),
        ("b",),
        ("d",),
    ]

    assert compact(spark, table, publish=False).folded_loads == 0
    assert rows_of(spark.table(table)) == rows_before
    drop_catalog_entries(spark, namespace)
    result = compact(spark, table, reclaim=True)
    assert (result.folded_loads, len(result.reclaimed_folders)) == (2, 4)
    assert (
        rows_of(spark.table(table)) == rows_before
        and dict(spark.table(table).dtypes) == COLUMN_TYPES
    )

    compacted_table = IncidentTable(spark, table)
    file_mtimes = get_parquet_mtimes(compacted_table.home)
    assert rows_of(spark.read.parquet(*file_mtimes), "id", "incident_date") == dates
    assert (
        compacted_table.pending_ids().isEmpty()
        and compacted_table.loaded_batches == [MONDAY, TUESDAY]
    )
    assert (
        compact(spark, table).folded_loads == 0
        and get_parquet_mtimes(compacted_table.home) == file_mtimes
    )


def test_updated_table_supports_self_joins_and_reads_without_shuffle(spark, table):
    daily_load.load_feed(
        spark, make_feed_df(spark, {MONDAY: [{"id": "a", "city": "New"}]}), table
    )
    expected = [("a", "New"), ("b", "Old"), ("c", "Old")]
    df = spark.table(table)
    assert rows_of(df.select("id").join(df, "id"), "id", "city") == expected

    # These CTEs deliberately reuse the names of the subqueries inside the view.
    with_clause = f"WITH gone AS (SELECT id FROM {table}), stored AS (SELECT id, city FROM {table})"
    assert (
        rows_of(spark.sql(f"{with_clause} SELECT * FROM gone JOIN stored USING (id)"))
        == expected
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(spark.table(table))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_folders_from_earlier_process_are_reported_but_not_deleted(
    spark, table, monkeypatch
):
    daily_load.load_feed(spark, make_feed_df(spark, {MONDAY: [{"id": "a"}]}), table)
    monkeypatch.setattr(published, "_own_drafts", {})
    result = compact(spark, table, reclaim=True)
    assert result.reclaimed_folders == [] and len(result.expirable_folders) == 2
    assert all(
        Path(folder.removeprefix("file:")).is_dir()
        for folder in result.expirable_folders
    )


def test_late_batch_is_applied_in_date_order(spark, table, tmp_path):
    feed_dir = f"{tmp_path}/feed"
    write_feed(make_feed_df(spark, {TUESDAY: [{"id": "a", "city": "Tue"}]}), feed_dir)
    daily_load.load_pending(spark, feed_dir, table)
    late_df = make_feed_df(
        spark, {MONDAY: [{"id": "a", "city": "Mon"}, {"id": "b", "city": "Mon"}]}
    )

    write_feed(late_df, f"{tmp_path}/alone")
    with pytest.raises(CheckFailed, match="would undo"):
        daily_load.load_pending(spark, f"{tmp_path}/alone", table)
    write_feed(late_df, feed_dir)
    assert len(daily_load.load_pending(spark, feed_dir, table)) == 2
    assert rows_of(spark.table(table), "id", "city") == [
        ("a", "Tue"),
        ("b", "Mon"),
        ("c", "Old"),
    ]
    assert daily_load.load_pending(spark, feed_dir, table) == []


def test_strict_rerun_publishes_only_after_batch_is_fixed(spark, table):
    def load(*invalid_records):
        batches = {
            MONDAY: [{"id": "a", "city": "Mon"}],
            TUESDAY: [
                {"id": "a", "city": "Tue"},
                {"id": "b", "city": "Tue"},
                *invalid_records,
            ],
            WEDNESDAY: [{"id": "a", "city": "Wed"}],
        }
        daily_load.load_strictly(spark, make_feed_df(spark, batches), table)
        cities = [city for _, city in rows_of(spark.table(table), "id", "city")]
        return IncidentTable(spark, table).version, cities

    assert load("{") == load("{") == (3, ["Wed", "Old", "Old"])
    assert load() == (4, ["Wed", "Tue", "Old"])


def test_quarantine_replay_applies_records_in_original_order(spark, table, tmp_path):
    feed_dir = f"{tmp_path}/feed"
    quarantine_table = f"{table}_feed_quarantine"
    field_mapping = {"x.zone": "zone"}
    quarantined_records = [
        {"id": "a", "city": "Mon", "x.zone": "Z1"},
        {"id": "d", "x.zone": "Z2"},
        {"id": "e", "x.zone": "Z3", "ems_units": "?"},
        {"id": "f", "X.ZONE": "Z4"},
    ]
    batches = {
        MONDAY: [*quarantined_records, {"id": "b"}],
        TUESDAY: [{"id": "a", "city": "Tue"}],
    }
    write_feed(make_feed_df(spark, batches), feed_dir)
    daily_load.load_pending(spark, feed_dir, table)

    # After replay, Monday's batch also includes `city`, so b's city is overwritten with null.
    expected = [
        ("a", "Tue", "Z1"),
        ("b", None, None),
        ("c", "Old", None),
        ("d", None, "Z2"),
    ]
    for released_count in (2, 0):
        assert (
            replay_quarantine(spark, table, feed_dir, quarantine_table, field_mapping)
            == released_count
        )
        assert rows_of(spark.table(table), "id", "city", "zone") == expected
        assert IncidentTable(spark, table).version == 3
        unreleased_df = get_unreleased_records(spark, quarantine_table)
        assert rows_of(unreleased_df, "record_id", "reason") == [
            (2, "bad_value"),
            (3, "unknown_field"),
        ]

    daily_load.load_feed(
        spark, make_feed_df(spark, {THURSDAY: [{"id": "c", "x.zone": "Z5"}]}), table
    )
    compact(spark, table)
    assert rows_of(spark.table(table), "zone") == [(None,), ("Z1",), ("Z2",), ("Z5",)]
    with pytest.raises(ValueError, match="taken"):
        replay_quarantine(spark, table, feed_dir, quarantine_table, {"town": "city"})
