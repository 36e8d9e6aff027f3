"""Tests for load job output, idempotency and crash recovery.

All exports and records are synthetic, including the malformed ones.
"""

import json
from datetime import date, datetime

import pytest

from emberlake.operators.checks import CheckFailed
from emberlake.operators.exports import cast_export
from emberlake.plans import daily_load, upserts
from emberlake.plans.backfill import backfill
from emberlake.plans.bulk_load import BulkLoadResult, bulk_load, reload_strictly
from emberlake.schema import COLUMN_TYPES, EXPORT_SCHEMA, PAGE_SCHEMA
from emberlake.sources.feed import write_feed
from emberlake.storage.incidents import IncidentTable
from tests.support import (
    SimulatedCrash,
    get_parquet_mtimes,
    make_feed_df,
    drop_catalog_entries,
    make_df,
    make_incidents_df,
    rows_of,
    stop,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 6, day) for day in (2, 3, 4))


@pytest.fixture
def table(spark, namespace):
    """Create an incident table containing a single row with ID `a`."""
    incident_table = IncidentTable(spark, f"{namespace}.incidents")
    incident_table.replace(
        make_incidents_df(
            spark, {"id": "a", "city": "Old", "data_as_of": datetime(2025, 6, 2)}
        )
    )
    return incident_table.name


def collect_cities(spark, table):
    return rows_of(spark.table(table), "id", "city")


def test_bulk_load_replaces_table_and_accounts_for_every_row(spark, table, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "ID,City,EMS Units\n01,First,1\n01,Last,2\nN/A,Lost,3\n02,Bad,two\n03,Too,4,long\n"
    )
    for _ in range(2):
        assert bulk_load(spark, str(export_path), table) == BulkLoadResult(
            loaded_rows=1, rejected_rows=4
        )
        assert collect_cities(spark, table) == [("01", "Last")]
    assert dict(spark.table(table).dtypes) == COLUMN_TYPES
    quarantine_df = spark.table(f"{table}_export_quarantine")
    assert rows_of(
        quarantine_df, "cells.id", "cells.ems_units", "reason", "bad_columns"
    ) == [
        ("01", "1", "duplicate_id", ""),
        ("02", "two", "bad_value", "ems_units"),
        ("03", "4", "bad_value", "(extra cells)"),
        ("N/A", "3", "missing_id", ""),
    ]


def test_rejected_records_keep_raw_values_mapped_by_per_file_headers(
    spark, table, tmp_path
):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text('row_id,ID,City\n9,01,Last\n2,,"No\nname"\n')
    (export_dir / "b.csv").write_text(
        '"Long\nnote",City,ID,row_id\nx,N/A,01,3\nx,Kept,02,1\n'
    )
    assert bulk_load(spark, str(export_dir), table) == BulkLoadResult(
        loaded_rows=2, rejected_rows=2
    )
    assert collect_cities(spark, table) == [("01", "Last"), ("02", "Kept")]
    quarantine_df = spark.table(f"{table}_export_quarantine")
    assert quarantine_df.columns == [
        "row_id",
        "id",
        "reason",
        "bad_columns",
        "kept_row_id",
        "cells",
    ]
    assert rows_of(
        quarantine_df, "row_id", "reason", "kept_row_id", "cells.id", "cells.city"
    ) == [
        (2, "missing_id", None, None, "No\nname"),
        (3, "duplicate_id", 9, "01", "N/A"),
    ]


def test_bulk_load_does_not_publish_if_rows_are_lost(spark, table, tmp_path):
    (tmp_path / "export.csv").write_text("row_id,ID\n1,\n1,b\n")
    with pytest.raises(CheckFailed, match="row_id"):
        bulk_load(spark, str(tmp_path / "export.csv"), table)
    assert collect_cities(spark, table) == [("a", "Old")]


def test_rejected_reload_preserves_table_and_records_violations(spark, table):
    rows = [
        {"row_id": 1, "id": "x"},
        {"row_id": 2, "id": "x", "ems_units": "?"},
        {"row_id": 3},
    ]
    result = reload_strictly(
        spark, cast_export(make_df(spark, rows, EXPORT_SCHEMA)), table
    )
    assert not result.published and collect_cities(spark, table) == [("a", "Old")]
    assert rows_of(
        spark.table(f"{table}_export_violations"), "id", "reason", "n_records"
    ) == [
        (None, "missing", 1),
        ("x", "bad_value", 1),
        ("x", "duplicate", 2),
    ]


def test_load_day_is_idempotent(spark, table, tmp_path):
    batch = [
        {"id": "a", "city": "New", "incident_number": "1"},
        {"id": "b"},
        {"city": "?"},
        "{",
    ]
    write_feed(
        make_feed_df(spark, {MONDAY: batch, TUESDAY: [{"id": "later"}]}),
        f"{tmp_path}/feed",
    )
    for inserted in (1, 0):
        (entry,) = daily_load.load_day(spark, f"{tmp_path}/feed", table, MONDAY)
        assert (entry["inserted"], entry["updated"]) == (inserted, 2 - inserted)
        assert collect_cities(spark, table) == [("a", "New"), ("b", None)]
        assert rows_of(spark.table(f"{table}_ledger")) == [(MONDAY, 2, 1, 2, 1, 1, 1)]
        assert rows_of(spark.table(f"{table}_extracts")) == [
            (MONDAY, "2025-05-31T00:00:00.000000", 3, 1, 1, 4, 1)
        ]
        reasons = rows_of(spark.table(f"{table}_feed_quarantine"), "reason")
        assert reasons == [("missing_id",), ("unreadable",)]


def test_load_writes_data_only_for_records_within_lookback_window(spark, table):
    feed_df = make_feed_df(
        spark, {MONDAY: [{"id": "a", "city": "New", "data_as_of": "2025-05-30"}]}
    )
    mtimes_before = get_parquet_mtimes(IncidentTable(spark, table).home)
    daily_load.load_feed(spark, feed_df, table)
    assert get_parquet_mtimes(IncidentTable(spark, table).home) == mtimes_before
    assert IncidentTable(spark, table).loaded_through == MONDAY
    daily_load.load_feed(spark, feed_df, table, lookback_days=3)
    assert collect_cities(spark, table) == [("a", "New")]


@pytest.mark.parametrize("step, visible", [("_publish", "Old"), ("ledger_of", "Tue")])
def test_load_recovers_from_crash_before_or_after_publish(
    spark, namespace, table, tmp_path, monkeypatch, step, visible
):
    feed_dir = f"{tmp_path}/feed"
    batches = {
        day: [{"id": "a", "city": f"{day:%a}"}, "{"]
        for day in (MONDAY, TUESDAY, WEDNESDAY)
    }
    write_feed(make_feed_df(spark, batches), feed_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(daily_load, step, stop)
        daily_load.load_pending(spark, feed_dir, table, through=TUESDAY)
    assert collect_cities(spark, table) == [("a", visible)]

    drop_catalog_entries(spark, namespace)
    daily_load.load_pending(spark, feed_dir, table)
    assert collect_cities(spark, table) == [("a", "Wed")]
    for suffix in ("ledger", "extracts", "feed_quarantine"):
        assert rows_of(spark.table(f"{table}_{suffix}"), "logical_date") == [
            (day,) for day in batches
        ]

    mtimes_after_recovery = get_parquet_mtimes(tmp_path)
    assert daily_load.load_pending(spark, feed_dir, table) == []
    assert get_parquet_mtimes(tmp_path) == mtimes_after_recovery


def test_strict_load_skips_rejected_batch_and_records_reason(spark, table):
    batches = {
        MONDAY: [{"id": "a", "city": "Refused"}, {"id": "c", "?": 1}],
        TUESDAY: [{"id": "b"}],
    }
    results_df = daily_load.load_strictly(spark, make_feed_df(spark, batches), table)
    assert rows_of(results_df) == [
        (MONDAY, "refused", 1, 1, 1),
        (TUESDAY, "published", 0, 2, 2),
    ]
    assert collect_cities(spark, table) == [("a", "Old"), ("b", None)]
    assert rows_of(spark.table(f"{table}_refusals")) == [(MONDAY, "unknown_field", 1)]


def test_keep_newest_ignores_late_batch_with_equal_timestamp(spark, table):
    def make_batch(day):
        return make_feed_df(
            spark, {day: [{"id": "a", "city": f"{day:%a}", "data_as_of": "2025-06-02"}]}
        )

    upserts.keep_newest(spark, make_batch(TUESDAY), table)
    version = IncidentTable(spark, table).version
    for replay_date in (MONDAY, TUESDAY):
        upserts.keep_newest(spark, make_batch(replay_date), table)
    assert collect_cities(spark, table) == [("a", "Tue")]
    assert IncidentTable(spark, table).version == version
    assert dict(spark.table(table).dtypes) == COLUMN_TYPES


def test_moved_row_empties_source_partition_without_rewriting_unaffected_months(
    spark, namespace
):
    table = f"{namespace}.monthly"
    unchanged_row = {"id": "stays", "incident_date": datetime(2024, 1, 5)}
    moved_row = {"id": "moves", "incident_date": datetime(2024, 2, 5)}
    upserts.store_by_month(
        spark, make_incidents_df(spark, unchanged_row, moved_row), table
    )

    def get_file_paths_by_id():
        return dict(spark.table(table).selectExpr("id", "input_file_name()").collect())

    paths_before = get_file_paths_by_id()
    feed_df = make_feed_df(spark, {MONDAY: [{"id": "moves", "incident_date": None}]})
    assert rows_of(upserts.merge_into_months(spark, feed_df, table)) == [
        (None, 0, 0, 1, 0, 1, True),
        (date(2024, 1, 1), 1, 0, 0, 0, 1, False),
        (date(2024, 2, 1), 1, 0, 0, 1, 0, True),
    ]
    assert rows_of(spark.table(table), "id", "period") == [
        ("moves", None),
        ("stays", date(2024, 1, 1)),
    ]
    assert get_file_paths_by_id()["stays"] == paths_before["stays"]


def test_backfill_repairs_once_and_quarantines_once(spark, table):
    fetched_records = [
        {"id": "a", "city": "Same age", "data_as_of": "2025-06-02"},
        {"id": "b", "city": "Missed", "data_as_of": "2025-06-01"},
        {"id": "c", "ems_units": "?", "data_as_of": "2025-06-01"},
    ]
    pages_df = make_df(
        spark,
        [(1, 1, 0, 3, None, json.dumps(fetched_records)), (2, 1, 3, 3, None, "[{")],
        PAGE_SCHEMA,
    )
    for expected_repairs in ([("b", "inserted")], []):
        assert (
            rows_of(backfill(spark, pages_df, table), "id", "action")
            == expected_repairs
        )
        assert collect_cities(spark, table) == [("a", "Old"), ("b", "Missed")]
        assert rows_of(spark.table(f"{table}_page_quarantine"), "response_text") == [
            ("[{",)
        ]
        assert rows_of(spark.table(f"{table}_backfill_quarantine"), "reason") == [
            ("bad_value",)
        ]
