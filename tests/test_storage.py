"""Tests for table publishing, appends, file layout and scratch space."""

from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from emberlake.operators.checks import CheckFailed
from emberlake.plans.serving import look_up_incidents, store_clustered
from emberlake.sources.tables import read_for_parsing, read_table
from emberlake.storage import catalog
from emberlake.storage.incidents import IncidentTable
from emberlake.storage.layout import repartition_if_needed
from emberlake.storage.logs import LogTable
from emberlake.storage.published import PeriodPartitionedTable, PublishedTable
from emberlake.storage.recovery import restore_namespace
from emberlake.storage.scratch import ScratchSpace, get_checkpoint_dir
from tests.support import (
    SimulatedCrash,
    get_parquet_mtimes,
    drop_catalog_entries,
    make_df,
    read_rows,
    rows_of,
    count_returned_and_scanned_rows,
)

LONG_AGO = date(987, 1, 1)
MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)


def ids(spark, *values):
    return make_df(spark, [(value,) for value in values], "id string")


def make_period_df(spark, *rows):
    return make_df(spark, list(rows), "id string, period date")


def test_failed_check_preserves_published_rows(spark, namespace):
    table = PublishedTable(spark, f"{namespace}.things")
    table.replace(ids(spark, "a"), key="id")
    with pytest.raises(CheckFailed):
        table.replace(ids(spark, "b", "b"), key="id")
    assert rows_of(spark.table(table.name)) == [("a",)]


def test_existing_reader_keeps_snapshot_and_view_reads_latest_version(spark, namespace):
    table = PublishedTable(spark, f"{namespace}.things").create_if_absent("id string")
    catalog.create_view(spark, f"{namespace}.seen", f"SELECT id FROM {table.name}")
    assert rows_of(spark.table(f"{namespace}.seen")) == []
    snapshot_df = table.replace(ids(spark, "a"))
    table.replace(make_df(spark, [("b", 1)], "id string, size int"))
    assert rows_of(snapshot_df) == [("a",)]
    assert rows_of(table.read()) == [("b", 1)]
    assert rows_of(spark.table(f"{namespace}.seen")) == [("b",)]


def test_table_stays_readable_when_schema_change_crashes_at_any_statement(
    spark, namespace, monkeypatch
):
    original_sql = spark.sql
    for crash_at in count():
        table, statement_counter = (
            PublishedTable(spark, f"{namespace}.things_{crash_at}"),
            count(),
        )
        table.replace(ids(spark, "old"))

        def run_sql_or_crash(
            statement, statement_counter=statement_counter, crash_at=crash_at
        ):
            if next(statement_counter) == crash_at:
                raise SimulatedCrash
            return original_sql(statement)

        try:
            with monkeypatch.context() as patch:
                patch.setattr(spark, "sql", run_sql_or_crash)
                table.replace(spark.range(1))
            break
        except SimulatedCrash:
            assert rows_of(spark.table(table.name)) == [("old",)]
    assert crash_at > 0 and rows_of(spark.table(table.name)) == [(0,)]


def test_superseded_folders_exclude_current_version_and_pending_draft(spark, namespace):
    table = PublishedTable(spark, f"{namespace}.things")
    table.replace(ids(spark, "old"))
    old_dir = table.folder
    abandoned_dir = table.write_draft(ids(spark, "abandoned")).folder
    table.replace(ids(spark, "current"))
    table.write_draft(ids(spark, "still being checked"))
    assert table.superseded_folders() == [old_dir, abandoned_dir]


def test_write_conflict_rejects_stale_writer(spark, namespace):
    first_writer, second_writer = (
        PublishedTable(spark, f"{namespace}.things") for _ in range(2)
    )
    first_writer.replace(ids(spark, "first"))
    with pytest.raises(FileExistsError):
        second_writer.replace(ids(spark, "second"))
    assert rows_of(first_writer.read()) == [("first",)]


def test_managed_table_is_not_overwritten(spark, namespace):
    ids(spark, "theirs").write.saveAsTable(f"{namespace}.things")
    with pytest.raises(ValueError, match="managed"):
        PublishedTable(spark, f"{namespace}.things").replace(spark.range(1))
    spark.catalog.refreshTable(f"{namespace}.things")
    assert rows_of(spark.table(f"{namespace}.things")) == [("theirs",)]


def test_publish_overwrites_or_clears_only_target_partitions(spark, namespace):
    table = PeriodPartitionedTable(spark, f"{namespace}.things")
    table.publish(
        table.write_draft(
            make_period_df(spark, ("a", LONG_AGO), ("b", MAY), ("c", JUNE))
        )
    )
    mtimes_before = get_parquet_mtimes(table.home)
    table.publish(
        table.write_draft(make_period_df(spark, ("b", None))), replaces=[MAY, None]
    )
    expected_rows = [("a", LONG_AGO), ("b", None), ("c", JUNE)]
    assert rows_of(table.read()) == rows_of(table.read_periods()) == expected_rows
    assert rows_of(table.read_periods([MAY, JUNE])) == [("c", JUNE)]
    assert mtimes_before.items() <= get_parquet_mtimes(table.home).items()
    table.publish(table.write_draft(make_period_df(spark)))
    assert rows_of(table.read()) == rows_of(table.read_periods()) == []


@pytest.mark.parametrize("partition_by", [None, "period"])
def test_repeated_append_writes_only_missing_rows(spark, namespace, partition_by):
    log_table = LogTable(spark, f"{namespace}.events", ["id"], partition_by)
    log_table.append(make_period_df(spark, ("a", MAY)))
    log_table.append(make_period_df(spark, ("a", MAY), ("b", JUNE)))
    mtimes_before = get_parquet_mtimes(
        catalog.get_table_location(spark, log_table.name)
    )
    log_table.append(make_period_df(spark, ("a", MAY), ("b", JUNE)))
    assert rows_of(log_table.read()) == [("a", MAY), ("b", JUNE)]
    assert (
        get_parquet_mtimes(catalog.get_table_location(spark, log_table.name))
        == mtimes_before
    )


def test_dropped_catalog_entries_are_restored_from_files(spark, namespace):
    df = make_period_df(spark, ("a", MAY))
    unpartitioned_table = PublishedTable(spark, f"{namespace}.whole")
    unpartitioned_table.replace(df, notes={"step": 1})
    unpartitioned_table.write_draft(make_period_df(spark, ("unpublished", MAY)))
    partitioned_table = PeriodPartitionedTable(spark, f"{namespace}.periods")
    partitioned_table.publish(partitioned_table.write_draft(df))
    LogTable(spark, f"{namespace}.log", ["id"], "period").append(df)

    drop_catalog_entries(spark, namespace)
    restore_namespace(spark, namespace)
    for table_name in ("whole", "periods", "log"):
        assert rows_of(spark.table(f"{namespace}.{table_name}")) == [("a", MAY)]
    assert PublishedTable(spark, unpartitioned_table.name).notes == {"step": 1}


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = Path(
            scratch.save(ids(spark, "a")).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_checkpoint_dir_falls_back_to_warehouse():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/tables/"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:/tables/emberlake-checkpoints"


def test_date_filter_scans_fraction_of_clustered_table(spark, namespace, sample_dir):
    incidents_df = read_table(spark, sample_dir, "incidents")
    table = store_clustered(spark, incidents_df, f"{namespace}.by_date")
    assert table.read().columns == incidents_df.columns
    assert table.read().exceptAll(incidents_df).isEmpty()

    returned, scanned = count_returned_and_scanned_rows(
        table.read_days(date(2024, 7, 1), date(2024, 10, 1)).select("id")
    )
    assert 0 < returned <= scanned < incidents_df.count() / 3


def test_date_filter_skips_parquet_pages_in_large_files(spark, namespace):
    date_expr = "CAST(date_add(DATE'2020-01-01', int(id % 1000)) AS timestamp_ntz) AS incident_date"
    df = spark.range(0, 400_000, 1, 2).selectExpr("string(id) AS id", date_expr)
    table = IncidentTable(spark, f"{namespace}.incidents")
    df = table.read().unionByName(df, allowMissingColumns=True)
    table.publish_checked(table.write_checked(df))
    returned, scanned = count_returned_and_scanned_rows(
        table.read_days(date(2021, 1, 1), date(2021, 1, 11)).select("id")
    )
    assert returned == 4_000 and scanned <= 80_000


def test_repartitions_only_when_read_parallelism_is_low(
    spark, large_sample_dir, tmp_path
):
    single_row_group_df = read_for_parsing(spark, large_sample_dir, "incidents")
    assert (
        single_row_group_df.rdd.getNumPartitions() > 1
        or spark.sparkContext.defaultParallelism < 3
    )
    single_row_group_df.write.parquet(f"{tmp_path}/copy")
    multi_file_df = spark.read.parquet(f"{tmp_path}/copy")
    assert (
        repartition_if_needed(multi_file_df, f"{tmp_path}/copy", "id") is multi_file_df
    )


def test_bulk_lookup_returns_all_requested_incident_numbers(
    spark, namespace, sample_dir
):
    table_name = f"{namespace}.by_number"
    store_clustered(
        spark, read_table(spark, sample_dir, "incidents"), table_name, "incident_number"
    )
    stored_rows = [
        (row["incident_number"], row["id"])
        for row in read_rows(sample_dir, "incidents")
    ]
    lookup_df = make_df(
        spark, [*stored_rows, ("unknown", None)], "incident_number string, id string"
    )
    expected_rows = sorted(row for row in stored_rows if row[0] is not None) + [
        ("unknown", None)
    ]
    assert (
        rows_of(look_up_incidents(spark, table_name, lookup_df, ["id"]))
        == expected_rows
    )
