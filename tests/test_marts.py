"""Tests for the calendar, count marts, mart refreshes and the warehouse build."""

from datetime import date, datetime

import pytest

from emberlake.operators import marts
from emberlake.operators.calendar import build_calendar
from emberlake.operators.checks import CheckFailed
from emberlake.plans import warehouse
from emberlake.plans.calendar import report_coverage, store_calendar
from emberlake.plans.history import get_history_table, upload_results
from emberlake.plans.mart_upkeep import MaintainedMarts, load_and_maintain_marts
from emberlake.plans.marts import read_marts, refresh_marts
from emberlake.queries.marts import count_by_day, count_by_holiday, count_by_weekend
from emberlake.schema import KEY, MART_GROUP_COLUMNS
from emberlake.sources.feed import write_feed
from emberlake.sources.tables import read_table
from emberlake.storage.incidents import IncidentTable
from tests.support import (
    SimulatedCrash,
    get_parquet_mtimes,
    make_feed_df,
    drop_catalog_entries,
    make_incidents_df,
    get_physical_plan,
    read_rows,
    rows_of,
    stop,
    write_data_folder,
)

INCIDENTS = [
    dict(zip((KEY, *MART_GROUP_COLUMNS), row))
    for row in [
        ("0010", datetime(2021, 7, 4), "B01", "North", "9"),
        ("0011", datetime(2021, 7, 4, 23, 59, 59), "B01", "North", "9"),
        ("0020", datetime(2021, 7, 5, 8), "B02", None, None),
        ("0030", datetime(2021, 7, 5, 9), "B02", "East", "2"),
        ("0040", datetime(2021, 7, 5, 10), "B02", "East", "10"),
        ("0050", datetime(2021, 7, 6, 12), "B01", "North", "9"),
        ("0060", datetime(2021, 7, 10, 12), "B03", "West", "4"),
        ("0070", datetime(1999, 12, 25, 12), "B01", "North", "9"),
        ("0080", None, "B01", "North", "9"),
    ]
]
DAILY_COUNTS = [
    (None, "B01", "North", "9", 1),
    (date(2021, 7, 10), "B03", "West", "4", 1),
    (date(2021, 7, 6), "B01", "North", "9", 1),
    (date(2021, 7, 5), "B02", "East", "10", 1),
    (date(2021, 7, 5), "B02", "East", "2", 1),
    (date(2021, 7, 5), "B02", None, None, 1),
    (date(2021, 7, 4), "B01", "North", "9", 2),
    (date(1999, 12, 25), "B01", "North", "9", 1),
]


def test_marts_are_sorted_in_report_order(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, incidents=INCIDENTS)
    assert count_by_day(spark, data_dir).collect() == DAILY_COUNTS
    assert count_by_weekend(spark, data_dir).collect() == [
        DAILY_COUNTS[1],
        DAILY_COUNTS[6],
    ]
    assert count_by_holiday(spark, data_dir).collect() == DAILY_COUNTS[3:7]


def test_holiday_mart_prunes_columns_and_shuffles_once(spark, sample_dir):
    incidents_df = read_table(spark, sample_dir, "incidents")
    plan = get_physical_plan(
        marts.build_mart(incidents_df, build_calendar(spark), "holiday")
    )
    scan_columns = plan.split("FileScan parquet [")[1].split("]")[0]
    assert {column.split("#")[0] for column in scan_columns.split(",")} == {
        KEY,
        *MART_GROUP_COLUMNS,
    }
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_calendar_flags_actual_and_observed_holidays(spark):
    calendar_df = build_calendar(spark)
    flags = ("true", "is_weekend", "is_holiday", "is_weekend AND is_holiday")
    totals = calendar_df.selectExpr(*(f"count_if({flag})" for flag in flags)).first()
    assert totals == (10_227, 2_922, 322, 35)
    holidays = [
        f"{day:%m-%d}"
        for (day,) in rows_of(calendar_df.filter("is_holiday AND year = 2021"), "date")
    ]
    assert " ".join(holidays) == (
        "01-01 01-18 02-15 05-31 06-18 06-19 07-04 07-05 09-06 10-11 11-11 11-25 12-24 12-25 12-31"
    )


def test_calendar_coverage_reports_out_of_range_incidents(spark, namespace):
    table = f"{namespace}.calendar"
    assert store_calendar(spark, table, date(2021, 7, 5), date(2021, 7, 5)).count() == 1
    with pytest.raises(ValueError, match="after the end"):
        store_calendar(spark, table, date(2021, 7, 6), date(2021, 7, 5))
    assert rows_of(
        report_coverage(spark, table, make_incidents_df(spark, *INCIDENTS))
    ) == [(8, 5)]


def test_failed_check_preserves_published_marts_and_is_recorded(spark, namespace):
    incident_table = IncidentTable(spark, f"{namespace}.incidents")
    calendar_table = f"{namespace}.calendar"
    store_calendar(spark, calendar_table)
    incident_table.replace(make_incidents_df(spark, *INCIDENTS))
    refresh_marts(spark, incident_table.name, calendar_table, namespace)
    published_rows = rows_of(read_marts(spark, namespace))

    incident_table.replace(make_incidents_df(spark, {"id": "twice"}, {"id": "twice"}))
    with pytest.raises(CheckFailed):
        refresh_marts(spark, incident_table.name, calendar_table, namespace)
    assert rows_of(read_marts(spark, namespace)) == published_rows
    assert spark.table(f"{namespace}.staged_incidents").count() == 2

    history_df = (
        get_history_table(spark, namespace)
        .read()
        .orderBy("run_started_at", "node_name")
    )
    steps_df = history_df.selectExpr(
        "substring_index(node_name, '.', -1)", "status", "nvl(row_count, failures)"
    )
    assert steps_df.collect() == [
        ("count_by_holiday", "success", 4),
        ("count_by_time", "success", 8),
        ("count_by_weekend", "success", 2),
        ("staged_incidents", "success", None),
        ("id_not_null", "pass", 0),
        ("id_unique", "pass", 0),
        ("count_by_holiday", "skipped", None),
        ("count_by_time", "skipped", None),
        ("count_by_weekend", "skipped", None),
        ("staged_incidents", "success", None),
        ("id_not_null", "pass", 0),
        ("id_unique", "fail", 1),
    ]


def test_history_upload_is_idempotent(spark, namespace, awkward_dir, tmp_path):
    history = get_history_table(spark, namespace)
    results_df = read_table(spark, awkward_dir, "run_results")
    upload_results(history, results_df.filter("run_id < 'run2'"))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    upload_results(history, results_df)
    upload_results(history, results_df)
    distinct_keys = {
        (row["run_id"], row["node_name"])
        for row in read_rows(awkward_dir, "run_results")
    }
    assert rows_of(history.read(), "run_id", "node_name") == sorted(distinct_keys)
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_incremental_refresh_recomputes_only_affected_days(
    spark, namespace, monkeypatch
):
    table = f"{namespace}.incidents"
    calendar_df = build_calendar(spark)
    IncidentTable(spark, table).replace(make_incidents_df(spark, *INCIDENTS))

    def load_batch(day: int, *records: dict):
        feed_df = make_feed_df(spark, {date(2025, 6, day): list(records)})
        return load_and_maintain_marts(spark, feed_df, table, calendar_df, namespace)

    def compute_expected_rows():
        mart_dfs = {
            mart: marts.build_mart(spark.table(table), calendar_df, mart)
            for mart in marts.MART_FLAGS
        }
        return rows_of(marts.union_marts(mart_dfs))

    same_date_record = {"id": "0070", "incident_date": "1999-12-25"}
    affected_days = load_batch(
        1, {"id": "0060", "incident_date": "2021-07-04"}, same_date_record
    )
    assert sorted(affected_days) == [date(2021, 7, 4), date(2021, 7, 10)]
    assert rows_of(read_marts(spark, namespace)) == compute_expected_rows()
    files_df = spark.table(f"{namespace}.count_by_time").selectExpr(
        "period", "input_file_name()"
    )
    untouched_partitions = {
        year for year, file in files_df.collect() if "/v00000001-" in file
    }
    assert untouched_partitions == {date(1999, 1, 1), None}

    MaintainedMarts(IncidentTable(spark, table), calendar_df, namespace).redo_days(
        affected_days
    )
    assert rows_of(read_marts(spark, namespace)) == compute_expected_rows()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MaintainedMarts, "redo_days", stop)
        load_batch(2, {"id": "0080", "incident_date": "2022-01-01"})
    load_batch(3, same_date_record)
    assert rows_of(read_marts(spark, namespace)) == compute_expected_rows()


def test_full_and_incremental_refreshes_can_be_interleaved(spark, namespace):
    table = f"{namespace}.incidents"
    calendar_table = f"{namespace}.calendar"
    IncidentTable(spark, table).replace(make_incidents_df(spark, *INCIDENTS))
    calendar_df = store_calendar(spark, calendar_table)
    refresh_marts(spark, table, calendar_table, namespace)
    for added_count in (1, 2):
        feed_df = make_feed_df(
            spark, {date(2025, 6, added_count): [{"id": f"new {added_count}"}]}
        )
        load_and_maintain_marts(spark, feed_df, table, calendar_df, namespace)
        incremental_rows = rows_of(read_marts(spark, namespace))
        refresh_marts(spark, table, calendar_table, namespace)
        assert rows_of(read_marts(spark, namespace)) == incremental_rows
        assert (
            sum(row[-1] for row in incremental_rows if row[0] == "time")
            == len(INCIDENTS) + added_count
        )


def test_interrupted_build_resumes_and_skips_completed_stages(
    spark, namespace, tmp_path, monkeypatch
):
    (tmp_path / "export.csv").write_text("ID,Incident Date\na,2021/07/06\n")
    batches = {
        date(2025, 6, 7): [{"id": "before the export"}],
        date(2025, 6, 8): [{"id": "b"}],
    }
    write_feed(make_feed_df(spark, batches), f"{tmp_path}/feed")
    build_args = (
        spark,
        f"{tmp_path}/export.csv",
        f"{tmp_path}/feed",
        namespace,
        date(2025, 6, 8),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse, "load_pending", stop)
        warehouse.build_warehouse(*build_args)

    drop_catalog_entries(spark, namespace)
    drop_catalog_entries(spark, f"{namespace}_runs")
    assert warehouse.build_warehouse(*build_args) == ["daily_loads", "marts"]
    assert warehouse.build_warehouse(*build_args) == []
    assert rows_of(read_marts(spark, namespace), "incident_date", "incident_count") == [
        (None, 1),
        (date(2021, 7, 6), 1),
    ]
    stages_df = (
        get_history_table(spark, namespace).read().filter("run_id LIKE 'build-%'")
    )
    assert rows_of(stages_df, "node_name", "status") == [
        ("model.bulk_load", "success"),
        ("model.calendar", "success"),
        ("model.daily_loads", "error"),
        ("model.daily_loads", "success"),
        ("model.marts", "success"),
    ]
