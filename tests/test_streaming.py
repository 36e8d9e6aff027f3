"""Tests that streaming results are unaffected by micro-batch boundaries and replays."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from emberlake.plans.daily_load import load_day
from emberlake.queries import expected, streams, trial
from emberlake.sources.feed import get_batch_path, write_feed
from emberlake.storage.incidents import IncidentTable
from emberlake.storage.published import PublishedTable
from emberlake.streaming.deliveries import on_each_delivery
from emberlake.streaming.mart_counts import count_delivery, start_mart_counts
from emberlake.streaming.upsert import start_upsert
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_feed_df,
    make_incidents_df,
    get_physical_plan,
    rows_of,
    run_sql,
    stop,
)

STREAMS = [name for name in expected.names() if name.startswith("stream_")]


@pytest.fixture(scope="module")
def replayed(spark, awkward_dir):
    """Return a future per stream, with the feed split into two micro-batches, each processed twice."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_replay(writer, handler):
        return original_foreach_batch(
            writer, lambda *args: [handler(*args) for _ in range(2)]
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_replay)
        patch.setattr(trial, "DELIVERIES", 2)
        return {
            name: pool.submit(getattr(streams, name), spark, awkward_dir)
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_unaffected_by_replays_and_micro_batch_boundaries(
    replayed, awkward_dir, name
):
    _, expected_rows = run_sql(awkward_dir, expected.statement(name))
    assert expected_rows
    assert_same_rows(rows_of(replayed[name].result()), expected_rows)


def test_running_stream_publishes_each_micro_batch(spark, namespace, tmp_path):
    days = [date(2025, 6, 1), date(2025, 6, 2)]
    staging_dir = f"{tmp_path}/waiting"
    feed_dir = f"{tmp_path}/feed"
    table_name = f"{namespace}.incidents"
    write_feed(
        make_feed_df(
            spark, {day: [{"id": "a", "city": str(day)}, "{"] for day in days}
        ),
        staging_dir,
    )
    Path(feed_dir).mkdir()
    query = start_upsert(
        spark, feed_dir, table_name, f"{tmp_path}/progress", every="100 milliseconds"
    )
    try:
        for batch_count, day in enumerate(days, start=1):
            Path(get_batch_path(staging_dir, day)).rename(get_batch_path(feed_dir, day))
            query.processAllAvailable()
            assert rows_of(spark.table(table_name), "city") == [(str(day),)]
            assert spark.table(f"{table_name}_feed_quarantine").count() == batch_count
    finally:
        query.stop()


def test_upsert_fails_on_late_file_for_loaded_batch(spark, namespace, tmp_path):
    day = date(2025, 6, 1)
    feed_dir = f"{tmp_path}/feed"
    table_name = f"{namespace}.incidents"
    write_feed(make_feed_df(spark, {day: [{"id": "a"}]}), feed_dir)
    start_upsert(spark, feed_dir, table_name, f"{tmp_path}/progress").awaitTermination()
    write_feed(make_feed_df(spark, {day: [{"id": "late"}]}), feed_dir)
    with pytest.raises(StreamingQueryException, match="landed after"):
        start_upsert(
            spark, feed_dir, table_name, f"{tmp_path}/progress"
        ).awaitTermination()

    load_day(spark, feed_dir, table_name, day)
    start_upsert(
        spark, feed_dir, table_name, f"{tmp_path}/new-progress"
    ).awaitTermination()
    assert rows_of(spark.table(table_name), "id") == [("a",), ("late",)]


def test_upsert_scans_micro_batch_once_for_dates_and_once_to_load(
    spark, namespace, tmp_path
):
    feed_dir = f"{tmp_path}/feed"
    table_name = f"{namespace}.incidents"
    # All records are synthetic, including the malformed ones.
    first_batch = [
        {"id": "a", "city": "First"},
        {"id": "a", "city": "Last"},
        {"id": None},
    ]
    write_feed(
        make_feed_df(
            spark, {date(2025, 6, 1): first_batch, date(2025, 6, 3): ["{", None]}
        ),
        feed_dir,
    )
    query = start_upsert(spark, feed_dir, table_name, f"{tmp_path}/progress")
    query.awaitTermination()
    assert rows_of(spark.table(table_name), "id", "city") == [("a", "Last")]
    assert spark.table(f"{table_name}_feed_quarantine").count() == 3
    assert IncidentTable(spark, table_name).loaded_batches == [
        date(2025, 6, 1),
        date(2025, 6, 3),
    ]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 5


def test_upsert_fails_on_null_logical_date(spark, namespace, tmp_path):
    feed_df = make_feed_df(spark, {date(2025, 6, 1): [{"id": "a"}, {"id": "b"}]})
    null_date_expr = "if(record_id = 0, logical_date, NULL) AS logical_date"
    write_feed(
        feed_df.selectExpr("* EXCEPT (logical_date)", null_date_expr),
        f"{tmp_path}/feed",
    )
    query = start_upsert(
        spark, f"{tmp_path}/feed", f"{namespace}.incidents", f"{tmp_path}/progress"
    )
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()


def test_micro_batches_use_adaptive_query_execution(spark, tmp_path):
    write_feed(
        make_feed_df(spark, {date(2025, 6, 1): [{"id": "a"}]}), f"{tmp_path}/feed"
    )
    plans = []

    def capture_plan(_session, batch_df):
        plans.append(get_physical_plan(batch_df.groupBy("page_no").count()))

    query = on_each_delivery(
        spark, f"{tmp_path}/feed", f"{tmp_path}/progress", capture_plan, []
    )
    query.awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]


def test_counts_recover_from_crash_between_logging_and_publishing(
    spark, namespace, tmp_path, monkeypatch
):
    incidents_table = f"{namespace}.incidents"
    counts_table = f"{namespace}.counts"
    IncidentTable(spark, incidents_table).replace(
        make_incidents_df(spark, {"id": "a", "battalion": "B01"})
    )
    (tmp_path / "feed").mkdir()
    query = start_mart_counts(
        spark, f"{tmp_path}/feed", counts_table, f"{tmp_path}/progress", incidents_table
    )
    query.awaitTermination()
    IncidentTable(spark, incidents_table).replace(
        make_incidents_df(spark, {"id": "a", "battalion": "changed"})
    )

    batch_df = make_feed_df(
        spark, {date(2025, 6, 1): [{"id": "a", "battalion": "B02"}]}
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PublishedTable, "publish", stop)
        count_delivery(spark, batch_df, counts_table)
    assert rows_of(spark.table(counts_table), "battalion", "incident_count") == [
        ("B01", 1)
    ]
    count_delivery(spark, batch_df, counts_table)
    assert rows_of(spark.table(counts_table), "battalion", "incident_count") == [
        ("B02", 1)
    ]
