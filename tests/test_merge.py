"""Tests for keyed merges using both broadcast and shuffle joins."""

from datetime import date
from decimal import Decimal

import pytest

from emberlake import session
from emberlake.operators import merge, records
from emberlake.sources.tables import read_table
from emberlake.storage.scratch import materialize
from tests.support import make_feed_df, make_df, get_physical_plan, rows_of

DAY = date(2025, 6, 1)
JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [10**6, 0], ids=["broadcast", "shuffle"]
)


@pytest.fixture
def target(spark):
    rows = [
        ("a", "B01", "Old", "00001"),
        ("b", "B02", "Old", "00002"),
        ("c", "B03", "Old", "00003"),
    ]
    return make_df(
        spark, rows, "id string, battalion string, city string, zipcode string"
    )


@JOIN_STRATEGIES
def test_merge_updates_only_batch_columns_and_is_idempotent(spark, target, limit):
    batch = [
        {"id": "a", "battalion": "B09", "city": "X"},
        {"id": "b", "battalion": "B08"},
        {"id": "d", "battalion": "B04", "city": "Y"},
        {"id": "a", "battalion": "B10", "city": "Z"},
        {"id": "c", "zipcode": "not due", "data_as_of": "2025-05-29T23:59:59.999999"},
    ]
    due_df = materialize(records.due_records(make_feed_df(spark, {DAY: batch})))
    merged_df = merge.merge_batches(target, due_df, broadcast_bytes=limit)
    assert rows_of(merged_df) == [
        ("a", "B10", "Z", "00001"),
        ("b", "B08", None, "00002"),
        ("c", "B03", "Old", "00003"),
        ("d", "B04", "Y", None),
    ]
    assert rows_of(
        merge.merge_batches(merged_df, due_df, broadcast_bytes=limit)
    ) == rows_of(merged_df)


@JOIN_STRATEGIES
def test_upsert_writes_nulls_and_preserves_omitted_columns(spark, target, limit):
    batch_df = make_df(spark, [("a", None), ("d", "New")], "id string, city string")
    merged_df = merge.upsert(target, batch_df, broadcast_bytes=limit)
    assert rows_of(merged_df, "id", "battalion", "city") == [
        ("a", "B01", None),
        ("b", "B02", "Old"),
        ("c", "B03", "Old"),
        ("d", None, "New"),
    ]


@JOIN_STRATEGIES
def test_filter_by_keys_returns_only_matching_rows(spark, limit):
    target_df = spark.range(20_000)
    keys_df = spark.range(-50, 20_000, 50)
    assert (
        rows_of(merge.filter_by_keys(target_df, keys_df.union(keys_df), limit))
        == rows_of(keys_df)[1:]
    )


def test_upsert_rejects_unknown_column(spark, target):
    with pytest.raises(ValueError, match="colour"):
        merge.upsert(target, make_df(spark, [("a", "red")], "id string, colour string"))


def test_upsert_broadcasts_only_small_batches(spark, target):
    batch_df = make_df(spark, [("a", "New")], "id string, city string")
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "LeftAnti, BuildRight" in get_physical_plan(
            merge.upsert(target, batch_df)
        )
        assert "Broadcast" not in get_physical_plan(
            merge.upsert(target, batch_df, broadcast_bytes=0)
        )


def test_multi_batch_merge_matches_sequential_daily_merges(spark, awkward_dir):
    target_df = read_table(spark, awkward_dir, "incidents")
    target_df = target_df.select(
        "id", "battalion", "city", "box", "ems_units", "incident_date", "point"
    )
    due_df = materialize(
        records.due_records(read_table(spark, awkward_dir, "feed_records"))
    )
    sequential_df = target_df
    for day in sorted(merge.collect_batch_columns(due_df)):
        sequential_df = materialize(
            merge.merge_batches(
                sequential_df, due_df.filter(due_df.logical_date == day)
            )
        )
    assert rows_of(
        merge.merge_batches(target_df, due_df, broadcast_bytes=0)
    ) == rows_of(sequential_df)


def test_unquoted_json_number_preserves_decimal_precision(spark):
    amount = "12345678901234567890.123456789"
    feed_df = make_feed_df(
        spark, {DAY: [f'{{"id": 7, "estimated_property_loss": {amount}}}']}
    )
    checked_df = records.check_records(feed_df).select(
        "id", "estimated_property_loss", "fault"
    )
    assert rows_of(checked_df) == [("7", Decimal(amount), None)]


def test_records_to_table_resolves_column_name_collisions(spark):
    feed_df = make_feed_df(
        spark, {DAY: [{"id": "a", "ID": "b", "x.y": 1, "page_no": "c", "": "d"}]}
    )
    (row,) = records.records_to_table(feed_df).collect()
    values = [row[name] for name in ("id", "ID_2", "x.y", "page_no", "page_no_2", "_2")]
    assert values == ["a", "b", "1", 0, "c", "d"]
