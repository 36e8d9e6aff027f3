"""Streaming daily counts, maintained incrementally without rewriting the incident table.

A correction must decrement the count of the incident's previous group (day and area).
`<table>_places` therefore logs the group of each id that the feed inserted or reassigned. All other
ids are looked up in `<table>_start`, a snapshot of the key and group columns taken on the first run.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.sql import literal
from emberlake.operators import marts
from emberlake.operators.calendar import build_calendar, with_day_flags
from emberlake.operators.columns import union_batches
from emberlake.operators.groups import last_per_key
from emberlake.operators.merge import (
    collect_batch_columns,
    filter_by_keys,
    compute_row_changes,
)
from emberlake.operators.records import due_records
from emberlake.schema import (
    ARRIVAL_ORDER_COLUMNS,
    COLUMN_TYPES,
    KEY,
    MART_GROUP_COLUMNS,
    to_ddl,
)
from emberlake.session import run_concurrently
from emberlake.storage.logs import LogTable
from emberlake.storage.published import PublishedTable
from emberlake.storage.scratch import ScratchSpace
from emberlake.streaming.deliveries import on_each_delivery

_INCIDENT_GROUP_SCHEMA = (
    to_ddl({name: COLUMN_TYPES[name] for name in (KEY, *MART_GROUP_COLUMNS)})
    + ", as_of date"
)


def start_mart_counts(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    checkpoint_dir: str,
    starting_table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts per day and area in `table`, based on `starting_table` merged with the feed."""
    counts_table = PublishedTable(spark, table)
    if not counts_table.version:
        incidents_df = spark.table(starting_table).select(KEY, *MART_GROUP_COLUMNS)
        snapshot_df = PublishedTable(spark, f"{table}_start").replace(incidents_df)
        initial_counts_df = _with_calendar_flags(marts.count_by_day(snapshot_df))
        counts_table.replace(
            initial_counts_df, notes={"counted_through": date.min.isoformat()}
        )
    handler = partial(count_delivery, table=table)
    return on_each_delivery(spark, feed_dir, checkpoint_dir, handler, [table], every)


def count_delivery(spark: SparkSession, delivery_df: DataFrame, table: str) -> None:
    """Update the counts for ids that the delivery inserts or reassigns to another group."""
    counts_table = PublishedTable(spark, table)
    high_water_mark = literal(date.fromisoformat(counts_table.notes["counted_through"]))
    group_log = LogTable(spark, f"{table}_places", [KEY, "as_of"]).create_if_absent(
        _INCIDENT_GROUP_SCHEMA
    )
    with ScratchSpace(spark) as scratch:
        due_df = due_records(delivery_df.filter(f"logical_date > {high_water_mark}"))
        due_df = scratch.save(
            due_df.select(KEY, "shape", *ARRIVAL_ORDER_COLUMNS, *MART_GROUP_COLUMNS)
        )
        columns_by_batch = collect_batch_columns(due_df)
        if not columns_by_batch:
            return
        latest_batch_date = literal(max(columns_by_batch))

        # Ignore groups logged by a delivery whose counts were never published.
        snapshot_df = PublishedTable(spark, f"{table}_start").read()
        history_df = union_batches(
            snapshot_df, group_log.read().filter(f"as_of <= {high_water_mark}")
        )
        current_df = last_per_key(
            filter_by_keys(history_df, due_df.select(KEY)), [KEY], ["as_of"]
        ).drop("as_of")
        changes_df = scratch.save(
            compute_row_changes(current_df, due_df, columns_by_batch).filter(
                "NOT before <=> after"
            )
        )

        restated_df = marts.apply_count_deltas(
            counts_table.read(), marts.compute_count_deltas(changes_df)
        )
        non_empty_df = restated_df.filter("count_after > 0")
        updated_df = _with_calendar_flags(
            non_empty_df.selectExpr(
                *MART_GROUP_COLUMNS, "count_after AS incident_count"
            )
        )
        new_groups_df = changes_df.selectExpr(
            KEY, "after.*", f"{latest_batch_date} AS as_of"
        )
        draft, _ = run_concurrently(
            spark,
            lambda: counts_table.write_draft(updated_df),
            lambda: group_log.append(
                new_groups_df, within=f"as_of = {latest_batch_date}"
            ),
        )
    counts_table.publish(
        draft, notes={"counted_through": max(columns_by_batch).isoformat()}
    )


def _with_calendar_flags(counts_df: DataFrame) -> DataFrame:
    return with_day_flags(
        counts_df, build_calendar(counts_df.sparkSession), "is_weekend", "is_holiday"
    )
