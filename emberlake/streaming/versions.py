"""Streaming jobs that track report versions, keyed by id and `data_as_of`.

Both jobs maintain append-only logs but scan only a small part of them. A due record's change time
is never before its batch's cutoff, so files whose `change_day` values are all older are skipped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.sql import literal
from emberlake.operators.columns import union_batches
from emberlake.operators.merge import filter_by_keys
from emberlake.operators.records import due_records
from emberlake.operators.sequences import with_running_aggregate
from emberlake.schema import ARRIVAL_ORDER_COLUMNS, KEY
from emberlake.storage.logs import LogTable
from emberlake.storage.published import PublishedTable
from emberlake.storage.scratch import ScratchSpace
from emberlake.streaming.deliveries import on_each_delivery

_VERSION_KEY = (KEY, "data_as_of")
_VERSION_SCHEMA = "id string, data_as_of timestamp_ntz, change_day date"
_CHANGE_DAY_EXPR = "CAST(data_as_of AS date) AS change_day"


def start_change_log(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first due record of each version, including its payload, to `table`."""
    _create_change_log(spark, table)
    handler = partial(log_versions, table=table)
    return on_each_delivery(spark, feed_dir, checkpoint_dir, handler, [table], every)


def log_versions(spark: SparkSession, delivery_df: DataFrame, table: str) -> None:
    """Deduplicate the delivery's due records by version and append the versions not yet logged."""
    details_expr = "struct(record_id, logical_date, incident_date, payload)"
    first_record = expr(
        f"min_by({details_expr}, struct({', '.join(ARRIVAL_ORDER_COLUMNS)})) AS first"
    )
    versions_df = due_records(delivery_df).groupBy(*_VERSION_KEY).agg(first_record)
    with ScratchSpace(spark) as scratch:
        versions_df = scratch.save(
            versions_df.selectExpr(*_VERSION_KEY, _CHANGE_DAY_EXPR, "first.*")
        )
        if change_day_filter := _build_change_day_filter(versions_df):
            _create_change_log(spark, table).append(
                versions_df, within=change_day_filter
            )


def start_stale_alerts(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    checkpoint_dir: str,
    starting_table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert to `table` for each due record older than a previously seen version.

    Loading such a record would undo a correction. An id's previous versions come from its row in
    `starting_table` (snapshotted to `<table>_start` on the first run) and from its earlier due
    records (logged in `<table>_seen`).
    """
    _create_alert_logs(spark, table)
    snapshot_table = PublishedTable(spark, f"{table}_start")
    if not snapshot_table.version:
        versions_df = spark.table(starting_table).selectExpr(
            *_VERSION_KEY, _CHANGE_DAY_EXPR
        )
        snapshot_table.replace(versions_df.sortWithinPartitions("change_day"))
    handler = partial(raise_stale_alerts, table=table)
    return on_each_delivery(spark, feed_dir, checkpoint_dir, handler, [table], every)


def raise_stale_alerts(spark: SparkSession, delivery_df: DataFrame, table: str) -> None:
    """Alert on stale due records, then log the delivery's latest version of each id."""
    alert_log, seen_log = _create_alert_logs(spark, table)
    with ScratchSpace(spark) as scratch:
        due_df = scratch.save(
            due_records(delivery_df).selectExpr(
                *_VERSION_KEY, *ARRIVAL_ORDER_COLUMNS, _CHANGE_DAY_EXPR
            )
        )
        change_day_filter = _build_change_day_filter(due_df)
        if not change_day_filter:
            return
        # Logged records retain their arrival order so that they can't make earlier records look
        # stale during a replay. Snapshot rows have no arrival order and sort first.
        snapshot_df = PublishedTable(spark, f"{table}_start").read()
        history_df = filter_by_keys(
            union_batches(snapshot_df, seen_log.read()).filter(change_day_filter),
            due_df.select(KEY),
        )
        timeline_df = union_batches(
            history_df, due_df.selectExpr("*", "true AS is_new")
        )
        running_max_df = with_running_aggregate(
            timeline_df,
            [KEY],
            ARRIVAL_ORDER_COLUMNS,
            F.max,
            "data_as_of",
            "newest_seen",
            scratch,
        )
        alert_log.append(
            running_max_df.filter("is_new AND data_as_of < newest_seen"),
            within=change_day_filter,
        )

        latest_version = expr(
            f"max(struct(data_as_of, {', '.join(ARRIVAL_ORDER_COLUMNS)}, change_day)) AS newest"
        )
        seen_log.append(
            due_df.groupBy(KEY).agg(latest_version).select(KEY, "newest.*"),
            within=change_day_filter,
        )


def _build_change_day_filter(df: DataFrame) -> str | None:
    """Return a SQL predicate for days on or after the earliest change, or None if `df` is empty."""
    (min_change_day,) = df.selectExpr("min(change_day)").first()
    return min_change_day and f"change_day >= {literal(min_change_day)}"


def _create_change_log(spark: SparkSession, table: str) -> LogTable:
    details_schema = "record_id bigint, logical_date date, incident_date timestamp_ntz, payload string"
    return LogTable(spark, table, _VERSION_KEY).create_if_absent(
        f"{_VERSION_SCHEMA}, {details_schema}"
    )


def _create_alert_logs(spark: SparkSession, table: str) -> tuple[LogTable, LogTable]:
    record_schema = (
        f"record_id bigint, logical_date date, page_no int, {_VERSION_SCHEMA}"
    )
    return (
        LogTable(spark, table, ARRIVAL_ORDER_COLUMNS).create_if_absent(
            f"{record_schema}, newest_seen timestamp_ntz"
        ),
        LogTable(spark, f"{table}_seen", _VERSION_KEY).create_if_absent(record_schema),
    )
