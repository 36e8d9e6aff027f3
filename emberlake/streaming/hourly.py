"""Hourly metrics for source change volume and late-arriving records.

Distinct counts are not additive across micro-batches, so each due record is logged as a narrow row
in `<table>_changes`, and the hours that a micro-batch can affect are recomputed from that log.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.dates import truncate_to_hour
from emberlake.functions.sql import literal, null_safe_in
from emberlake.operators.records import due_records
from emberlake.schema import ARRIVAL_ORDER_COLUMNS, KEY
from emberlake.storage.logs import LogTable
from emberlake.storage.published import PublishedTable
from emberlake.storage.scratch import ScratchSpace
from emberlake.streaming.deliveries import on_each_delivery

LATE_AFTER_HOURS = 24

_HOURLY_SCHEMA = "hour_start timestamp_ntz, record_count bigint, distinct_ids bigint, late_records bigint"


def start_hourly_changes(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream counts of records, distinct ids and late records per `data_as_of` hour to `table`."""
    PublishedTable(spark, table).create_if_absent(_HOURLY_SCHEMA)
    handler = partial(count_hours, table=table)
    return on_each_delivery(
        spark, feed_dir, checkpoint_dir, handler, [table], every, in_order=False
    )


def count_hours(spark: SparkSession, batch_df: DataFrame, table: str) -> None:
    """Log the batch's due records and recompute hourly counts from its earliest change date on."""
    hourly_table = PublishedTable(spark, table).create_if_absent(_HOURLY_SCHEMA)
    change_log = LogTable(spark, f"{table}_changes", ARRIVAL_ORDER_COLUMNS)
    changes_df = due_records(batch_df).select(
        *ARRIVAL_ORDER_COLUMNS,
        KEY,
        expr("CAST(data_as_of AS date) AS change_day"),
        truncate_to_hour("data_as_of").alias("hour_start"),
        expr(f"fetched_at > data_as_of + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late"),
    )
    with ScratchSpace(spark) as scratch:
        changes_df = scratch.save(changes_df)
        date_summary_df = changes_df.selectExpr(
            "min(change_day)", "collect_set(logical_date)"
        )
        min_change_date, batch_dates = date_summary_df.first()
        if not batch_dates:
            return
        change_log.append(changes_df, within=null_safe_in("logical_date", batch_dates))

    affected_df = change_log.read().filter(f"change_day >= {literal(min_change_date)}")
    recomputed_df = affected_df.groupBy("hour_start").agg(
        expr("count(*) AS record_count"),
        expr("count(DISTINCT id) AS distinct_ids"),
        expr("count_if(is_late) AS late_records"),
    )
    unchanged_df = hourly_table.read().filter(
        f"CAST(hour_start AS date) < {literal(min_change_date)}"
    )
    hourly_table.replace(unchanged_df.unionByName(recomputed_df))
