"""Streaming validation that routes each record to a typed output table or to quarantine."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.sql import null_safe_in
from emberlake.operators.records import check_batches
from emberlake.schema import ARRIVAL_ORDER_COLUMNS, INCIDENT_SCHEMA
from emberlake.session import run_concurrently
from emberlake.storage.logs import LogTable
from emberlake.storage.scratch import ScratchSpace
from emberlake.streaming.deliveries import on_each_delivery

_ENVELOPE_SCHEMA = (
    "record_id bigint, logical_date date, page_no int, fetched_at timestamp_ntz"
)


def start_validation(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append typed due records to `table` and all others, with a reason, to `<table>_quarantine`.

    Each record is written exactly once to one of the two tables, regardless of file arrival order.
    """
    output_tables = [log.name for log in _create_output_tables(spark, table)]
    handler = partial(validate_delivery, table=table)
    return on_each_delivery(
        spark, feed_dir, checkpoint_dir, handler, output_tables, every, in_order=False
    )


def validate_delivery(spark: SparkSession, delivery_df: DataFrame, table: str) -> None:
    """Parse the delivery once and split it into accepted and quarantined records."""
    accepted_table, quarantine_table = _create_output_tables(spark, table)
    quarantine_columns = {
        "reason": expr("coalesce(fault, 'not_due')"),
        "payload": expr("if(is_due, NULL, payload)"),
    }
    with ScratchSpace(spark) as scratch:
        records_df = scratch.save(
            check_batches(delivery_df).withColumns(quarantine_columns).drop("shape")
        )
        batch_dates = [
            day for (day,) in records_df.select("logical_date").distinct().collect()
        ]
        date_filter = null_safe_in("logical_date", batch_dates)
        run_concurrently(
            spark,
            lambda: accepted_table.append(records_df.filter("is_due"), date_filter),
            lambda: quarantine_table.append(
                records_df.filter("NOT is_due"), date_filter
            ),
        )


def _create_output_tables(spark: SparkSession, table: str) -> tuple[LogTable, LogTable]:
    accepted_table = LogTable(
        spark, table, ARRIVAL_ORDER_COLUMNS, partition_by="logical_date"
    )
    quarantine_table = LogTable(spark, f"{table}_quarantine", ARRIVAL_ORDER_COLUMNS)
    return (
        accepted_table.create_if_absent(f"{_ENVELOPE_SCHEMA}, {INCIDENT_SCHEMA}"),
        quarantine_table.create_if_absent(
            f"{_ENVELOPE_SCHEMA}, reason string, payload string"
        ),
    )
