"""Streaming upserts of feed batches into the incident table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.sql import null_safe_in
from emberlake.plans.daily_load import load_feed, with_later_batches
from emberlake.storage.incidents import IncidentTable
from emberlake.streaming.deliveries import on_each_delivery


def start_upsert(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run the daily load on each delivery and publish the result atomically."""
    output_tables = [
        table + suffix for suffix in ("", "_feed_quarantine", "_extracts", "_ledger")
    ]
    handler = partial(merge_delivery, table=table)
    return on_each_delivery(
        spark, feed_dir, checkpoint_dir, handler, output_tables, every, with_dates=True
    )


def merge_delivery(
    spark: SparkSession,
    delivery_df: DataFrame,
    table: str,
    delivered: set[date] | None = None,
) -> None:
    """Merge the delivery's batches into the table, skipping those already loaded.

    Pass the batch dates as `delivered`, if known, to avoid an extra scan of the files.
    """
    incident_table = IncidentTable(spark, table)
    if delivered is None:
        delivered = {
            day for (day,) in delivery_df.select("logical_date").distinct().collect()
        }
    new_dates = {day for day in delivered if day > incident_table.covered_through}
    dates_to_load = with_later_batches(
        incident_table, new_dates - set(incident_table.loaded_batches), delivered
    )
    load_feed(
        spark, delivery_df.filter(null_safe_in("logical_date", dates_to_load)), table
    )
