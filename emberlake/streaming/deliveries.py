"""Shared micro-batch processing for the streaming jobs.

A delivery is one micro-batch: all files that landed since the previous one. Jobs that depend on
arrival order require daily batches to land complete and in date order, and fail otherwise.

No job uses a watermark, since corrections can arrive for reports of any age. State is kept in
regular tables instead. Spark replays the last micro-batch after a failure, so every handler must
be idempotent.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberlake.operators.checks import CheckFailed
from emberlake.session import tuned
from emberlake.sources.feed import stream_feed
from emberlake.storage import files


@tuned
def on_each_delivery(
    spark: SparkSession,
    feed_dir: str,
    checkpoint_dir: str,
    handler: Callable[..., None],
    tables_to_refresh: list[str],
    every: str | None = None,
    in_order: bool = True,
    with_dates: bool = False,
) -> StreamingQuery:
    """Start a stream that calls `handler` with each micro-batch's session and DataFrame.

    If `every` is a trigger interval such as "10 minutes", the stream keeps running. Otherwise it
    stops after processing all available files. Either way it resumes from `checkpoint_dir`.

    Every action on a micro-batch parses its files again. To save a scan, `with_dates` passes the
    dates collected during order validation to `handler` as `delivered`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker_dir = f"{checkpoint_dir}/newest_batch"
        batch_dates = (
            _validate_delivery_order(batch_df, batch_id, marker_dir)
            if in_order
            else None
        )
        handler_kwargs = {"delivered": batch_dates} if with_dates else {}
        handler(batch_df.sparkSession, batch_df, **handler_kwargs)
        # The stream runs in a cloned session, so the original session's file listings are stale.
        for table in tables_to_refresh:
            if spark.catalog.tableExists(table):
                spark.catalog.refreshTable(table)

    writer = stream_feed(spark, feed_dir).writeStream.foreachBatch(process_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def _validate_delivery_order(
    batch_df: DataFrame, batch_id: int, marker_dir: str
) -> set[date]:
    """Validate that a micro-batch is in date order, and return its distinct logical dates.

    Raises `CheckFailed` for records at or before the last processed date, which would be mistaken
    for a replay. Each micro-batch stores its high-water mark in a file named after its batch id.
    """
    spark = batch_df.sparkSession
    last_processed_date = date.min
    if batch_id:
        last_processed_date = date.fromisoformat(
            files.read_text(spark, f"{marker_dir}/{batch_id - 1}")
        )
    # The struct stops collect_set from dropping null dates, so undated records can be detected.
    min_date, max_date, date_rows = batch_df.selectExpr(
        "min(logical_date)", "max(logical_date)", "collect_set(struct(logical_date))"
    ).first()
    if min_date and min_date <= last_processed_date:
        raise CheckFailed(
            f"records of {min_date} landed after the batch of {last_processed_date} was handled"
        )
    if not files.exists(spark, f"{marker_dir}/{batch_id}"):
        files.create_text_file(
            spark,
            f"{marker_dir}/{batch_id}",
            (max_date or last_processed_date).isoformat(),
        )
    return {logical_date for (logical_date,) in date_rows}
