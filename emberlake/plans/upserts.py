"""Alternatives to the daily load that use a different conflict resolution rule or table layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberlake.functions.dates import LOOKBACK_DAYS, period_start
from emberlake.operators.checks import require_primary_key
from emberlake.operators.columns import union_batches
from emberlake.operators.merge import (
    merge_batches,
    merge_affected_rows,
    get_latest_versions,
    compute_row_changes,
)
from emberlake.plans.batches import check_feed, quarantine_invalid_records
from emberlake.schema import KEY
from emberlake.session import run_concurrently, create_small_df, tuned
from emberlake.storage import catalog
from emberlake.storage.incidents import COPIES, IncidentTable
from emberlake.storage.layout import repartition_by_period
from emberlake.storage.published import PeriodPartitionedTable
from emberlake.storage.scratch import ScratchSpace

_MONTH_COUNTS = ("rows_before", "inserted", "moved_in", "moved_out", "rows_after")


@tuned
def replace_rows(
    spark: SparkSession,
    feed_df: DataFrame,
    table: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Upsert each id's last due record as a full row, even if it is older than the stored row."""
    incident_table = IncidentTable(spark, table)
    with ScratchSpace(spark) as scratch:
        batches = check_feed(feed_df, scratch, lookback_days, incident_table.added_keys)
        replaced_df, _ = run_concurrently(
            spark,
            lambda: scratch.save(incident_table.rows_of(batches.due)),
            lambda: quarantine_invalid_records(spark, batches, table),
        )
        if due_count := sum(batches.due_counts.values()):
            columns_by_batch = dict.fromkeys(batches.dates, incident_table.column_types)
            merged_df = merge_affected_rows(
                replaced_df.select(*incident_table.column_types),
                batches.due,
                columns_by_batch,
            )
            incident_table.publish_checked(
                incident_table.write_changes(merged_df, replaced_df, due_count)
            )


@tuned
def keep_newest(spark: SparkSession, feed_df: DataFrame, table: str) -> None:
    """Upsert full rows, keeping the version of each id with the latest `data_as_of`.

    Rows track their source record internally, so ties are broken deterministically regardless of
    batch load order. The table is not written if a batch contains no newer versions.
    """
    incident_table = IncidentTable(spark, table)
    with ScratchSpace(spark) as scratch:
        batches = check_feed(feed_df, scratch, added_keys=incident_table.added_keys)
        valid_df = batches.records.filter("fault IS NULL")
        existing_df, _ = run_concurrently(
            spark,
            lambda: scratch.save(incident_table.rows_of(valid_df)),
            lambda: quarantine_invalid_records(spark, batches, table),
        )
        latest_df = scratch.save(
            get_latest_versions(
                existing_df.drop("plain_day", "layer", COPIES), valid_df
            )
        )
        if upsert_count := latest_df.count():
            replaced_df = existing_df.join(latest_df, KEY, "left_semi")
            incident_table.publish_checked(
                incident_table.write_changes(latest_df, replaced_df, upsert_count)
            )


@tuned
def store_by_month(spark: SparkSession, incidents_df: DataFrame, table: str) -> None:
    """Write incidents with one `period` partition per month, plus one for null dates."""
    monthly_table = PeriodPartitionedTable(spark, table)
    monthly_table.publish(
        monthly_table.write_draft(
            repartition_by_period(incidents_df, "month", "incident_date", KEY)
        )
    )


@tuned
def merge_into_months(
    spark: SparkSession,
    feed_df: DataFrame,
    table: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Apply the daily merge to a month-partitioned table, rewriting only affected partitions.

    A correction can move a row between months, so both partitions are replaced atomically. Other
    partitions are only scanned for the batch's ids. Returns a row count reconciliation per month.
    """
    monthly_table = PeriodPartitionedTable(spark, table)
    before_df = monthly_table.read_periods()
    with ScratchSpace(spark) as scratch:
        batches = check_feed(feed_df, scratch, lookback_days)
        changes_df = compute_row_changes(
            before_df.select(KEY, "incident_date"), batches.due, batches.columns
        )
        change_counts_df = _count_changes_by_month(changes_df)
        change_counts, _ = run_concurrently(
            spark,
            change_counts_df.collect,
            lambda: quarantine_invalid_records(spark, batches, table),
        )
        affected_months = [row.period for row in change_counts]
        if affected_months:
            existing_df = monthly_table.read_periods(affected_months).drop("period")
            merged_df = merge_batches(existing_df, batches.due, batches.columns)
            draft = monthly_table.write_draft(
                repartition_by_period(merged_df, "month", "incident_date", KEY)
            )
            require_primary_key(draft.rows, [KEY])
            monthly_table.publish(draft, replaces=affected_months)

    counts_df = union_batches(
        before_df.groupBy("period").agg(expr("count(*) AS rows_before")),
        create_small_df(
            spark,
            (row.asDict() for row in change_counts),
            catalog.get_schema_ddl(change_counts_df),
        ),
        monthly_table.read_periods()
        .groupBy("period")
        .agg(expr("count(*) AS rows_after")),
    )
    return counts_df.groupBy(expr("period AS month_start")).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in _MONTH_COUNTS),
        expr("count(inserted) > 0 AS touched"),
    )


def _count_changes_by_month(changes_df: DataFrame) -> DataFrame:
    """Count the ids inserted into, moved into and moved out of each affected month."""
    dates_df = changes_df.selectExpr(
        "before IS NULL AS is_new",
        "before.incident_date AS old",
        "after.incident_date AS new",
    )
    months_df = dates_df.withColumns(
        {column: period_start(column, "month") for column in ("old", "new")}
    )
    unpivoted_df = months_df.selectExpr(
        "is_new",
        "NOT (is_new OR old <=> new) AS moved",
        "stack(2, old, false, new, true) AS (period, arrives)",
    )
    return (
        unpivoted_df.filter("arrives OR NOT is_new")
        .groupBy("period")
        .agg(
            expr("count_if(is_new) AS inserted"),
            expr("count_if(moved AND arrives) AS moved_in"),
            expr("count_if(moved AND NOT arrives) AS moved_out"),
        )
    )
