"""Queries that run a load or merge job and return its published output."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators import exports
from emberlake.operators.columns import collapse_columns
from emberlake.operators.groups import broadcast_if_small
from emberlake.operators.merge import merge_batches
from emberlake.plans import bulk_load as bulk
from emberlake.plans import daily_load, upserts
from emberlake.plans.backfill import backfill
from emberlake.plans.compaction import compact
from emberlake.plans.extract import deliver_batch, extract_pages
from emberlake.plans.marts import read_marts
from emberlake.plans.replay import replay_quarantine
from emberlake.plans.warehouse import build_warehouse
from emberlake.queries.trial import (
    SUMMARY_COLUMNS,
    Sandbox,
    read_feed,
    materialize_due_records,
    summarize_incidents,
)
from emberlake.schema import COLUMNS
from emberlake.session import run_concurrently, create_small_df, tuned
from emberlake.sources.feed import list_batch_dates
from emberlake.sources.paged import TableSource
from emberlake.sources.tables import read_for_parsing, read_table
from emberlake.storage.incidents import IncidentTable
from emberlake.storage.scratch import ScratchSpace

FIRST_LOAD = date(2025, 6, 1)
SECOND_LOAD = date(2025, 6, 2)
EXPORT_DATE = date(2025, 6, 8)
# Maps JSON keys newly added by the source to their target column names.
ADDED_KEYS = {":@zone_ref": "zone_ref", "review.state": "review_state"}

_ATTEMPT_SCHEMA = (
    "attempt string, offered_rows bigint, missing_id_rows bigint, repeated_ids bigint, "
    "bad_value_rows bigint, published boolean, visible_rows bigint, newest_change timestamp_ntz"
)


@tuned
def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the CSV export and return the typed incident table, deduplicated by id."""
    with Sandbox(spark, data_dir) as sandbox:
        bulk.bulk_load(spark, sandbox.land_export(), sandbox.table("incidents"))
    return summarize_incidents(spark.table(sandbox.table("incidents")))


@tuned
def bulk_reload_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published state after strict reloads of the raw and then the cleaned export."""
    table = Sandbox(spark, data_dir).adopt_incidents()

    def attempt_reload(name: str, export_df: DataFrame) -> dict:
        result = bulk.reload_strictly(spark, export_df, table)
        table_stats_df = spark.table(table).selectExpr(
            "count(*) AS visible_rows", "max(data_as_of) AS newest_change"
        )
        return {"attempt": name, **asdict(result), **table_stats_df.first().asDict()}

    raw_df = read_for_parsing(spark, data_dir, "incident_export")
    with ScratchSpace(spark) as scratch:
        typed_df = scratch.save(exports.cast_export(raw_df))
        first_attempt, cleaned_df = run_concurrently(
            spark,
            lambda: attempt_reload("raw", typed_df),
            lambda: scratch.save(exports.filter_loadable_rows(typed_df)),
        )
        return create_small_df(
            spark,
            [first_attempt, attempt_reload("repaired", cleaned_df)],
            _ATTEMPT_SCHEMA,
        )


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows a bulk load rejects, with reasons, so they can be fixed upstream."""
    raw_df = read_for_parsing(spark, data_dir, "incident_export")
    table = Sandbox(spark, data_dir).table("incidents")
    return bulk.quarantine_export(spark, raw_df, table).drop("cells")


def incremental_load(
    spark: SparkSession, data_dir: str, day: date = FIRST_LOAD
) -> DataFrame:
    """Run one daily load from landed JSON files and return the incident table."""
    with Sandbox(spark, data_dir) as sandbox:
        table = sandbox.adopt_incidents()
        daily_load.load_day(spark, sandbox.land_feed(day, day), table, day)
    return summarize_incidents(spark.table(table))


@tuned
def extract_and_load(
    spark: SparkSession,
    data_dir: str,
    day: date = EXPORT_DATE,
    lookback_days: int = 8,
    page_size: int = 250,
) -> DataFrame:
    """Run a daily paginated extract, batch delivery and merge, and return the incident table.

    The export's loadable rows simulate the source, and the lookback extends to the stored table's
    snapshot date. The extract is interrupted after its first page and then resumed.
    """
    typed_df = exports.cast_export(read_for_parsing(spark, data_dir, "incident_export"))
    with Sandbox(spark, data_dir) as sandbox, ScratchSpace(spark) as scratch:
        source = TableSource(
            scratch.save(exports.filter_loadable_rows(typed_df).selectExpr(*COLUMNS))
        )
        table = sandbox.adopt_incidents()
        feed_dir = f"{sandbox.landing.path}/feed"
        extract_args = (
            spark,
            source,
            f"{sandbox.landing.path}/pages",
            day,
            lookback_days,
            page_size,
            table,
        )
        extract_pages(*extract_args, stop_at_page=1)
        pull = extract_pages(*extract_args)
        deliver_batch(spark, pull, feed_dir, day)
        daily_load.load_day(spark, feed_dir, table, day, lookback_days)
    return summarize_incidents(spark.table(table))


def incremental_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending batches with one simulated interruption and return the incident table.

    The first half of the batches is published. The rest is written but not published, and a new
    run then resumes using only the persisted state.
    """
    with Sandbox(spark, data_dir) as sandbox:
        table = sandbox.adopt_incidents()
        feed_dir = sandbox.land_feed()
        batch_dates = list_batch_dates(spark, feed_dir)
        midpoint_date = max(batch_dates[: len(batch_dates) // 2], default=date.min)
        daily_load.load_pending(spark, feed_dir, table, through=midpoint_date)
        daily_load.load_pending(spark, feed_dir, table, publish=False)
        daily_load.load_pending(spark, feed_dir, table)
    return summarize_incidents(spark.table(table))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all daily loads and return the ledger of before, after, inserted and updated counts."""
    table = Sandbox(spark, data_dir).adopt_incidents()
    daily_load.load_feed(spark, read_feed(spark, data_dir), table)
    IncidentTable(spark, table).require_row_count()
    return daily_load.ledger_of(spark, table).read()


def checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published state after each daily load when any invalid record fails its batch."""
    table = Sandbox(spark, data_dir).adopt_incidents()
    return daily_load.load_strictly(spark, read_feed(spark, data_dir), table)


def table_compaction(
    spark: SparkSession, data_dir: str, after: date = EXPORT_DATE
) -> DataFrame:
    """Run all loads with a compaction partway and return the table, flagging uncompacted rows.

    The compaction is interrupted once between writing and publishing, and then rerun.
    """
    with Sandbox(spark, data_dir) as sandbox:
        table = sandbox.adopt_incidents()
        feed_dir = sandbox.land_feed()
        daily_load.load_pending(spark, feed_dir, table, through=after)
        compact(spark, table, publish=False)
        compact(spark, table, reclaim=True)
        daily_load.load_pending(spark, feed_dir, table)
    pending_df = (
        IncidentTable(spark, table).pending_ids().selectExpr("id", "true AS is_pending")
    )
    flagged_df = spark.table(table).join(broadcast_if_small(pending_df), "id", "left")
    return collapse_columns(
        flagged_df.fillna(False, "is_pending"), SUMMARY_COLUMNS, after=["is_pending"]
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add columns for two new keys, replay records quarantined for them and return the table."""
    with Sandbox(spark, data_dir) as sandbox:
        table = sandbox.adopt_incidents()
        feed_dir = sandbox.land_feed()
        daily_load.load_pending(spark, feed_dir, table)
        replay_quarantine(
            spark, table, feed_dir, f"{table}_feed_quarantine", ADDED_KEYS
        )
    return collapse_columns(
        spark.table(table), [*SUMMARY_COLUMNS, *ADDED_KEYS.values()]
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each id's last due record as a full row and return the incident table."""
    table = Sandbox(spark, data_dir).adopt_incidents()
    upserts.replace_rows(spark, read_feed(spark, data_dir), table)
    return summarize_incidents(spark.table(table))


def upsert_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the table after all daily merges, each updating only the columns in its batch."""
    due_df = materialize_due_records(
        spark, read_feed(spark, data_dir), "shape", *COLUMNS
    )
    return summarize_incidents(
        merge_batches(read_table(spark, data_dir, "incidents"), due_df)
    )


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert by `data_as_of` so late batches can't overwrite newer rows, and return the table."""
    table = Sandbox(spark, data_dir).adopt_incidents()
    upserts.keep_newest(spark, read_feed(spark, data_dir), table)
    return summarize_incidents(spark.table(table))


def upsert_touched_months(
    spark: SparkSession, data_dir: str, day: date = SECOND_LOAD
) -> DataFrame:
    """Merge one batch into a month-partitioned table and reconcile row counts per month."""
    table = Sandbox(spark, data_dir).table("incidents_by_month")
    upserts.store_by_month(spark, read_table(spark, data_dir, "incidents"), table)
    return upserts.merge_into_months(spark, read_feed(spark, data_dir, day, day), table)


def outage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all daily loads, then apply the backfill pulls and return the repaired rows."""
    table = Sandbox(spark, data_dir).adopt_incidents()
    daily_load.load_feed(spark, read_feed(spark, data_dir), table)
    return backfill(spark, read_for_parsing(spark, data_dir, "backfill_pages"), table)


@tuned
def warehouse_build(
    spark: SparkSession, data_dir: str, exported: date = EXPORT_DATE
) -> DataFrame:
    """Build a warehouse from landed files, stopping and resuming halfway, and return its marts."""
    with Sandbox(spark, data_dir) as sandbox:
        landed_paths = run_concurrently(
            spark, sandbox.land_export, lambda: sandbox.land_feed(first=exported)
        )
        build_warehouse(
            spark, *landed_paths, sandbox.namespace, exported, last_stage="calendar"
        )
        build_warehouse(spark, *landed_paths, sandbox.namespace, exported)
    return read_marts(spark, sandbox.namespace)
