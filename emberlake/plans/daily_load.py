"""Daily incremental load: upsert the feed's recent changes into the incident table.

For a table `t`, the load also maintains `t_feed_quarantine` (invalid records), `t_extracts` (one
profile per batch) and `t_ledger` (row counts before and after each batch), and logs its runtime in
the run history. Loaded batch dates are committed atomically with the rows, so a load can be safely
rerun after an interruption at any point. Only the rows of ids due for loading are written.

A late-arriving batch is merged together with the already loaded batches that follow it, so the
result is the same as if all batches had arrived in date order.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from emberlake.functions.dates import (
    LOOKBACK_DAYS,
    get_lookback_cutoff,
    timestamp_literal,
)
from emberlake.operators import metrics
from emberlake.operators.checks import CheckFailed
from emberlake.operators.merge import merge_affected_rows, overwritten_columns
from emberlake.plans.batches import Batches, check_feed, quarantine_invalid_records
from emberlake.plans.history import recorded_step
from emberlake.session import run_concurrently, create_small_df, tuned
from emberlake.sources.feed import list_batch_dates, read_batches
from emberlake.storage.incidents import ValidatedStagedVersion, IncidentTable
from emberlake.storage.logs import LogTable
from emberlake.storage.scratch import ScratchSpace

_OUTCOME_SCHEMA = (
    "logical_date date, outcome string, faulty_records bigint, visible_rows bigint, "
    "recent_rows bigint"
)


def load_day(
    spark: SparkSession,
    feed_folder: str,
    table: str,
    logical_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> list[dict]:
    """Merge one landed batch, even if it was already loaded, and return its ledger rows."""
    landed_dates = list_batch_dates(spark, feed_folder)
    batch_dates = with_later_batches(
        IncidentTable(spark, table), {logical_date} & set(landed_dates), landed_dates
    )
    return load_feed(
        spark, read_batches(spark, feed_folder, batch_dates), table, lookback_days
    )


def load_pending(
    spark: SparkSession,
    feed_folder: str,
    table: str,
    through: date = date.max,
    lookback_days: int = LOOKBACK_DAYS,
    publish: bool = True,
) -> list[dict]:
    """Merge the landed batches that have not been loaded yet, and return their ledger rows.

    All batches are published in a single atomic commit. Batches after `through` stay pending.
    """
    incidents = IncidentTable(spark, table)
    landed_dates = list_batch_dates(spark, feed_folder)
    pending_dates = {
        day for day in landed_dates if incidents.covered_through < day <= through
    }
    batch_dates = with_later_batches(
        incidents, pending_dates - set(incidents.loaded_batches), landed_dates
    )
    feed = read_batches(spark, feed_folder, batch_dates)
    return (
        load_feed(spark, feed, table, lookback_days, publish)
        if batch_dates
        else _finalize_previous_load(incidents)
    )


def with_later_batches(
    incidents: IncidentTable, days: Collection[date], available_dates: Collection[date]
) -> list[date]:
    """Return `days` plus the dates of all loaded batches after the earliest of them, sorted.

    Later batches take precedence and must be reapplied. Raises `CheckFailed` if one is unavailable.
    """
    first_date = min(days, default=date.max)
    later_dates = [day for day in incidents.loaded_batches if day > first_date]
    if missing_dates := [day for day in later_dates if day not in available_dates]:
        raise CheckFailed(
            f"the batch of {first_date} would undo that of {missing_dates[0]}, which is not at hand"
        )
    return sorted({*days, *later_dates})


@tuned
def load_feed(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    lookback_days: int = LOOKBACK_DAYS,
    publish: bool = True,
) -> list[dict]:
    """Merge complete batches of raw records in date order, and return one ledger row per batch.

    No rows are written if no records are due. With `publish=False`, the merged rows are staged and
    validated but never become visible to readers.
    """
    incidents = IncidentTable(spark, table)
    with ScratchSpace(spark) as scratch, recorded_step(
        spark, table, "daily_load"
    ) as result:
        batches = check_feed(feed, scratch, lookback_days, incidents.added_keys)
        result["row_count"] = sum(batches.due_counts.values()) if publish else 0
        return load_batches(incidents, batches, publish)


def load_batches(
    incidents: IncidentTable, batches: Batches, publish: bool = True
) -> list[dict]:
    """Merge already validated batches and return their ledger rows. See `load_feed`."""
    (staged_version, ledger), *_ = run_concurrently(
        incidents.spark,
        lambda: _write_merged(incidents, batches),
        lambda: quarantine_invalid_records(incidents.spark, batches, incidents.name),
        lambda: _record_extracts(incidents, batches),
        lambda: _record_ledger(incidents),
    )
    if publish and ledger:
        _publish(incidents, staged_version, ledger)
        _record_ledger(incidents)
    return ledger


@tuned
def load_strictly(
    spark: SparkSession, feed: DataFrame, table: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Publish batches one at a time, rejecting any batch that contains an invalid record.

    Rejections are counted by reason in `<table>_refusals`. Returns each batch's outcome with the
    row counts visible afterwards: the total, and the rows changed since the batch's cutoff. A rerun
    skips published batches and loads any rejected batch that has since been fixed.
    """
    incidents = IncidentTable(spark, table)
    outcomes, ledger = [], []
    with ScratchSpace(spark) as scratch, recorded_step(spark, table, "strict_load"):
        batches = check_feed(feed, scratch, lookback_days, incidents.added_keys)
        run_concurrently(
            spark,
            lambda: quarantine_invalid_records(spark, batches, table),
            lambda: _record_rejections(incidents, batches),
            lambda: _record_ledger(incidents),
        )
        visible_counts = None
        for day in batches.dates:
            invalid_count = batches.fault_counts[day]
            outcome = (
                "refused"
                if invalid_count
                else "published" if batches.due_counts[day] else "empty"
            )
            is_loaded = (
                day <= incidents.covered_through or day in incidents.loaded_batches
            )
            if outcome == "published" and not is_loaded:
                batch_dates = with_later_batches(incidents, [day], batches.dates)
                staged_version, entries = _write_merged(
                    incidents, batches.only(batch_dates)
                )
                ledger += entries[:1]
                _publish(incidents, staged_version, ledger)
                visible_counts = None
            if visible_counts is None:
                visible_counts = _count_visible_rows(
                    spark.table(table), batches.dates, lookback_days
                )
            report = {
                "logical_date": day,
                "outcome": outcome,
                "faulty_records": invalid_count,
            }
            outcomes.append({**report, **visible_counts[day]})
    _record_ledger(incidents)
    return create_small_df(spark, outcomes, _OUTCOME_SCHEMA)


def ledger_of(spark: SparkSession, table: str) -> LogTable:
    """Return the table's load ledger. A reloaded batch keeps its original ledger row."""
    ledger = LogTable(spark, f"{table}_ledger", ["logical_date"])
    return ledger.create_if_absent(metrics.LEDGER_SCHEMA)


def _finalize_previous_load(incidents: IncidentTable) -> list[dict]:
    """Sync the ledger when nothing is pending, in case the last load stopped after publishing."""
    _record_ledger(incidents)
    return []


def _write_merged(
    incidents: IncidentTable, batches: Batches
) -> tuple[ValidatedStagedVersion | None, list[dict]]:
    """Stage the merged rows, and reconcile the resulting row count with the batch ledger."""
    due_count = sum(batches.due_counts.values())
    if not due_count:
        row_count = incidents.row_count() if batches.dates else 0
        return None, list(metrics.build_ledger_rows(row_count, batches.due_counts, {}))

    with ScratchSpace(incidents.spark) as scratch:
        existing_df = incidents.rows_of(
            batches.due, without=overwritten_columns(batches.columns)
        )
        replaced_df, pre_count = run_concurrently(
            incidents.spark, lambda: scratch.save(existing_df), incidents.row_count
        )
        merged_df = merge_affected_rows(
            replaced_df, batches.due, batches.columns, incidents.column_types
        )
        staged_version, insert_counts = run_concurrently(
            incidents.spark,
            lambda: incidents.write_changes(merged_df, replaced_df, due_count),
            lambda: metrics.inserts_per_batch(replaced_df, batches.due),
        )
    ledger = list(
        metrics.build_ledger_rows(pre_count, batches.due_counts, insert_counts)
    )
    if staged_version.row_count != ledger[-1]["post_count"]:
        raise CheckFailed(
            f"left {staged_version.row_count} rows, expected {ledger[-1]['post_count']}"
        )
    return staged_version, ledger


def _publish(
    incidents: IncidentTable,
    staged_version: ValidatedStagedVersion | None,
    ledger: list[dict],
) -> None:
    loaded_dates = {
        *incidents.notes.get("loaded", []),
        *(entry["logical_date"] for entry in ledger),
    }
    metadata = {**incidents.notes, "loaded": sorted(loaded_dates), "ledger": ledger}
    if staged_version is None:
        incidents.publish_notes(metadata)
    else:
        incidents.publish_checked(staged_version, metadata)


def _record_ledger(incidents: IncidentTable) -> None:
    """Copy the ledger rows from the latest published version's metadata to the ledger table.

    Also called before publishing, in case the previous load stopped right after it published.
    """
    spark = incidents.spark
    entries = incidents.notes.get("ledger")
    if entries:
        ledger_df = create_small_df(spark, entries, metrics.LEDGER_SCHEMA)
        date_filter = f"logical_date >= DATE'{entries[0]['logical_date']}'"
        ledger_of(spark, incidents.name).append(ledger_df, within=date_filter)


def _record_extracts(incidents: IncidentTable, batches: Batches) -> None:
    if batches.dates:
        extracts_table = LogTable(
            incidents.spark, f"{incidents.name}_extracts", ["logical_date"]
        )
        profile_df = metrics.extract_profile(batches.records, batches.lookback_days)
        extracts_table.append(profile_df, within=batches.condition)


def _record_rejections(incidents: IncidentTable, batches: Batches) -> None:
    invalid_df = batches.records.filter("fault IS NOT NULL")
    by_reason = invalid_df.groupBy("logical_date", expr("fault AS reason"))
    rejections_table = LogTable(
        incidents.spark, f"{incidents.name}_refusals", ["logical_date", "reason"]
    )
    rejections_table.append(
        by_reason.agg(expr("count(*) AS records")), batches.condition
    )


def _count_visible_rows(
    rows: DataFrame, days: list[date], lookback_days: int
) -> dict[date, dict]:
    """Count a table version's total rows and its recent rows as of each batch, in a single scan."""
    cutoffs = (
        timestamp_literal(get_lookback_cutoff(day, lookback_days)) for day in days
    )
    recent_exprs = [count_if(col("data_as_of") >= cutoff) for cutoff in cutoffs]
    total, *counts = rows.agg(F.count("*"), *recent_exprs).first()
    return {
        day: {"visible_rows": total, "recent_rows": count}
        for day, count in zip(days, counts)
    }
