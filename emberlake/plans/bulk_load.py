"""Full refresh of the incident table from an export."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberlake.operators import exports
from emberlake.operators.checks import CheckFailed, primary_key_violations
from emberlake.operators.columns import union_batches
from emberlake.operators.groups import broadcast_if_small
from emberlake.schema import COLUMNS, KEY
from emberlake.session import run_concurrently, tuned
from emberlake.sources.csv_export import parse_records, read_records, with_raw_cells
from emberlake.storage.incidents import IncidentTable
from emberlake.storage.published import PublishedTable
from emberlake.storage.scratch import ScratchSpace


@dataclass(frozen=True)
class BulkLoadResult:
    """Loaded and rejected row counts for a bulk load."""

    loaded_rows: int
    rejected_rows: int


@dataclass(frozen=True)
class ReloadResult:
    """Validation counts for a strict reload, and whether its input was published."""

    offered_rows: int
    missing_id_rows: int
    repeated_ids: int
    bad_value_rows: int
    published: bool


@tuned
def bulk_load(
    spark: SparkSession, csv_path: str, table: str, export_date: date | None = None
) -> BulkLoadResult:
    """Atomically replace `table` with the typed rows of the CSV export at `csv_path`.

    Rows with a missing id or an invalid value, and all but the last row of each id, go to
    `<table>_export_quarantine`. If `export_date` is given, earlier feed batches are marked as
    loaded and the rest as pending; otherwise the feed's watermark is unchanged.
    """
    incidents = IncidentTable(spark, table)
    quarantine = _get_quarantine_table(spark, table)
    with ScratchSpace(spark) as scratch:
        records = read_records(spark, csv_path, scratch)
        typed = scratch.save(exports.cast_export(parse_records(records)))
        # When few rows are rejected, full rows are shuffled only once, to sort them for storage.
        rejected = scratch.save(
            exports.find_rejected_rows(typed, "line_no", scratch=scratch)
        )
        rejected_row_ids, rejected_lookup, export_count, rejected_count = (
            run_concurrently(
                spark,
                lambda: broadcast_if_small(rejected.select("row_id")),
                lambda: broadcast_if_small(rejected),
                typed.count,
                rejected.count,
            )
        )
        valid = typed.join(rejected_row_ids, "row_id", "left_anti").selectExpr(*COLUMNS)
        draft, quarantine_draft = run_concurrently(
            spark,
            lambda: incidents.write_base(valid, export_count - rejected_count),
            lambda: quarantine.write_draft(with_raw_cells(rejected_lookup, records)),
        )
    if draft.row_count + rejected_count != export_count:
        raise CheckFailed(
            f"{draft.row_count} loaded and {rejected_count} rejected rows "
            f"don't add up to the {export_count} of the export; is row_id unique?"
        )
    quarantine.publish(quarantine_draft)
    metadata = (
        {"loaded_through": str(export_date - timedelta(days=1))}
        if export_date
        else None
    )
    incidents.publish_checked(draft, metadata)
    return BulkLoadResult(draft.row_count, rejected_count)


@tuned
def quarantine_export(
    spark: SparkSession, raw_export: DataFrame, table: str
) -> DataFrame:
    """Store and return the rows that a bulk load of `table` would reject, without loading any."""
    with ScratchSpace(spark) as scratch:
        validated = scratch.save(
            exports.cast_export(raw_export).select("row_id", KEY, "bad_columns")
        )
        rejected = broadcast_if_small(
            scratch.save(exports.find_rejected_rows(validated, scratch=scratch))
        )
        originals = exports.with_original_cells(raw_export).select("row_id", "cells")
        return _get_quarantine_table(spark, table).replace(
            rejected.join(originals, "row_id")
        )


@tuned
def reload_strictly(
    spark: SparkSession, typed_export: DataFrame, table: str
) -> ReloadResult:
    """Replace `table` with a typed export only if it has no invalid values or primary key violations.

    If validation fails, the table is unchanged and violations go to `<table>_export_violations`.
    `typed_export`, a result of `cast_export`, is read several times, so it should be materialized.
    """
    incidents = IncidentTable(spark, table)
    bad_values = typed_export.filter("bad_columns != ''").selectExpr(
        KEY, "'bad_value' AS reason", "1L AS n_records", "row_id", "bad_columns"
    )
    counts_by_id = typed_export.groupBy(KEY).agg(
        expr("count(*) AS copies"), expr("count_if(bad_columns != '') AS bad")
    )
    export_count, *violation_counts = counts_by_id.selectExpr(
        "coalesce(sum(copies), 0)",
        "coalesce(sum(if(id IS NULL, copies, 0)), 0)",
        "count_if(id IS NOT NULL AND copies > 1)",
        "coalesce(sum(bad), 0)",
    ).first()
    if any(violation_counts):
        violations = union_batches(
            primary_key_violations(typed_export, [KEY]), bad_values
        )
        PublishedTable(spark, f"{table}_export_violations").replace(violations)
    else:
        incidents.publish_checked(
            incidents.write_checked(typed_export.selectExpr(*COLUMNS))
        )
    return ReloadResult(
        export_count, *violation_counts, published=not any(violation_counts)
    )


def _get_quarantine_table(spark: SparkSession, table: str) -> PublishedTable:
    return PublishedTable(spark, f"{table}_export_quarantine")
