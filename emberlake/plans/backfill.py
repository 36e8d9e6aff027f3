"""Backfill records that the daily loads missed during an outage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberlake.operators import paging
from emberlake.operators.groups import last_per_key
from emberlake.operators.records import check_records
from emberlake.plans.scans import quarantine_pages
from emberlake.schema import KEY
from emberlake.session import run_concurrently, tuned
from emberlake.storage.incidents import COPIES, IncidentTable
from emberlake.storage.logs import LogTable
from emberlake.storage.published import PublishedTable
from emberlake.storage.scratch import ScratchSpace

_RECORD_KEY = ("pull_id", "page_id", "pos")
_LOOKUP_COLUMNS = (KEY, "data_as_of", "plain_day", COPIES)
_REPORT_COLUMNS = (
    KEY,
    "action",
    "old_data_as_of",
    "data_as_of",
    "incident_date",
    "battalion",
)


@tuned
def backfill(spark: SparkSession, pages: DataFrame, table: str) -> DataFrame:
    """Upsert missing and outdated rows from the raw pages of backfill pulls.

    Existing rows at least as recent as the pulled record are unchanged, so the job is idempotent.
    Unreadable pages and invalid records are quarantined. Returns one row per repaired id, as stored
    in `<table>_last_repairs`.
    """
    incidents = IncidentTable(spark, table)
    report = PublishedTable(spark, f"{table}_last_repairs")
    with ScratchSpace(spark) as scratch:
        exploded_pages = scratch.save(paging.split_pages(pages))
        validated = check_records(
            paging.page_records(exploded_pages), incidents.added_keys
        ).drop("shape")
        records = scratch.save(
            validated.withColumn("payload", expr("nvl2(fault, payload, NULL)"))
        )
        candidates = records.filter("fault IS NULL AND data_as_of IS NOT NULL")
        existing, *_ = run_concurrently(
            spark,
            lambda: scratch.save(
                incidents.rows_of(candidates).select(*_LOOKUP_COLUMNS)
            ),
            lambda: quarantine_pages(spark, exploded_pages, table),
            lambda: _quarantine_records(spark, records, table),
        )
        repairs = scratch.save(
            _find_repairs(existing, candidates, incidents.column_types)
        )
        report_draft = report.write_draft(repairs.select(*_REPORT_COLUMNS))
        if repair_count := repairs.count():
            outdated = existing.join(repairs, KEY, "left_semi")
            incidents.publish_checked(
                incidents.write_changes(repairs, outdated, repair_count)
            )
    report.publish(report_draft)
    return report.read()


def _find_repairs(
    existing: DataFrame, candidates: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return the latest candidate for each id whose stored row is missing or older."""
    latest = last_per_key(
        candidates.selectExpr(*columns, "page_id", "pos"),
        [KEY],
        ["data_as_of", "page_id", "pos"],
    )
    existing = existing.selectExpr(
        KEY, "data_as_of AS old_data_as_of", "'updated' AS action"
    )
    joined = latest.join(existing, KEY, "left").fillna("inserted", ["action"])
    return joined.filter("old_data_as_of IS NULL OR old_data_as_of < data_as_of")


def _quarantine_records(spark: SparkSession, records: DataFrame, table: str) -> None:
    invalid = records.filter("fault IS NOT NULL")
    invalid = invalid.selectExpr(
        *_RECORD_KEY, "fault AS reason", "bad_columns", "payload"
    )
    LogTable(spark, f"{table}_backfill_quarantine", _RECORD_KEY).append(
        invalid.hint("rebalance")
    )
