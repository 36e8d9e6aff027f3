"""Shared first steps of every feed load: validate batches once and quarantine invalid records."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from emberlake.functions.dates import LOOKBACK_DAYS
from emberlake.functions.sql import null_safe_in
from emberlake.operators.merge import collect_batch_columns
from emberlake.operators.records import AddedKeys, check_batches
from emberlake.schema import ARRIVAL_ORDER_COLUMNS
from emberlake.session import run_concurrently
from emberlake.storage.logs import LogTable
from emberlake.storage.scratch import ScratchSpace

_QUARANTINE_SCHEMA = (
    "logical_date date, page_no int, record_id bigint, reason string, bad_columns string, "
    "payload string"
)


@dataclass(frozen=True)
class Batches:
    """Validated records, materialized so each payload is parsed once, plus per-batch metadata."""

    records: DataFrame
    lookback_days: int
    due_counts: dict[date, int]
    fault_counts: dict[date, int]
    columns: dict[date, set[str]]

    @property
    def dates(self) -> list[date]:
        return sorted(self.due_counts)

    @property
    def due(self) -> DataFrame:
        return self.records.filter("is_due")

    @property
    def condition(self) -> str:
        """A SQL predicate that selects these batches from any table with a `logical_date`."""
        return null_safe_in("logical_date", self.dates)

    def only(self, days: Collection[date]) -> "Batches":
        """Return only the batches for the given logical dates."""
        return Batches(
            self.records.filter(null_safe_in("logical_date", days)),
            self.lookback_days,
            {day: self.due_counts[day] for day in days},
            {day: self.fault_counts[day] for day in days},
            {day: self.columns[day] for day in days if day in self.columns},
        )


def check_feed(
    feed: DataFrame,
    scratch: ScratchSpace,
    lookback_days: int = LOOKBACK_DAYS,
    added_keys: AddedKeys = None,
) -> Batches:
    """Parse, cast and validate every record. Only invalid records retain their raw payload."""
    validated = check_batches(feed, lookback_days, added_keys)
    records = scratch.save(
        validated.withColumn("payload", expr("nvl2(fault, payload, NULL)"))
    )
    counts = records.groupBy("logical_date").agg(count_if("is_due"), count("fault"))
    due = records.filter("is_due")
    daily_counts, batch_columns = run_concurrently(
        feed.sparkSession,
        counts.collect,
        lambda: collect_batch_columns(due, added_keys),
    )
    due_counts = {day: due_count for day, due_count, _ in daily_counts}
    fault_counts = {day: fault_count for day, _, fault_count in daily_counts}
    return Batches(records, lookback_days, due_counts, fault_counts, batch_columns)


def feed_quarantine(spark: SparkSession, table: str) -> LogTable:
    """Get or create the log of invalid feed records, with raw payloads and rejection reasons."""
    return LogTable(spark, table, ARRIVAL_ORDER_COLUMNS).create_if_absent(
        _QUARANTINE_SCHEMA
    )


def quarantine_invalid_records(
    spark: SparkSession, batches: Batches, table: str
) -> None:
    """Append each invalid record, with its reason, to `<table>_feed_quarantine` exactly once."""
    quarantine = feed_quarantine(spark, f"{table}_feed_quarantine")
    if any(batches.fault_counts.values()):
        invalid = batches.records.filter("fault IS NOT NULL")
        invalid = invalid.selectExpr(
            *ARRIVAL_ORDER_COLUMNS, "fault AS reason", "bad_columns", "payload"
        )
        quarantine.append(invalid.hint("rebalance"), within=batches.condition)
