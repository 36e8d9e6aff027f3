"""Incrementally refresh the three count marts by recomputing only the days a load changed."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from emberlake.functions.dates import LOOKBACK_DAYS, period_start
from emberlake.operators.marts import (
    MART_FLAGS,
    count_by_day,
    compute_count_deltas,
    filter_mart_days,
)
from emberlake.operators.merge import compute_row_changes
from emberlake.plans.batches import check_feed
from emberlake.plans.daily_load import load_batches
from emberlake.plans.marts import mart_table_name
from emberlake.schema import KEY, MART_GROUP_COLUMNS
from emberlake.session import run_concurrently, create_small_df, tuned
from emberlake.storage.incidents import IncidentTable
from emberlake.storage.layout import repartition_by_period
from emberlake.storage.published import PeriodPartitionedTable
from emberlake.storage.scratch import ScratchSpace


@tuned
def load_and_maintain_marts(
    spark: SparkSession,
    feed: DataFrame,
    incident_table: str,
    calendar: DataFrame,
    namespace: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> list[date | None]:
    """Run the daily load, then recompute the marts for the days whose counts changed.

    Marts that are missing, or stale after an interrupted run, are rebuilt first. Returns the
    recomputed days.
    """
    incidents = IncidentTable(spark, incident_table)
    marts = MaintainedMarts(incidents, calendar, namespace)
    with ScratchSpace(spark) as scratch:
        batches, _ = run_concurrently(
            spark,
            lambda: check_feed(feed, scratch, lookback_days, incidents.added_keys),
            marts.catch_up,
        )
        changes_df = compute_row_changes(
            incidents.read().select(KEY, *MART_GROUP_COLUMNS),
            batches.due,
            batches.columns,
        )
        changed_days_df = (
            compute_count_deltas(changes_df).select("incident_date").distinct()
        )
        changed_day_rows, _ = run_concurrently(
            spark, changed_days_df.collect, lambda: load_batches(incidents, batches)
        )
    days = [day for (day,) in changed_day_rows]
    marts.redo_days(days)
    return days


class MaintainedMarts:
    """The three marts, partitioned by year so that days can be refreshed without a full rebuild.

    Each mart's metadata records the incident table version it was computed from.
    """

    def __init__(self, incidents: IncidentTable, calendar: DataFrame, namespace: str):
        self._spark = incidents.spark
        self._incidents = incidents
        self._calendar = calendar
        self._tables = {
            mart: PeriodPartitionedTable(self._spark, mart_table_name(namespace, mart))
            for mart in MART_FLAGS
        }

    def catch_up(self) -> None:
        """Fully rebuild the marts unless they all reflect the incident table's current version."""
        if any(table.notes != self._notes for table in self._tables.values()):
            self._recount(self._incidents.read(), days=None)

    def redo_days(self, days: Collection[date | None]) -> None:
        """Recompute the given days (None for null dates), rewriting only their year partitions.

        Empty groups are dropped. Counts are recomputed from the table rather than adjusted by
        deltas, so the operation is idempotent.
        """
        days_df = create_small_df(
            self._spark, ({"day": day} for day in days), "day date"
        )
        self._recount(_join_days(self._incidents.read(), days_df, "left_semi"), days_df)

    @property
    def _notes(self) -> dict:
        return {
            "source": self._incidents.name,
            "source_version": self._incidents.version,
        }

    def _recount(self, incidents: DataFrame, days: DataFrame | None) -> None:
        with ScratchSpace(self._spark) as scratch:
            counts_df = scratch.save(count_by_day(incidents))
            publish_tasks = (
                partial(self._publish, mart, counts_df, days) for mart in self._tables
            )
            run_concurrently(self._spark, *publish_tasks)

    def _publish(self, mart: str, counts_df: DataFrame, days: DataFrame | None) -> None:
        """Overwrite a mart's counts for the given days, or for all days if `days` is None."""
        table = self._tables[mart]
        mart_df = filter_mart_days(counts_df, self._calendar, mart)
        years = None
        if days is not None:
            mart_days_df = filter_mart_days(days, self._calendar, mart, "day")
            mart_years_df = mart_days_df.select(period_start("day", "year")).distinct()
            years = [year for (year,) in mart_years_df.collect()]
            existing_df = table.read_periods(years).drop("period")
            mart_df = mart_df.unionByName(_join_days(existing_df, days, "left_anti"))
        table.publish(
            table.write_draft(
                repartition_by_period(mart_df, "year", *MART_GROUP_COLUMNS)
            ),
            years,
            self._notes,
        )


def _join_days(df: DataFrame, days: DataFrame, how: str) -> DataFrame:
    # Safe to broadcast: `days` has at most one row per date, regardless of table size.
    return df.join(broadcast(days), expr("CAST(incident_date AS date) <=> day"), how)
