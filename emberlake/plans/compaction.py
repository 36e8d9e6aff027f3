"""Compact the incremental changes from daily loads into the incident table's base."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from emberlake.plans.history import recorded_step
from emberlake.session import tuned
from emberlake.storage.incidents import IncidentTable


@dataclass(frozen=True)
class CompactionResult:
    """The number of loads compacted, and the superseded folders deleted or left to expire."""

    folded_loads: int
    reclaimed_folders: list[str]
    expirable_folders: list[str]


@tuned
def compact(
    spark: SparkSession, table: str, reclaim: bool = False, publish: bool = True
) -> CompactionResult:
    """Rewrite the table as a single base, sorted by date, with one row per id.

    Readers see the same rows before and after, and the record of loaded batches is preserved. A
    table with no pending changes is not rewritten. With `publish=False` the job stops after writing
    and validating the new base, and is safe to rerun.

    With `reclaim`, superseded folders written by this process are deleted immediately, which fails
    any in-flight reads of them. All others are reported for a retention job to expire.
    """
    incidents = IncidentTable(spark, table)
    pending_loads = incidents.pending_loads
    if pending_loads:
        with recorded_step(spark, table, "compaction") as result:
            draft = incidents.write_checked(
                incidents.read_stored(), expected=incidents.row_count()
            )
            result["row_count"] = draft.row_count
            if not publish:
                return CompactionResult(0, [], incidents.superseded_folders())
            incidents.publish_checked(draft)
    reclaimed_folders = incidents.reclaim() if reclaim else []
    return CompactionResult(
        pending_loads, reclaimed_folders, incidents.superseded_folders()
    )
