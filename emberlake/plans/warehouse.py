"""Open a warehouse and build it end to end from landed files."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from emberlake.functions.sql import literal
from emberlake.plans.bulk_load import bulk_load
from emberlake.plans.calendar import store_calendar
from emberlake.plans.daily_load import load_pending
from emberlake.plans.history import RunTracker, get_history_table
from emberlake.plans.marts import refresh_marts, stage_incidents
from emberlake.session import tuned
from emberlake.storage.recovery import restore_namespace

STAGES = ("bulk_load", "calendar", "daily_loads", "marts")


@dataclass(frozen=True)
class Warehouse:
    """The qualified names of a warehouse's two base tables."""

    namespace: str

    @property
    def incidents(self) -> str:
        return f"{self.namespace}.incidents"

    @property
    def calendar(self) -> str:
        return f"{self.namespace}.calendar"


def open_warehouse(
    spark: SparkSession, namespace: str, location: str | None = None
) -> Warehouse:
    """Create a warehouse, or register an existing warehouse's tables in the session catalog."""
    restore_namespace(spark, namespace, location)
    get_history_table(spark, namespace)
    warehouse = Warehouse(namespace)
    if spark.catalog.tableExists(warehouse.incidents):
        stage_incidents(spark, warehouse.incidents, namespace)
    return warehouse


@tuned
def build_warehouse(
    spark: SparkSession,
    csv_path: str,
    feed_dir: str,
    namespace: str,
    export_date: date,
    last_stage: str = STAGES[-1],
) -> list[str]:
    """Bulk-load an export, write the calendar, merge subsequent batches and build the marts.

    Each stage's result is recorded in the run history under the export date. A rerun skips the
    stages recorded as successful, and an interrupted stage is safe to retry. Returns the names of
    the stages that ran.
    """
    warehouse = open_warehouse(spark, namespace)
    incident_table = warehouse.incidents
    calendar_table = warehouse.calendar

    def run_daily_loads() -> int:
        ledger = load_pending(spark, feed_dir, incident_table)
        return sum(entry["records_processed"] for entry in ledger)

    stages: dict[str, Callable[[], int | None]] = {
        "bulk_load": lambda: bulk_load(
            spark, csv_path, incident_table, export_date
        ).loaded_rows,
        "calendar": lambda: store_calendar(spark, calendar_table).count(),
        "daily_loads": run_daily_loads,
        "marts": lambda: refresh_marts(
            spark, incident_table, calendar_table, namespace
        ),
    }

    history = get_history_table(spark, namespace)
    build_id = f"build-{export_date}"
    success_filter = (
        f"startswith(run_id, {literal(build_id + '/')}) AND status = 'success'"
    )
    completed_nodes = {
        name
        for (name,) in history.read()
        .filter(success_filter)
        .select("node_name")
        .collect()
    }
    requested_stages = STAGES[: STAGES.index(last_stage) + 1]
    pending_stages = [
        stage for stage in requested_stages if f"model.{stage}" not in completed_nodes
    ]
    tracker = RunTracker(history, build_id)
    for stage in pending_stages:
        with tracker, tracker.model(stage) as result:
            result["row_count"] = stages[stage]()
    return pending_stages
