"""Full refresh of the three count marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators.checks import (
    CheckFailed,
    find_null_rows,
    find_duplicate_values,
)
from emberlake.operators.marts import (
    MART_FLAGS,
    build_mart,
    count_by_day,
    filter_mart_days,
    union_marts,
)
from emberlake.plans.history import RunTracker, get_history_table
from emberlake.schema import COLUMNS, KEY, MART_GROUP_COLUMNS
from emberlake.session import run_concurrently, tuned
from emberlake.storage import catalog
from emberlake.storage.published import StagedVersion, PublishedTable


def mart_table_name(namespace: str, mart: str) -> str:
    """Return the table name of the `time`, `weekend` or `holiday` mart."""
    return f"{namespace}.count_by_{mart}"


@tuned
def read_marts(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the union of the three stored marts, with a `mart` column identifying each."""
    mart_dfs = {
        mart: spark.table(mart_table_name(namespace, mart)) for mart in MART_FLAGS
    }
    return union_marts(mart_dfs).select("mart", *MART_GROUP_COLUMNS, "incident_count")


def stage_incidents(spark: SparkSession, incident_table: str, namespace: str) -> str:
    """Create the marts' staging view with all 66 columns, and return its name."""
    view = f"{namespace}.staged_incidents"
    catalog.create_view(
        spark, view, f"SELECT {', '.join(COLUMNS)} FROM {incident_table}"
    )
    return view


def rebuild_mart(
    spark: SparkSession,
    incidents: DataFrame,
    calendar: DataFrame,
    namespace: str,
    mart: str,
) -> DataFrame:
    """Fully rebuild one mart and return the stored result."""
    mart_table = PublishedTable(spark, mart_table_name(namespace, mart))
    return mart_table.replace(build_mart(incidents, calendar, mart), notes={})


@tuned
def refresh_marts(
    spark: SparkSession, incident_table: str, calendar_table: str, namespace: str
) -> None:
    """Refresh the staging view, test its key and rebuild all three marts, recording each step.

    If a test fails, the marts are left unchanged and `CheckFailed` is raised. The incidents are
    aggregated once: the weekend and holiday marts are filtered from the daily mart. Nothing is
    published until all three are staged.
    """
    calendar = spark.table(calendar_table)
    tables = {
        mart: PublishedTable(spark, mart_table_name(namespace, mart))
        for mart in MART_FLAGS
    }
    run = RunTracker(get_history_table(spark, namespace), "refresh")

    def stage_mart(mart: str, daily_df: DataFrame) -> StagedVersion:
        with run.model(f"count_by_{mart}") as result:
            staged_version = tables[mart].write_draft(
                filter_mart_days(daily_df, calendar, mart)
            )
            result["row_count"] = staged_version.rows.count()
        return staged_version

    with run:
        with run.model("staged_incidents"):
            staging_df = spark.table(stage_incidents(spark, incident_table, namespace))
        test_results = run_concurrently(
            spark,
            lambda: run.test("id_unique", find_duplicate_values(staging_df, KEY)),
            lambda: run.test("id_not_null", find_null_rows(staging_df, KEY)),
        )
        if not all(test_results):
            for mart in tables:
                run.skip(f"count_by_{mart}")
            raise CheckFailed(
                f"id is not a key of {incident_table}; the marts stay as they were"
            )

        daily_version = stage_mart("time", count_by_day(staging_df))
        derived_marts = [mart for mart in tables if mart != "time"]
        derived_versions = run_concurrently(
            spark,
            *(partial(stage_mart, mart, daily_version.rows) for mart in derived_marts),
        )
        for mart, staged_version in zip(
            ["time", *derived_marts], [daily_version, *derived_versions]
        ):
            tables[mart].publish(staged_version, notes={})
