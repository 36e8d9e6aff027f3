"""Queries for the incident count marts and their rollup reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators import marts
from emberlake.operators.calendar import build_calendar
from emberlake.operators.sequences import with_row_number
from emberlake.plans import marts as mart_jobs
from emberlake.plans.calendar import store_calendar
from emberlake.plans.mart_upkeep import load_and_maintain_marts
from emberlake.queries.loads import EXPORT_DATE
from emberlake.queries.quality import incident_version_history
from emberlake.queries.trial import Sandbox, read_feed, materialize_due_records
from emberlake.reports import feed, trends
from emberlake.schema import MART_GROUP_COLUMNS
from emberlake.sources.tables import read_table
from emberlake.storage.scratch import materialize


def count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart: incidents per day, battalion, neighborhood and supervisor district."""
    return _build_stored_mart(spark, data_dir, "time")


def count_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekend mart: daily counts for the calendar's Saturdays and Sundays."""
    return _build_stored_mart(spark, data_dir, "weekend")


def count_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holiday mart: daily counts for the calendar's actual and observed holidays."""
    return _build_stored_mart(spark, data_dir, "holiday")


def mart_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full daily mart with row numbers assigned in report order."""
    counts_df = marts.count_by_day(read_table(spark, data_dir, "incidents"))
    return with_row_number(counts_df, marts.report_order(), "row_no")


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh and return the three marts, running data tests and recording the run."""
    sandbox = Sandbox(spark, data_dir)
    incident_table = sandbox.adopt_incidents()
    calendar_table = sandbox.table("calendar")
    store_calendar(spark, calendar_table)
    mart_jobs.refresh_marts(spark, incident_table, calendar_table, sandbox.namespace)
    return mart_jobs.read_marts(spark, sandbox.namespace)


def daily_mart_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all daily loads and return the three marts, recomputing only the affected dates."""
    sandbox = Sandbox(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    calendar_df = build_calendar(spark)
    load_and_maintain_marts(
        spark, feed_df, sandbox.adopt_incidents(), calendar_df, sandbox.namespace
    )
    return mart_jobs.read_marts(spark, sandbox.namespace)


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published daily counts restated by late-arriving reports and corrections."""
    due_df = materialize_due_records(
        spark, read_feed(spark, data_dir), "shape", *MART_GROUP_COLUMNS
    )
    return feed.restatements(read_table(spark, data_dir, "incidents"), due_df)


def marts_as_of(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Reconstruct the three marts after the load for `day` from the stored version history."""
    snapshot_df = feed.versions_as_of(incident_version_history(spark, data_dir), day)
    daily_counts_df = materialize(marts.count_by_day(snapshot_df))
    calendar_df = build_calendar(spark)
    mart_dfs = {
        mart: marts.filter_mart_days(daily_counts_df, calendar_df, mart)
        for mart in marts.MART_FLAGS
    }
    return marts.union_marts(mart_dfs)


def count_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year counts per battalion by month, quarter, semester and year."""
    return trends.counts_by_period(
        read_table(spark, data_dir, "incidents"), build_calendar(spark)
    )


def rolling_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily counts per battalion, with 7-day and 28-day rolling sums."""
    return trends.rolling_counts(
        read_table(spark, data_dir, "incidents"), build_calendar(spark)
    )


def day_type_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidents per day on holidays, weekends and workdays, by battalion and year."""
    return trends.day_type_rates(
        read_table(spark, data_dir, "incidents"), build_calendar(spark)
    )


def top_neighborhoods_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five neighborhoods by incident count and their share of its total."""
    return trends.busiest_neighborhoods(read_table(spark, data_dir, "incidents"))


def daily_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a battalion's count exceeded three times its recent mean for that weekday."""
    return trends.count_spikes(
        read_table(spark, data_dir, "incidents"), build_calendar(spark)
    )


def count_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call-outs and crew demand by battalion, weekday and hour for shift planning."""
    return trends.weekly_profile(read_table(spark, data_dir, "incidents"))


def _build_stored_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    incidents_df = read_table(spark, data_dir, "incidents")
    namespace = Sandbox(spark, data_dir).namespace
    mart_df = mart_jobs.rebuild_mart(
        spark, incidents_df, build_calendar(spark), namespace, mart
    )
    return mart_df.orderBy(marts.report_order())
