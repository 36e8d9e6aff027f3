"""Queries that replay the full feed through each streaming job, restarting between deliveries."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.queries.trial import Sandbox, summarize_incidents
from emberlake.streaming.hourly import start_hourly_changes
from emberlake.streaming.mart_counts import start_mart_counts
from emberlake.streaming.upsert import start_upsert
from emberlake.streaming.validation import start_validation
from emberlake.streaming.versions import start_change_log, start_stale_alerts


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incoming batch into the incident table and return the summarized rows."""
    with Sandbox(spark, data_dir) as sandbox:
        return summarize_incidents(
            sandbox.stream(start_upsert, sandbox.adopt_incidents())
        )


def stream_mart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live daily counts, retracting a count when a correction regroups its incident."""
    with Sandbox(spark, data_dir) as sandbox:
        incidents = sandbox.adopt_incidents()
        return sandbox.stream(
            start_mart_counts, sandbox.table("live_counts"), starting_table=incidents
        )


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log, deduplicated to one row per report version."""
    with Sandbox(spark, data_dir) as sandbox:
        change_log = sandbox.stream(start_change_log, sandbox.table("change_log"))
    return change_log.drop("change_day", "payload")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records quarantined by validation, with their rejection reasons."""
    with Sandbox(spark, data_dir) as sandbox:
        sandbox.stream(start_validation, sandbox.table("accepted"))
    quarantine = spark.table(sandbox.table("accepted_quarantine"))
    return quarantine.select("record_id", "logical_date", "reason", "payload")


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source changes per hour, and how many reached the warehouse over a day late."""
    with Sandbox(spark, data_dir) as sandbox:
        return sandbox.stream(start_hourly_changes, sandbox.table("hourly_changes"))


def stream_stale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per record that is older than a previously seen version."""
    with Sandbox(spark, data_dir) as sandbox:
        incidents = sandbox.adopt_incidents()
        alerts = sandbox.stream(
            start_stale_alerts, sandbox.table("alerts"), starting_table=incidents
        )
    return alerts.drop("page_no", "change_day")
