"""Data quality checks and audits for the export, the feed and the incident table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators import checks, exports, metrics
from emberlake.operators.columns import (
    clear_null_tokens,
    conform_types,
    collapse_columns,
)
from emberlake.operators.merge import merge_batches
from emberlake.operators.records import due_records, read_fields
from emberlake.queries.loads import EXPORT_DATE
from emberlake.queries.trial import Sandbox, read_feed, saved, materialize_due_records
from emberlake.reports import feed, quality
from emberlake.schema import COLUMNS, KEY, MART_GROUP_COLUMNS
from emberlake.sources.tables import read_for_parsing, read_table
from emberlake.storage.published import PublishedTable

EXPORT_RULES = (
    checks.unique("id"),
    checks.not_null("id"),
    checks.not_null("incident_number"),
    checks.not_null("incident_date"),
    checks.not_null("battalion"),
    checks.max_length("battalion", 3),
    checks.max_length("neighborhood_district", 20),
    checks.max_length("zipcode", 5),
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the export."""
    return checks.find_duplicate_values(_read_export_text(spark, data_dir), KEY)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export rows with a null id."""
    return collapse_columns(
        checks.find_null_rows(_read_export_text(spark, data_dir), KEY), ["row_id"]
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids that would violate the primary key in a bulk load."""
    return checks.primary_key_violations(_read_export_text(spark, data_dir), [KEY])


def check_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export's violations of each uniqueness, not-null and length rule."""
    return checks.check_rules(_read_export_text(spark, data_dir), EXPORT_RULES)


def check_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that have inconsistent timestamps or are dropped by the calendar join."""
    return quality.timeline_violations(read_table(spark, data_dir, "incidents"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality, skew and length of all 66 stored columns."""
    return saved(
        spark, quality.column_profile(read_for_parsing(spark, data_dir, "incidents"))
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving changes missed by lookback windows of one to seven days."""
    return quality.lookback_coverage(read_table(spark, data_dir, "incidents"))


def snapshot_reconciliation(
    spark: SparkSession, data_dir: str, exported: date = EXPORT_DATE
) -> DataFrame:
    """Return differences between the export and the table loaded daily through the export date."""
    due_df = materialize_due_records(
        spark, read_feed(spark, data_dir, last=exported), "shape", *COLUMNS
    )
    merged_df = merge_batches(read_table(spark, data_dir, "incidents"), due_df)
    typed_df = exports.cast_export(read_for_parsing(spark, data_dir, "incident_export"))
    return saved(
        spark,
        quality.snapshot_differences(merged_df, exports.filter_loadable_rows(typed_df)),
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows, as is done before and after a load."""
    return metrics.row_count(read_table(spark, data_dir, "incidents"))


def distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct incidents in the feed."""
    return metrics.distinct_incidents(
        read_fields(read_feed(spark, data_dir), ["incident_number"])
    )


def missing_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parseable feed records that have no id."""
    ids_df = read_fields(read_feed(spark, data_dir), [KEY])
    return metrics.missing_key_count(ids_df.filter("keys IS NOT NULL"))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily extract: cutoff, records, incidents, requests, columns and missing ids."""
    fields = (KEY, "incident_number", "data_as_of")
    typed_df = conform_types(read_fields(read_feed(spark, data_dir), fields))
    return metrics.extract_profile(
        saved(spark, typed_df.select("logical_date", "shape", *fields))
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that are present, missing or new in each batch."""
    return feed.schema_drift(read_feed(spark, data_dir))


def dedupe_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch by id, keeping the last record and flagging stale versions."""
    return feed.last_records_per_batch(due_records(read_feed(spark, data_dir)))


def feed_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's actual inserts and updates, overlap re-reads and stale overwrites."""
    due_df = materialize_due_records(spark, read_feed(spark, data_dir), "data_as_of")
    batch_dates_df = (
        read_table(spark, data_dir, "feed_records").select("logical_date").distinct()
    )
    return feed.overlap_audit(
        read_table(spark, data_dir, "incidents"), due_df, batch_dates_df
    )


def batch_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field that each daily load overwrites or clears."""
    due_df = materialize_due_records(
        spark, read_feed(spark, data_dir), "shape", *feed.AUDITED_COLUMNS
    )
    return saved(
        spark, feed.field_changes(read_table(spark, data_dir, "incidents"), due_df)
    )


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each id's date and area history, used to reconstruct past marts."""
    due_df = materialize_due_records(
        spark, read_feed(spark, data_dir), "shape", *MART_GROUP_COLUMNS
    )
    history_df = feed.version_history(read_table(spark, data_dir, "incidents"), due_df)
    return PublishedTable(
        spark, Sandbox(spark, data_dir).table("incident_history")
    ).replace(history_df)


def _read_export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return clear_null_tokens(read_table(spark, data_dir, "incident_export"))
