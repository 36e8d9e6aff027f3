"""Queries that ingest raw data: CSV files, JSON records and paginated pulls."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberlake.functions import dates
from emberlake.operators import columns, exports, paging, records
from emberlake.operators.columns import collapse_columns
from emberlake.plans.extract import extract_pages, read_pull_records
from emberlake.plans.scans import scan_archive, scan_pages
from emberlake.queries.loads import FIRST_LOAD
from emberlake.queries.trial import Sandbox, read_feed, summarize_incidents
from emberlake.schema import KEY
from emberlake.session import tuned
from emberlake.sources import csv_archive
from emberlake.sources.paged import GrowingTableSource, PagedSource, TableSource
from emberlake.sources.pages import read_pages, write_pages
from emberlake.sources.tables import read_for_parsing, read_table
from emberlake.storage.published import PublishedTable
from emberlake.storage.scratch import materialize

CATCH_UP_DAYS = 730


def csv_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of CSV files with differing headers into one table of string columns.

    Records with more fields than the header are quarantined with a reference to their file.
    """
    with Sandbox(spark, data_dir) as sandbox:
        landing_dir = sandbox.landing.path
        csv_archive.write_archive(
            read_table(spark, data_dir, "export_files"), landing_dir
        )
        records_df = scan_archive(spark, landing_dir, sandbox.table("incidents"))
    output_columns = (
        "file_id id address incident_date zipcode battalion estimated_property_loss "
        "supervisor_district neighborhood_district data_as_of"
    )
    return collapse_columns(records_df, output_columns.split())


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's header-to-column mapping and missing columns."""
    return csv_archive.build_header_report(read_table(spark, data_dir, "export_files"))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each export row to the target schema and list the columns that fail to cast."""
    typed_df = exports.cast_export(read_for_parsing(spark, data_dir, "incident_export"))
    output_columns = (
        "row_id id incident_date alarm_dttm arrival_dttm close_dttm battalion "
        "estimated_property_loss data_as_of data_loaded_at"
    )
    return collapse_columns(typed_df, output_columns.split(), after=["bad_columns"])


@tuned
def json_records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's sparse JSON records to a table with one string column per observed key."""
    table = PublishedTable(spark, Sandbox(spark, data_dir).table("feed_text"))
    stored_df = table.replace(records.records_to_table(read_feed(spark, data_dir)))
    output_columns = (
        "record_id logical_date id address incident_date battalion number_of_alarms "
        "neighborhood_district point data_as_of"
    )
    return collapse_columns(stored_df, output_columns.split(), after=["other_keys"])


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily feed and backfill records, which have different schemas."""
    backfill_df = paging.page_records(
        paging.split_pages(read_table(spark, data_dir, "backfill_pages"))
    )
    combined_df = columns.union_batches(
        read_table(spark, data_dir, "feed_records"), backfill_df
    )
    output_columns = ("record_id", "logical_date", "page_id", "pos", KEY, "data_as_of")
    return records.read_fields(combined_df, [KEY, "data_as_of"]).select(*output_columns)


def paged_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from landed backfill pages, handling retries and stopping at each pull's end."""
    with Sandbox(spark, data_dir) as sandbox:
        write_pages(read_table(spark, data_dir, "backfill_pages"), sandbox.landing.path)
        records_df = scan_pages(spark, sandbox.landing.path, sandbox.table("incidents"))
    fields = (KEY, "data_as_of", "point")
    return records.read_fields(records_df, fields).selectExpr(
        "pull_id",
        "int(page_offset) AS page_offset",
        "pos",
        "page_id",
        *fields,
        "size(array_distinct(keys)) AS field_count",
    )


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit pulls for missing pages, incomplete pagination and duplicate ids."""
    pages_df = paging.split_pages(read_for_parsing(spark, data_dir, "backfill_pages"))
    return paging.audit_pulls(materialize(pages_df))


def paged_source_extract(
    spark: SparkSession,
    data_dir: str,
    day: date = FIRST_LOAD,
    lookback_days: int = CATCH_UP_DAYS,
) -> DataFrame:
    """Run a long catch-up extract of the incident table and read back its landed pages."""
    source = TableSource(read_table(spark, data_dir, "incidents"))
    return _run_catch_up_extract(Sandbox(spark, data_dir), source, day, lookback_days)


def live_source_extract(
    spark: SparkSession,
    data_dir: str,
    day: date = FIRST_LOAD,
    lookback_days: int = CATCH_UP_DAYS,
    grows_at: datetime = datetime(2025, 5, 30),
) -> DataFrame:
    """Extract from a growing source, returning each id's occurrence count and last occurrence."""
    source = GrowingTableSource(read_table(spark, data_dir, "incidents"), grows_at)
    grouped_by_id = _run_catch_up_extract(
        Sandbox(spark, data_dir), source, day, lookback_days
    ).groupBy(KEY)
    last_occurrence = expr(
        "max(struct(page_no, pos, incident_number, data_as_of)) AS last"
    )
    return grouped_by_id.agg(last_occurrence, expr("count(*) AS copies")).selectExpr(
        KEY,
        "last.page_no",
        "last.pos",
        "copies",
        "last.incident_number",
        "last.data_as_of",
    )


def _run_catch_up_extract(
    sandbox: Sandbox, source: PagedSource, day: date, lookback_days: int
) -> DataFrame:
    spark = sandbox.spark
    table = sandbox.table("incidents")
    pull = extract_pages(
        spark, source, f"{sandbox.folder}/pages", day, lookback_days, table=table
    )
    fields = (KEY, "incident_number", "data_as_of")
    landed_df = records.read_fields(
        read_pull_records(spark, pull.folder, pull.requests), fields
    )
    return columns.conform_types(landed_df).selectExpr(
        "page_id AS page_no", "pos", *fields
    )


def lookback_filter(
    spark: SparkSession, data_dir: str, day: date = FIRST_LOAD
) -> DataFrame:
    """Return stored rows changed since the cutoff for `day`, which that load would refetch."""
    return summarize_incidents(
        records.filter_changed_since_cutoff(
            read_table(spark, data_dir, "incidents"), day
        )
    )


def lookback_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's record count and its cutoff as a timestamp and as a request string."""
    batch_counts_df = (
        read_table(spark, data_dir, "feed_records").groupBy("logical_date").count()
    )
    return (
        batch_counts_df.toDF("logical_date", "fetched_records")
        .withColumn("cutoff", dates.lookback_cutoff_column("logical_date"))
        .withColumn("cutoff_text", dates.format_iso_timestamp("cutoff"))
    )
