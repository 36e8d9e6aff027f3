"""Parse landed files into string-typed DataFrames, quarantining unreadable input."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators import paging
from emberlake.session import tuned
from emberlake.sources.csv_archive import read_archive, split_records
from emberlake.sources.pages import read_pages
from emberlake.storage.logs import LogTable
from emberlake.storage.published import PublishedTable
from emberlake.storage.scratch import materialize


@tuned
def scan_archive(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a folder of CSV files with differing headers into the 66 string columns.

    Records with more fields than the header go to `<table>_archive_quarantine` with their file name.
    """
    records_df = materialize(split_records(read_archive(spark, folder)))
    malformed_df = records_df.filter("overlong").select(
        "file_id", "file_name", "record_no", "record"
    )
    PublishedTable(spark, f"{table}_archive_quarantine").replace(malformed_df)
    return records_df.filter("NOT overlong").drop("overlong", "record")


def scan_pages(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the records of landed pulls, resolving retries and ending each pull at its partial page.

    Unreadable pages go to `<table>_page_quarantine`.
    """
    parsed_pages_df = materialize(paging.split_pages(read_pages(spark, folder)))
    quarantine_pages(spark, parsed_pages_df, table)
    return paging.select_accepted_records(parsed_pages_df)


def quarantine_pages(
    spark: SparkSession, parsed_pages_df: DataFrame, table: str
) -> None:
    """Append each unreadable page to `<table>_page_quarantine` exactly once."""
    quarantine = LogTable(spark, f"{table}_page_quarantine", ["pull_id", "page_id"])
    quarantine.append(paging.unreadable_pages(parsed_pages_df).hint("rebalance"))
