"""Landed pages: one file per raw response, with the request parameters encoded in the file name."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.sources.text_files import (
    list_document_names,
    read_documents,
    write_documents,
)

_NAME_FORMAT = "pull_%d_offset_%d_limit_%d_page_%d.json"
_NAME_PATTERN = r"^pull_(-?\d+)_offset_(-?\d+)_limit_(-?\d+)_page_(-?\d+)\.json$"
_NAME_PARTS = {
    "pull_id": "bigint",
    "page_offset": "bigint",
    "page_limit": "int",
    "page_id": "bigint",
}


def write_pages(pages: DataFrame, folder: str) -> int:
    """Write each row's `response_text` to a file and return the number of pages.

    Spark skips zero-byte files, so a null or empty response is written as a blank line.
    """
    name_expr = f"format_string('{_NAME_FORMAT}', {', '.join(_NAME_PARTS)}) AS name"
    text_expr = r"coalesce(nullif(response_text, ''), '\n') AS text"
    return write_documents(pages.selectExpr(name_expr, text_expr), folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed pages as `pull_id, page_offset, page_limit, page_id, response_text`."""
    return _parse_request_file_names(
        read_documents(spark, folder), "text AS response_text"
    )


def list_landed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """List the requests whose pages have landed, using only the file names."""
    return _parse_request_file_names(list_document_names(spark, folder))


def _parse_request_file_names(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    request_exprs = (
        f"CAST(regexp_extract(name, r'{_NAME_PATTERN}', {group}) AS {dtype}) AS {column}"
        for group, (column, dtype) in enumerate(_NAME_PARTS.items(), start=1)
    )
    return documents.filter(f"name RLIKE r'{_NAME_PATTERN}'").selectExpr(
        *request_exprs, *extra_exprs
    )
