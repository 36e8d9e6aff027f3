"""Read and write archives of manually created CSV files, each with its own header.

Spark's CSV reader supports one schema per scan, can't distinguish a missing cell from an empty one
and rewrites line breaks inside quotes. This module loads each file as one row of text and parses it
with Spark expressions, so any number of layouts can be read losslessly in one scan with no shuffle.
Each file must fit in a task's memory; `csv_export` streams files of any size.
"""

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions import csv_text
from emberlake.functions.sql import evaluate_once, literal_list
from emberlake.operators.columns import clear_null_tokens
from emberlake.schema import COLUMNS, HEADER_COLUMNS
from emberlake.sources.text_files import read_documents, write_documents

_KNOWN_HEADERS = f"array({literal_list(HEADER_COLUMNS)})"
_COLUMN_OF_HEADER = f"map_from_arrays({_KNOWN_HEADERS}, array({literal_list(COLUMNS)}))"
_HEADER_EXPR = f"{evaluate_once(csv_text.parse_header('csv_text'))} AS header"


def write_archive(export_files: DataFrame, folder: str) -> int:
    """Write each `csv_text` to a file named after its `file_id` and return the file count."""
    documents = export_files.selectExpr(
        "concat('file_', file_id, '.csv') AS name", "csv_text AS text"
    )
    return write_documents(documents, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as `file_id, file_name, csv_text`, parsing the ID from its name."""
    file_id_expr = (
        r"try_cast(regexp_extract(name, r'((?:(?<=_)-)?\d+)\D*$') AS bigint) AS file_id"
    )
    documents = read_documents(spark, folder)
    return documents.selectExpr(file_id_expr, "name AS file_name", "text AS csv_text")


def split_records(archive: DataFrame) -> DataFrame:
    """Parse each file into one row per record.

    Rows contain the file ID and name, `record_no`, the raw `record`, `overlong` and the 66 string
    columns. Cells are mapped by exact header name, using the first occurrence of a duplicate header.
    Missing columns, cells missing from a short record and null tokens become null.
    """
    file_columns = ("file_id", "file_name")
    positions_expr = (
        f"transform({_KNOWN_HEADERS}, name -> int(array_position(header, name)) - 1)"
    )
    layouts = archive.selectExpr("*", _HEADER_EXPR).selectExpr(
        *file_columns,
        "csv_text",
        f"{positions_expr} AS places",
        "size(header) AS width",
    )
    records_expr = f"posexplode({csv_text.records('csv_text')}) AS (record_no, record)"
    records = (
        layouts.selectExpr("*", records_expr)
        .filter("record_no > 0")
        .selectExpr(
            "* EXCEPT (csv_text)", f"{evaluate_once(csv_text.cells('record'))} AS cells"
        )
    )
    column_exprs = [
        f"get(cells, places[{index}]) AS {column}"
        for index, column in enumerate(COLUMNS)
    ]
    return clear_null_tokens(
        records.selectExpr(
            *file_columns,
            "record_no",
            "record",
            "size(cells) > width AS overlong",
            *column_exprs,
        )
    )


def build_header_report(archive: DataFrame) -> DataFrame:
    """Report each file's `mapped` and `unmapped` (passed through) headers and `missing` columns."""
    headers = archive.selectExpr("file_id", _HEADER_EXPR).selectExpr(
        "file_id",
        "size(header) AS width",
        f"posexplode(concat(header, array_except({_KNOWN_HEADERS}, header))) AS (place, name)",
    )
    mapped_column = f"try_element_at({_COLUMN_OF_HEADER}, name)"
    return headers.selectExpr(
        "file_id",
        "if(place < width, place + 1, NULL) AS ordinal",
        f"coalesce({mapped_column}, name) AS column_name",
        "if(place < width, name, NULL) AS header",
        f"CASE WHEN place >= width THEN 'missing' WHEN {mapped_column} IS NULL THEN 'unmapped' "
        "ELSE 'mapped' END AS status",
    )
