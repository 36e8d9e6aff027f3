"""Read and write the publisher's full CSV export: files of any number and size, with display headers.

A single reader uses the `csv_text` grammar; input size only affects the number of tasks. Files are
read once, line by line, using Spark's standard input splits. Whether a given line ends inside a
quoted cell depends only on whether it starts inside one, so each line is reduced to a pair of state
transitions. These are composed within each split and then across splits, without shuffling any
text. Only the lines of multiline records (those with quoted line breaks) are shuffled for reassembly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from emberlake.functions import csv_text
from emberlake.functions.sql import evaluate_once, literal_list
from emberlake.operators.columns import rename_columns
from emberlake.operators.groups import broadcast_if_small, with_group_totals
from emberlake.schema import COLUMNS, HEADER_COLUMNS
from emberlake.storage.scratch import ScratchSpace

MAX_RECORD_BYTES = 64 * 1024 * 1024

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SPLIT_WINDOW = "OVER (PARTITION BY split ORDER BY place ROWS UNBOUNDED PRECEDING)"
_FILE_WINDOW = "OVER (PARTITION BY path ORDER BY offset ROWS UNBOUNDED PRECEDING)"
# Avoid `nullif`, which would make Catalyst copy the whole row an extra time.
_COLUMN_EXPRS = tuple(
    f"if(get(cells, places[{index}]) = '', NULL, get(cells, places[{index}])) AS {name}"
    for index, name in enumerate(COLUMNS, 1)
)


def read_export(
    spark: SparkSession,
    path: str,
    scratch: ScratchSpace | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read an export as `row_id`, the 66 string columns and the `overlong` and `unclosed` flags.

    Cells are mapped by their own file's header, using the first occurrence of a duplicate header.
    Unknown headers are ignored, and empty cells and missing columns become null. Without a `row_id`
    header, rows get their line number, counted across all files in file name order.

    If a quote is still open at the end of its file or after `max_record_bytes`, no lines are merged:
    the opening line is flagged `unclosed` and the following lines are read as separate records.
    """
    records = read_records(
        spark, path, scratch or ScratchSpace(spark), max_record_bytes
    )
    return parse_records(records).drop("line_no")


def read_records(
    spark: SparkSession,
    path: str,
    scratch: ScratchSpace,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read an export's unparsed records, each with its file's column layout and a unique `line_no`.

    The result is backed by `scratch`, so selected records can be reread without parsing the rest.
    """
    lines = scratch.save(_lines(spark, path))
    line_states = scratch.save(_compute_line_states(lines))
    splits = broadcast_if_small(scratch.save(_summarize_splits(line_states)))
    multiline_index = scratch.save(
        _find_multiline_record_lines(
            line_states.join(splits, "split"), max_record_bytes
        )
    )
    records = _assemble_records(
        lines.join(splits, "split"), broadcast_if_small(multiline_index), scratch
    )

    expected_headers = f"array({literal_list(['row_id', *HEADER_COLUMNS])})"
    layouts = _with_cells(records.filter("is_header")).selectExpr(
        "file",
        "size(cells) AS width",
        f"transform({expected_headers}, name -> int(array_position(cells, name)) - 1) AS places",
    )
    layouts = scratch.save(layouts)
    if layouts.isEmpty():
        raise ValueError(f"no file at {path} has a header line")
    return records.filter("NOT is_header").join(broadcast_if_small(layouts), "file")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the output of `read_records` into the columns of `read_export`, keeping `line_no`."""
    return _with_cells(records).selectExpr(
        "line_no",
        "coalesce(try_cast(get(cells, places[0]) AS bigint), line_no) AS row_id",
        *_COLUMN_EXPRS,
        "size(cells) > width AS overlong",
        "unclosed",
    )


def with_raw_cells(df: DataFrame, records: DataFrame) -> DataFrame:
    """Replace `line_no` in `df` with a `cells` struct holding that record's raw exported values."""
    passthrough_columns = [name for name in df.columns if name != "line_no"]
    matched = _with_cells(records.join(df, "line_no"))
    return matched.selectExpr(
        *passthrough_columns, f"struct({', '.join(_COLUMN_EXPRS)}) AS cells"
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write string columns as a new export in the publisher's format, one file per task."""
    headers = {column: header for header, column in HEADER_COLUMNS.items()}
    rename_columns(df, headers).write.options(**_CSV_OPTIONS).csv(path, quoteAll=True)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their quote state transitions.

    `from_0` and `from_1` hold the line's end state when it starts outside (0) or inside (1) quotes.
    """
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS place",
        "value AS text",
        "octet_length(value) + 1 AS bytes",
        r"value IN ('', '\r') AS is_blank",
        f"int({csv_text.opens_quote('value')}) AS from_0",
        f"int({csv_text.keeps_quote_open('value')}) AS from_1",
    )


def _with_cumulative_state(transitions: DataFrame, window: str) -> DataFrame:
    """Add `after_0` and `after_1`: the state after each transition for initial states 0 and 1.

    A transition sets the state unconditionally, flips it or leaves it unchanged. The current state
    is therefore the last value set plus the number of flips since, modulo 2.
    """
    anchor_expr = "last(if(from_0 = from_1, from_0 + flips, NULL), true)"
    state_exprs = (
        f"(coalesce(anchor, {start}) + flips) % 2 AS after_{start}" for start in (0, 1)
    )
    return (
        transitions.selectExpr("*", f"count_if(from_0 > from_1) {window} AS flips")
        .selectExpr("*", f"{anchor_expr} {window} AS anchor")
        .selectExpr("* EXCEPT (flips, anchor)", *state_exprs)
    )


def _compute_line_states(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state and completed record count for both start states of its split."""
    record_count_exprs = (
        f"count_if(after_{start} = 0) {_SPLIT_WINDOW} AS ended_{start}"
        for start in (0, 1)
    )
    state_before_exprs = (
        f"lag(after_{start}, 1, {start}) OVER (PARTITION BY split ORDER BY place) AS before_{start}"
        for start in (0, 1)
    )
    return _with_cumulative_state(lines.drop("text"), _SPLIT_WINDOW).selectExpr(
        "*", *record_count_exprs, *state_before_exprs
    )


def _summarize_splits(line_states: DataFrame) -> DataFrame:
    """Compute each split's `start` state, record and line offsets, and file header position, if any.

    These windows process only one row per split.
    """
    summaries = line_states.groupBy("split", "path", "offset").agg(
        *(expr(f"max_by(after_{start}, place) AS from_{start}") for start in (0, 1)),
        *(expr(f"max(ended_{start}) AS ended_{start}") for start in (0, 1)),
        expr("count(*) AS lines"),
        expr("max(place) AS last_place"),
        expr("min(if(is_blank, NULL, place)) AS first_filled"),
    )
    start_expr = "lag(after_0, 1, 0) OVER (PARTITION BY path ORDER BY offset) AS start"
    record_count = "if(start = 0, ended_0, ended_1)"
    split_states = _with_cumulative_state(summaries, _FILE_WINDOW).selectExpr(
        "*", start_expr
    )
    return split_states.selectExpr(
        "split",
        "start",
        "xxhash64(path) AS file",
        f"sum({record_count}) {_FILE_WINDOW} - {record_count} AS ended_earlier",
        f"first(first_filled, true) {_FILE_WINDOW} AS header_place",
        "sum(lines) OVER (ORDER BY path, offset) - last_place AS line_shift",
    )


def _find_multiline_record_lines(
    line_states: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Return `place`, `record_no` and `in_header` for every line of a valid multiline record."""
    state_after, state_before, record_count = (
        f"if(start = 0, {prefix}_0, {prefix}_1)"
        for prefix in ("after", "before", "ended")
    )
    fragments = line_states.filter(
        f"{state_before} = 1 OR {state_after} = 1"
    ).selectExpr(
        "place",
        "file",
        "bytes",
        "place <=> header_place AS starts_header",
        f"{state_after} AS is_open",
        f"ended_earlier + {record_count} + {state_after} AS record_no",
    )
    aggregates = {
        "record_bytes": (F.sum, "bytes"),
        "stays_open": (F.min, "is_open"),
        "in_header": (F.max, "starts_header"),
    }
    with_totals = with_group_totals(
        fragments, ["file", "record_no"], aggregates, spread_by="place"
    )
    valid_fragments = with_totals.filter(
        f"stays_open = 0 AND record_bytes <= {max_record_bytes:d}"
    )
    return valid_fragments.select("place", "record_no", "in_header")


def _assemble_records(
    lines: DataFrame, multiline_index: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assemble lines into records, materializing multiline ones so readers scan the lines only once."""
    numbered_lines = lines.join(multiline_index, "place", "left").selectExpr(
        "file",
        "record_no",
        "place + line_shift AS line_no",
        "coalesce(in_header, place <=> header_place) AS is_header",
        "from_0 = 1 AS unclosed",
        "text",
    )
    sorted_lines = "sort_array(collect_list(struct(line_no, text))).text"
    multiline_records = scratch.save(
        numbered_lines.filter("record_no IS NOT NULL")
        .groupBy("file", "record_no", "is_header")
        .agg(
            expr("min(line_no) AS line_no"),
            expr("false AS unclosed"),
            expr(rf"array_join({sorted_lines}, '\n') AS text"),
        )
    )
    return numbered_lines.filter(
        r"record_no IS NULL AND text NOT IN ('', '\r')"
    ).unionByName(multiline_records)


def _with_cells(records: DataFrame) -> DataFrame:
    record_expr = (
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS record"
    )
    trimmed = records.selectExpr("* EXCEPT (text)", record_expr)
    return trimmed.selectExpr(
        "*", f"{evaluate_once(csv_text.cells('record'))} AS cells"
    )
