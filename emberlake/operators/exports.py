"""Validate and deduplicate a full export, splitting it into loadable and rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberlake.functions.cells import NULL_TOKENS
from emberlake.operators.columns import conform_types
from emberlake.operators.groups import broadcast_if_small, last_per_key
from emberlake.schema import COLUMNS, KEY
from emberlake.storage.scratch import ScratchSpace

# The reader's malformed-record flags, mapped to their labels in `bad_columns`.
RECORD_FAULTS = {"overlong": "(extra cells)", "unclosed": "(unclosed quote)"}


def cast_export(raw_df: DataFrame) -> DataFrame:
    """Cast the export's string columns to their declared types and add `bad_columns`.

    A record that the reader flagged as malformed is unreliable in every column, so it is also
    treated as having a bad value.
    """
    flags = {
        flag: label for flag, label in RECORD_FAULTS.items() if flag in raw_df.columns
    }
    return conform_types(raw_df, null_tokens=NULL_TOKENS, flags=flags)


def find_rejected_rows(
    typed_df: DataFrame, *extra_columns: str, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return the rows that a load rejects: `row_id, id, reason, bad_columns, kept_row_id`.

    The reason is the first that applies of `missing_id`, `bad_value` and `duplicate_id`. The last
    valid row for each id is kept. Any `extra_columns` are appended to the output.

    The ids are shuffled once to find those with rejected rows. These are materialized so that they
    can be broadcast when small, and so that Spark can otherwise split a skewed id's rows.
    """
    scratch = scratch or ScratchSpace(typed_df.sparkSession)
    df = typed_df.select("row_id", KEY, "bad_columns", *extra_columns)
    last_valid_row_id = expr("max(if(bad_columns = '', row_id, NULL)) AS kept_row_id")
    id_stats = (
        df.filter("id IS NOT NULL")
        .groupBy(KEY)
        .agg(last_valid_row_id, expr("count(*) AS copies"))
    )
    ids_with_rejects = scratch.save(
        id_stats.filter("copies > 1 OR kept_row_id IS NULL").drop("copies")
    )
    keyed_rejects = df.join(broadcast_if_small(ids_with_rejects), KEY).filter(
        "NOT row_id <=> kept_row_id"
    )
    reason_expr = (
        "CASE WHEN id IS NULL THEN 'missing_id' WHEN bad_columns != '' THEN 'bad_value' "
        "ELSE 'duplicate_id' END AS reason"
    )
    rejected_df = keyed_rejects.unionByName(
        df.filter("id IS NULL"), allowMissingColumns=True
    )
    return rejected_df.selectExpr(
        "row_id", KEY, reason_expr, "bad_columns", "kept_row_id", *extra_columns
    )


def with_original_cells(raw_df: DataFrame) -> DataFrame:
    """Add a `cells` struct that preserves each row's raw values for quarantine."""
    return raw_df.selectExpr("*", f"struct({', '.join(COLUMNS)}) AS cells")


def filter_loadable_rows(typed_df: DataFrame) -> DataFrame:
    """Return the rows not listed by `find_rejected_rows`, in one pass and partitioned by id."""
    return last_per_key(
        typed_df.filter("id IS NOT NULL AND bad_columns = ''"), [KEY], ["row_id"]
    )
