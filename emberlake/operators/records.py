"""Parse and validate the sparse JSON records of the change feed.

A record's `fault` is its first validation error, checked in this order: `unreadable` (not a JSON
object), `missing_id`, `unknown_field`, `bad_value`. A record with no error is *valid*. A valid
record is *due* for merging if it changed at or after its batch's cutoff.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from emberlake.functions import dates, json_text
from emberlake.functions.dates import LOOKBACK_DAYS
from emberlake.functions.sql import deduplicate_column_names, null_safe_in, quoted
from emberlake.operators.columns import conform_types
from emberlake.schema import COLUMNS, KEY

SHAPE_KEYS_EXPR = "from_json(shape, 'array<string>')"

# Maps each JSON key accepted beyond the 66 standard fields to the name of its string column.
AddedKeys = Mapping[str, str] | None


def _unknown_keys_expr(added_keys: AddedKeys = None) -> str:
    return f"filter(keys, key -> NOT {null_safe_in('key', [*COLUMNS, *(added_keys or ())])})"


def _fault_expr(added_keys: AddedKeys) -> str:
    return (
        "CASE WHEN keys IS NULL THEN 'unreadable' WHEN id IS NULL THEN 'missing_id' "
        f"WHEN size({_unknown_keys_expr(added_keys)}) > 0 THEN 'unknown_field' "
        "WHEN bad_columns != '' THEN 'bad_value' END"
    )


def read_fields(feed: DataFrame, fields: Sequence[str] = COLUMNS) -> DataFrame:
    """Add the given fields of each `payload` as string columns, along with all its top-level keys.

    The keys are returned as the array `keys` and as the JSON string `shape`, which is much cheaper
    to store and group by. Both are null if the payload is not a JSON object.
    """
    base_exprs = (*map(quoted, feed.columns), "keys", "to_json(keys) AS shape")
    return _parse_payload(feed, fields).selectExpr(*base_exprs, "_record.*")


def _parse_payload(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed = feed.selectExpr(
        "*", f"{json_text.parse_object_fields('payload', fields)} AS _record"
    )
    return parsed.selectExpr(
        "*", "if(_record IS NULL, NULL, json_object_keys(payload)) AS keys"
    )


def _parse_typed_fields(feed: DataFrame, added_keys: AddedKeys) -> DataFrame:
    parsed = read_fields(feed, [*COLUMNS, *(added_keys or ())])
    if added_keys:
        parsed = parsed.toDF(*parsed.columns[: -len(added_keys)], *added_keys.values())
    return conform_types(parsed)


def check_records(feed: DataFrame, added_keys: AddedKeys = None) -> DataFrame:
    """Validate each payload, adding its `shape`, typed columns, `bad_columns` and `fault`."""
    typed = _parse_typed_fields(feed, added_keys)
    return typed.selectExpr("* EXCEPT (keys)", f"{_fault_expr(added_keys)} AS fault")


def check_batches(
    feed: DataFrame, lookback_days: int = LOOKBACK_DAYS, added_keys: AddedKeys = None
) -> DataFrame:
    """Validate daily batches like `check_records`, adding `is_due` based on each `logical_date`."""
    is_recent = col("data_as_of") >= dates.lookback_cutoff_column(
        "logical_date", lookback_days
    )
    fault_expr = _fault_expr(added_keys)
    is_due = expr(f"{fault_expr} IS NULL AND data_as_of IS NOT NULL") & is_recent
    # Add both columns in one projection, because each projection copies the whole row.
    status_columns = {"fault": expr(fault_expr), "is_due": is_due}
    return (
        _parse_typed_fields(feed, added_keys).withColumns(status_columns).drop("keys")
    )


def due_records(feed: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return the typed records that a daily load merges."""
    validated = check_batches(feed, lookback_days)
    return validated.filter("is_due").drop("is_due", "fault", "bad_columns")


def prefilter_due_records(
    feed: DataFrame, lookback_days: int = LOOKBACK_DAYS, added_keys: AddedKeys = None
) -> DataFrame:
    """Return raw records that are due unless they contain an invalid value, with `id` and `shape`.

    Only two fields are parsed and cast, so this is much cheaper than `check_batches`.
    """
    typed = conform_types(read_fields(feed, [KEY, "data_as_of"]))
    is_recent = col("data_as_of") >= dates.lookback_cutoff_column(
        "logical_date", lookback_days
    )
    candidates = typed.filter(expr(f"{_fault_expr(added_keys)} IS NULL") & is_recent)
    return candidates.select(*map(quoted, feed.columns), KEY, "shape")


def filter_changed_since_cutoff(
    df: DataFrame,
    logical_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    change_column: str = "data_as_of",
) -> DataFrame:
    """Return rows changed at or after the cutoff, with no upper bound. Supports predicate pushdown."""
    cutoff = dates.timestamp_literal(
        dates.get_lookback_cutoff(logical_date, lookback_days)
    )
    return df.filter(col(change_column) >= cutoff)


def records_to_table(feed: DataFrame) -> DataFrame:
    """Flatten JSON objects into one string column per incident field and per unknown key.

    Non-payload columns of `feed` are retained, and `other_keys` lists each record's unknown keys.
    Column names are case-insensitive, so a key whose name collides gets a numeric suffix.
    """
    unknown_keys_df = (
        read_fields(feed, ["id"])
        .selectExpr(f"explode({_unknown_keys_expr()})")
        .distinct()
    )
    unknown_keys = sorted(key for (key,) in unknown_keys_df.collect())
    passthrough_columns = [name for name in feed.columns if name != "payload"]
    parsed = _parse_payload(feed, [*COLUMNS, *unknown_keys]).filter(
        "_record IS NOT NULL"
    )
    other_keys_expr = f"array_join(array_sort(array_distinct({_unknown_keys_expr()})), ',') AS other_keys"
    flattened = parsed.selectExpr(
        *map(quoted, passthrough_columns), other_keys_expr, "_record.*"
    )
    return flattened.toDF(
        *deduplicate_column_names(
            [*passthrough_columns, "other_keys", *COLUMNS, *unknown_keys]
        )
    )
