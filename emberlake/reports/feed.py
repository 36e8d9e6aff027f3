"""Audits of the change feed and its effect on the incident table.

Records are deduplicated by id and batch before any window function, so even a hot key has at most
one row per day in its window. Materialize `updates` for the functions that read it twice.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberlake.functions import json_text
from emberlake.functions.cells import format_as_string
from emberlake.functions.sql import literal, literal_list, null_safe_in
from emberlake.operators import marts
from emberlake.operators.columns import union_batches
from emberlake.operators.merge import (
    filter_by_keys,
    compute_row_changes,
    compute_row_states,
)
from emberlake.schema import COLUMN_TYPES, COLUMNS, KEY, MART_GROUP_COLUMNS

# Change timestamps differ in every version, and the export and the feed format points differently.
AUDITED_COLUMNS = tuple(
    name
    for name in COLUMNS
    if name not in (KEY, "point", "data_as_of", "data_loaded_at")
)
_ID_WINDOW = f"OVER (PARTITION BY {KEY} ORDER BY logical_date NULLS FIRST)"


def last_records_per_batch(updates: DataFrame) -> DataFrame:
    """Return the last record per id and batch, flagged as stale if it supersedes a newer version."""
    last_record = "max(struct(page_no, record_id, data_as_of))"
    return (
        updates.groupBy("logical_date", KEY)
        .agg(
            expr(f"{last_record} AS winner"),
            expr("count(*) AS copies"),
            expr("max(data_as_of) AS newest"),
        )
        .selectExpr(
            "logical_date",
            KEY,
            "winner.record_id",
            "winner.page_no",
            "winner.data_as_of",
            "copies",
            "newest > winner.data_as_of AS is_stale",
        )
    )


def overlap_audit(
    incidents: DataFrame, updates: DataFrame, batches: DataFrame
) -> DataFrame:
    """Count each batch's due records as inserts, newer versions, re-reads and stale overwrites.

    `batches` lists the `logical_date` values to report, so that empty batches get zero counts.
    """
    stored = filter_by_keys(incidents.select(KEY, "data_as_of"), updates.select(KEY))
    deduped = last_records_per_batch(updates).select(
        KEY, "logical_date", "data_as_of", "copies"
    )
    versions = union_batches(stored, deduped).selectExpr(
        "*",
        f"lag(data_as_of) {_ID_WINDOW} AS previous",
        f"row_number() {_ID_WINDOW} = 1 AS is_new",
    )
    return (
        union_batches(versions.filter("logical_date IS NOT NULL"), batches)
        .groupBy("logical_date")
        .agg(
            expr("count_if(is_new) AS inserted"),
            expr(
                "count_if(NOT is_new AND coalesce(data_as_of > previous, true)) AS newer"
            ),
            expr("count_if(data_as_of = previous) AS reread"),
            expr("count_if(data_as_of < previous) AS stale"),
            expr("coalesce(sum(copies - 1), 0) AS superseded"),
        )
    )


def schema_drift(feed: DataFrame) -> DataFrame:
    """Count the records containing each field per batch, and flag added or removed fields.

    Covers the incident columns and every other key seen in any batch.
    """
    batch_dates = sorted(
        day for (day,) in feed.select("logical_date").distinct().collect()
    )
    records = feed.selectExpr(
        "logical_date", f"{json_text.parse_object_entries('payload')} AS record"
    )
    # There are few distinct record shapes, so aggregate by shape before exploding the keys. The
    # arrays are reversed because the last value of a duplicate key takes precedence.
    shape_counts = records.groupBy(
        "logical_date",
        expr("reverse(map_keys(record)) AS keys"),
        expr(
            "reverse(transform(map_values(record), value -> value IS NOT NULL)) AS filled"
        ),
    ).count()
    exploded = shape_counts.selectExpr(
        "*", "explode(array_distinct(keys)) AS field_name"
    )
    has_value = "element_at(filled, int(array_position(keys, field_name)))"
    counts = exploded.groupBy("field_name", "logical_date").agg(
        expr("sum(count) AS with_key"),
        expr(f"sum(if({has_value}, count, 0)) AS with_value"),
    )

    known_fields = feed.sparkSession.range(0, 1, 1, 1)
    known_fields = known_fields.selectExpr(
        f"explode(array({literal_list(COLUMNS)})) AS field_name"
    )
    entry = "if(logical_date IS NULL, NULL, struct(logical_date, struct(with_key, with_value)))"
    fields = union_batches(counts, known_fields).groupBy("field_name")
    fields = fields.agg(expr(f"map_from_entries(collect_list({entry})) AS by_day"))
    dates_expr = f"explode(CAST(array({literal_list(batch_dates)}) AS array<date>)) AS logical_date"
    daily_counts = fields.selectExpr("*", dates_expr).selectExpr(
        "logical_date",
        "field_name",
        f"{null_safe_in('field_name', COLUMNS)} AS is_known",
        "coalesce(try_element_at(by_day, logical_date).with_key, 0) AS with_key",
        "coalesce(try_element_at(by_day, logical_date).with_value, 0) AS with_value",
    )
    prev_count = "lag(with_key) OVER (PARTITION BY field_name ORDER BY logical_date)"
    return daily_counts.selectExpr(
        "*",
        f"CASE WHEN {prev_count} = 0 AND with_key > 0 THEN 'appeared' "
        f"WHEN {prev_count} > 0 AND with_key = 0 THEN 'vanished' ELSE 'none' END AS drift",
    )


def field_changes(
    incidents: DataFrame, updates: DataFrame, columns: Sequence[str] = AUDITED_COLUMNS
) -> DataFrame:
    """Return old and new values, as strings, for each field a daily merge overwrites or clears."""
    stored = filter_by_keys(incidents.select(KEY, *columns), updates.select(KEY))
    states = compute_row_states(stored, updates).selectExpr(
        "*", f"lag(state) {_ID_WINDOW} AS earlier"
    )
    change_exprs = ", ".join(
        f"if(earlier.{name} <=> state.{name}, NULL, struct('{name}' AS column_name, "
        f"{format_as_string(f'earlier.{name}', COLUMN_TYPES[name])} AS old_value, "
        f"{format_as_string(f'state.{name}', COLUMN_TYPES[name])} AS new_value))"
        for name in columns
    )
    return states.filter("earlier != state").selectExpr(
        "logical_date", KEY, f"inline(array_compact(array({change_exprs})))"
    )


def version_history(
    incidents: DataFrame,
    updates: DataFrame,
    tracked_cols: Sequence[str] = MART_GROUP_COLUMNS,
) -> DataFrame:
    """Build an SCD Type 2 history of the tracked columns, with batch dates as validity bounds."""
    states = compute_row_states(incidents.select(KEY, *tracked_cols), updates)
    with_previous = states.selectExpr("*", f"lag(state) {_ID_WINDOW} AS earlier")
    return with_previous.filter("NOT earlier <=> state").selectExpr(
        KEY,
        f"row_number() {_ID_WINDOW} AS version_no",
        *(f"state.{name}" for name in tracked_cols),
        "logical_date AS valid_from",
        f"lead(logical_date) {_ID_WINDOW} AS valid_to",
    )


def versions_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each id's row in a `version_history` that was current after the `as_of_date` load."""
    candidates = history.filter(
        f"valid_from IS NULL OR valid_from <= {literal(as_of_date)}"
    )
    return candidates.filter(f"valid_to IS NULL OR valid_to > {literal(as_of_date)}")


def restatements(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the daily counts changed by merging `updates`, with their before and after values."""
    changes = compute_row_changes(incidents.select(KEY, *MART_GROUP_COLUMNS), updates)
    restated = marts.apply_count_deltas(
        marts.count_by_day(incidents), marts.compute_count_deltas(changes)
    )
    return restated.filter("count_change != 0")
