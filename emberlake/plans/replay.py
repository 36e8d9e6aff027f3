"""Evolve the schema to accept new source fields, and replay the records quarantined for them.

The quarantine table is append-only. `<quarantine>_reviews` logs each record whose validation result
changed in a replay, with its new `reason`, or a null one once the record is released.
"""

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from emberlake.functions.dates import LOOKBACK_DAYS
from emberlake.functions.sql import null_safe_in
from emberlake.operators.checks import CheckFailed
from emberlake.operators.groups import last_per_key
from emberlake.operators.merge import (
    collect_batch_columns,
    merge_affected_rows,
    filter_by_keys,
    overwritten_columns,
)
from emberlake.operators.records import SHAPE_KEYS_EXPR, prefilter_due_records
from emberlake.plans.batches import Batches, check_feed, feed_quarantine
from emberlake.plans.history import recorded_step
from emberlake.schema import ARRIVAL_ORDER_COLUMNS, KEY
from emberlake.session import create_small_df, tuned
from emberlake.sources.feed import list_batch_dates, read_batches
from emberlake.storage.incidents import IncidentTable
from emberlake.storage.logs import LogTable
from emberlake.storage.scratch import ScratchSpace

_REVIEW_SCHEMA = (
    "logical_date date, page_no int, record_id bigint, accepted_keys int, reason string, "
    "bad_columns string"
)
# Internal column names used by validated records and stored rows.
_RESERVED_COLUMNS = {
    *ARRIVAL_ORDER_COLUMNS,
    "fetched_at",
    "payload",
    "keys",
    "shape",
    "bad_columns",
    "fault",
    "is_due",
}
_RESERVED_COLUMNS |= {
    "page_id",
    "pull_id",
    "page_offset",
    "page_limit",
    "pos",
    "action",
    "old_data_as_of",
}
_RESERVED_COLUMNS |= {"plain_day", "layer", "arrival"}
_ID_HASH = f"xxhash64({KEY}) AS id_hash"


@tuned
def replay_quarantine(
    spark: SparkSession,
    table: str,
    feed_folder: str,
    quarantine: str,
    accepted_keys: Mapping[str, str],
    lookback_days: int = LOOKBACK_DAYS,
) -> int:
    """Add a string column per accepted key, replay the quarantine and return the released count.

    The result is the same as if the columns had always existed. A released record keeps its
    original position in its batch, and later records are reapplied so that it cannot overwrite
    them. Its batch and all later ones must therefore still be in the feed folder. Only affected ids
    are written, and schema and data changes are published atomically. Later loads also accept the
    keys, and the replay is idempotent.
    """
    incidents = IncidentTable(spark, table)
    new_columns = _evolve_schema(incidents, accepted_keys)
    quarantined_df = get_unreleased_records(spark, quarantine)
    quarantined_df = quarantined_df.filter(
        null_safe_in("logical_date", incidents.loaded_batches)
    )
    with ScratchSpace(spark) as scratch, recorded_step(
        spark, table, "quarantine_replay"
    ) as result:
        quarantined_df = scratch.save(quarantined_df)
        raw_df = quarantined_df.select(*ARRIVAL_ORDER_COLUMNS, "payload")
        revalidated = check_feed(raw_df, scratch, lookback_days, incidents.added_keys)
        if new_columns or revalidated.columns:
            _replay_released_records(
                incidents, feed_folder, revalidated, set(new_columns), scratch
            )

        validation_df = revalidated.records.selectExpr(
            *ARRIVAL_ORDER_COLUMNS, "fault AS reason", "bad_columns"
        )
        changed_df = validation_df.subtract(
            quarantined_df.select(validation_df.columns)
        )
        reviews_df = changed_df.withColumn(
            "accepted_keys", lit(len(incidents.added_keys))
        )
        _get_reviews_table(spark, quarantine).append(reviews_df)
        result["row_count"] = validation_df.filter("reason IS NULL").count()
    return result["row_count"]


def get_unreleased_records(spark: SparkSession, quarantine: str) -> DataFrame:
    """Return the records still in a feed quarantine, each with its latest failure reason."""
    quarantined_df = feed_quarantine(spark, quarantine).read()
    latest_df = last_per_key(
        _get_reviews_table(spark, quarantine).read(),
        ARRIVAL_ORDER_COLUMNS,
        ["accepted_keys"],
    )
    reviews_df = latest_df.selectExpr(
        *ARRIVAL_ORDER_COLUMNS, "struct(reason, bad_columns) AS review"
    )
    status_expr = "inline(array(coalesce(review, struct(reason, bad_columns))))"
    current_df = quarantined_df.join(
        reviews_df, list(ARRIVAL_ORDER_COLUMNS), "left"
    ).selectExpr(*ARRIVAL_ORDER_COLUMNS, status_expr, "payload")
    return current_df.filter("reason IS NOT NULL")


def _get_reviews_table(spark: SparkSession, quarantine: str) -> LogTable:
    reviews_table = LogTable(
        spark, f"{quarantine}_reviews", [*ARRIVAL_ORDER_COLUMNS, "accepted_keys"]
    )
    return reviews_table.create_if_absent(_REVIEW_SCHEMA)


def _evolve_schema(
    incidents: IncidentTable, accepted_keys: Mapping[str, str]
) -> list[str]:
    """Register the accepted keys for the table's next version, and return the new column names."""
    new_keys = {
        key: name
        for key, name in accepted_keys.items()
        if incidents.added_keys.get(key) != name
    }
    for key, name in new_keys.items():
        if key in incidents.added_keys or key in incidents.column_types:
            raise ValueError(f"the key {key!r} has a column already")
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name) or name in {
            *incidents.column_types,
            *_RESERVED_COLUMNS,
        }:
            raise ValueError(
                f"{name!r} is taken, or is no plain lower-case column name"
            )
        incidents.added_keys[key] = name
    return list(new_keys.values())


def _replay_released_records(
    incidents: IncidentTable,
    feed_folder: str,
    released: Batches,
    new_columns: set[str],
    scratch: ScratchSpace,
) -> None:
    """Re-merge the affected ids, starting from the first batch with a released record that is due."""
    spark = incidents.spark
    first_date = min(released.columns, default=None)
    batch_dates = [
        day for day in incidents.loaded_batches if first_date and day >= first_date
    ]
    if missing_dates := sorted(
        set(batch_dates) - set(list_batch_dates(spark, feed_folder))
    ):
        raise CheckFailed(
            f"the batch of {missing_dates[0]} is needed again but is no longer landed"
        )
    remaining_df = read_batches(spark, feed_folder, batch_dates).select(
        *ARRIVAL_ORDER_COLUMNS, "payload"
    )
    remaining_df = remaining_df.join(
        released.records.select(*ARRIVAL_ORDER_COLUMNS),
        list(ARRIVAL_ORDER_COLUMNS),
        "left_anti",
    )
    loaded = _check_required_records(
        remaining_df, released, incidents.added_keys, new_columns, scratch
    )

    ids_df = scratch.save(
        _find_affected_ids(released, loaded.due, loaded.columns, new_columns).distinct()
    )
    due_df = loaded.due.union(released.due)
    batch_columns = collect_batch_columns(due_df, incidents.added_keys)
    replaced_df = scratch.save(
        incidents.rows_of(ids_df, without=overwritten_columns(batch_columns))
    )
    merged_df = merge_affected_rows(
        replaced_df,
        filter_by_keys(due_df, ids_df),
        batch_columns,
        incidents.column_types,
    )
    id_count = ids_df.count()
    staged_version = incidents.write_changes(merged_df, replaced_df, id_count)
    if staged_version.row_count != (
        expected_count := incidents.row_count() + id_count - replaced_df.count()
    ):
        raise CheckFailed(
            f"the replay leaves {staged_version.row_count} rows, expected {expected_count}"
        )
    incidents.publish_checked(staged_version)


def _check_required_records(
    remaining_df: DataFrame,
    released: Batches,
    keys: Mapping[str, str],
    new_columns: set[str],
    scratch: ScratchSpace,
) -> Batches:
    """Validate the records of affected ids, plus enough samples to determine each batch's columns.

    One due record containing a key proves that its batch supplies that column. Ids are selected by
    hash, which Spark aggregates without sorting; a collision only validates one extra id.
    """
    candidates_df = scratch.save(
        prefilter_due_records(remaining_df, released.lookback_days, keys)
    )
    candidates_df = candidates_df.selectExpr("*", _ID_HASH)
    samples = _sample_record_per_key(candidates_df).collect()
    candidate_columns: dict[date, set[str]] = {}
    for day, key, _ in samples:
        candidate_columns.setdefault(day, set()).add(keys.get(key, key))

    def validate_records(df: DataFrame) -> Batches:
        return check_feed(
            df.select(remaining_df.columns), scratch, released.lookback_days, keys
        )

    affected_hashes_df = _find_affected_ids(
        released, candidates_df, candidate_columns, new_columns
    ).selectExpr(_ID_HASH)
    sample_hashes = (
        {"id_hash": id_hash} for id_hash in {row.id_hash for row in samples}
    )
    required_hashes_df = affected_hashes_df.union(
        create_small_df(remaining_df.sparkSession, sample_hashes, "id_hash bigint")
    )
    validated = validate_records(filter_by_keys(candidates_df, required_hashes_df))
    # A sampled record that arrived after its batch may have an invalid value no load has seen.
    return (
        validated
        if validated.columns == candidate_columns
        else validate_records(candidates_df)
    )


def _sample_record_per_key(records_df: DataFrame) -> DataFrame:
    """For each batch and payload key, return the `id_hash` of one record containing that key."""
    min_hash = expr("min(id_hash) AS id_hash")
    shapes_df = records_df.groupBy("logical_date", "shape").agg(min_hash)
    keys_df = shapes_df.selectExpr(
        "logical_date", f"explode({SHAPE_KEYS_EXPR}) AS key", "id_hash"
    )
    return keys_df.groupBy("logical_date", "key").agg(min_hash)


def _find_affected_ids(
    released: Batches,
    remaining_df: DataFrame,
    batch_columns: Mapping[date, set[str]],
    new_columns: set[str],
) -> DataFrame:
    """Return the ids that may change, given the remaining records and the columns they supply."""
    # A batch that now supplies an additional existing column sets it to null for all its other ids.
    widened_dates = [
        day
        for day, names in released.columns.items()
        if names - new_columns - batch_columns.get(day, set())
    ]
    return released.due.select(KEY).union(
        remaining_df.filter(null_safe_in("logical_date", widened_dates)).select(KEY)
    )
