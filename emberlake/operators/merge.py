"""Keyed merges of feed records into a table. None of them deletes a row.

In the *daily merge* a batch speaks only for the columns that any of its due records has as a key.
Each id's last record sets those columns, to null where it lacks the key, however stale it is.
Other columns keep their values, or are null for a new id.

Any number of batches is merged in one pass: a column's final value comes from the id's last record
among the batches that speak for that column.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, expr, xxhash64

from emberlake.functions.sql import null_safe_in, quoted
from emberlake.operators.groups import BROADCAST_BYTES, fits_broadcast, last_per_key
from emberlake.operators.membership import prefilter_by_hash
from emberlake.operators.records import SHAPE_KEYS_EXPR
from emberlake.schema import ARRIVAL_ORDER_COLUMNS, KEY

BatchColumns = Mapping[date, Collection[str]]


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = (KEY,),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Write a batch, which holds each key once, over the target.

    New keys are inserted. For the others the batch's columns replace the stored values, nulls
    included, and columns that the batch lacks stay. Only the rows that it names are shuffled,
    unless its keys are too many to broadcast.
    """
    unknown = sorted(set(batch.columns) - set(target.columns))
    if unknown:
        raise ValueError(
            f"the batch has columns that the table lacks: {', '.join(unknown)}"
        )
    written = [name for name in batch.columns if name not in keys]
    patches = batch.selectExpr(
        *keys, f"struct({', '.join(map(quoted, written))}) AS _patch"
    )
    patch_of = dict.fromkeys(written, "_patch")
    return _apply_patches(
        target, patches, patch_of, batch.select(*keys), broadcast_bytes
    )


def collect_batch_columns(
    due: DataFrame, added_keys: Mapping[str, str] | None = None
) -> dict[date, set[str]]:
    """The columns that each batch speaks for. One name per column and day leaves the cluster."""
    shapes = due.select("logical_date", "shape").distinct()
    names = shapes.selectExpr("logical_date", f"explode({SHAPE_KEYS_EXPR}) AS name")
    batches = names.groupBy("logical_date").agg(collect_set("name")).collect()
    return {
        day: {(added_keys or {}).get(key, key) for key in keys} for day, keys in batches
    }


def merge_batches(
    target: DataFrame,
    due: DataFrame,
    spoken: BatchColumns | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """The target after the daily merge of all batches among the due records, in date order.

    The target may have any subset of the incident columns. `due` is read more than once, so it
    should be a saved table. Pass `spoken` if `batch_columns` is at hand already.
    """
    columns = [name for name in target.columns if name != KEY]
    patches, patch_of = _build_patches(due, columns, spoken)
    return _apply_patches(target, patches, patch_of, due.select(KEY), broadcast_bytes)


def overwritten_columns(spoken: BatchColumns) -> set[str]:
    """The columns that every batch speaks for, whose stored values a merge therefore never needs."""
    return set.intersection(*map(set, spoken.values())) - {KEY} if spoken else set()


def merge_affected_rows(
    stored: DataFrame,
    due: DataFrame,
    spoken: BatchColumns,
    columns: Collection[str] = (),
) -> DataFrame:
    """`merge_batches` for only the ids that have a due record, given their stored rows.

    If the result's `columns` are given, `stored` may lack the `overwritten_columns` among them.
    """
    if columns:
        unread = overwritten_columns(spoken)
        stored = stored.selectExpr(
            *(
                f"NULL AS {quoted(name)}" if name in unread else quoted(name)
                for name in columns
            )
        )
    patches, patch_of = _build_patches(
        due, [name for name in stored.columns if name != KEY], spoken
    )
    return patches.join(stored, KEY, "left").selectExpr(
        *_patched_column_exprs(stored.columns, patch_of)
    )


def compute_row_changes(
    target: DataFrame, due: DataFrame, spoken: BatchColumns | None = None
) -> DataFrame:
    """For each id with a due record, the target's other columns `before` and `after` the merge.

    Both are structs, and `before` is null for a new id.
    """
    columns = [name for name in target.columns if name != KEY]
    patches, patch_of = _build_patches(due, columns, spoken)
    stored = filter_by_keys(target, due.select(KEY))
    stored = stored.selectExpr(
        "*", f"struct({', '.join(map(quoted, columns))}) AS before"
    )
    after = f"struct({', '.join(_patched_column_exprs(columns, patch_of))}) AS after"
    return patches.join(stored, KEY, "left").selectExpr(KEY, "before", after)


def compute_row_states(target: DataFrame, due: DataFrame) -> DataFrame:
    """Every state that the daily merges take each id through.

    Returns `id`, `logical_date` and the target's other columns as the struct `state`: once for the
    stored row, with a null date, and once after each batch that has the id. Records are reduced to
    one per id and batch first, so the window over an id holds at most one row per day.
    """
    columns = [name for name in target.columns if name != KEY]
    groups = _column_groups(columns, collect_batch_columns(due))
    slots = {f"_patch_{index}": group for index, group in enumerate(groups.items())}
    winners = due.groupBy(KEY, "logical_date").agg(
        *(
            expr(f"{_last_values_expr(names, days)} AS {slot}")
            for slot, (days, names) in slots.items()
        )
    )
    stored = target.selectExpr(
        KEY,
        *(
            f"struct({', '.join(names)}) AS {slot}"
            for slot, (_, names) in slots.items()
        ),
    )
    so_far = f"OVER (PARTITION BY {KEY} ORDER BY logical_date NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    filled = stored.unionByName(winners, allowMissingColumns=True).selectExpr(
        KEY,
        "logical_date",
        *(f"last({slot}, true) {so_far} AS {slot}" for slot in slots),
    )
    fields = ", ".join(f"{slot}.*" for slot in slots)
    return filled.selectExpr(KEY, "logical_date", f"struct({fields}) AS state")


def get_latest_versions(target: DataFrame, good: DataFrame) -> DataFrame:
    """Each id's newest good record, if it beats the target's row, with its place in `arrival`.

    The greater `data_as_of` wins, null being oldest. Among equals the later arrival wins, and a
    stored row whose `arrival` is null loses. A record never beats itself, so replays find nothing.
    """
    ranked = good.selectExpr(
        "*", f"struct({', '.join(ARRIVAL_ORDER_COLUMNS)}) AS arrival"
    )
    newest = last_per_key(
        ranked.select(*target.columns), [KEY], ["data_as_of", "arrival"]
    )
    stored = target.selectExpr(KEY, "struct(data_as_of, arrival) AS _stored")
    beats = "_stored IS NULL OR struct(data_as_of, arrival) > _stored"
    return newest.join(stored, KEY, "left").filter(beats).drop("_stored")


def filter_by_keys(
    target: DataFrame, keys: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """The target's rows with the given keys, found without shuffling the bulk of the others."""
    if fits_broadcast(keys, broadcast_bytes):
        return target.join(broadcast(keys), keys.columns, "left_semi")
    likely = prefilter_by_hash(target, keys, xxhash64(*keys.columns))
    return likely.join(keys.distinct(), keys.columns, "left_semi")


def _column_groups(
    columns: Sequence[str], spoken: BatchColumns
) -> dict[tuple[date, ...], list[str]]:
    """Group the columns by the batches that speak for them. There are usually few groups."""
    groups: dict[tuple[date, ...], list[str]] = {}
    for name in columns:
        days = tuple(day for day in sorted(spoken) if name in spoken[day])
        groups.setdefault(days, []).append(name)
    return groups


def _last_values_expr(columns: Sequence[str], days: Sequence[date]) -> str:
    """An aggregate: the columns of the last record among the given batches, or null."""
    arrival = f"if({null_safe_in('logical_date', days)}, struct({', '.join(ARRIVAL_ORDER_COLUMNS)}), NULL)"
    return f"max_by(struct({', '.join(columns)}), {arrival})"


def _build_patches(
    due: DataFrame, columns: Sequence[str], spoken: BatchColumns | None
) -> tuple[DataFrame, dict[str, str]]:
    """One row per id with one struct per column group, and the struct that holds each column."""
    spoken = collect_batch_columns(due) if spoken is None else spoken
    patch_of, aggregates, results = {}, [], []
    for index, (days, names) in enumerate(_column_groups(columns, spoken).items()):
        patch = f"_patch_{index}"
        patch_of.update(dict.fromkeys(names, patch))
        aggregates.append(expr(f"{_last_values_expr(names, days)} AS {patch}"))
        # Rebuilt, a patch is known never to be null, so its columns aren't read from the target.
        results.append(
            f"struct({patch}.*) AS {patch}" if len(days) == len(spoken) else patch
        )
    return due.groupBy(KEY).agg(*aggregates).selectExpr(KEY, *results), patch_of


def _patched_column_exprs(
    columns: Sequence[str], patch_of: Mapping[str, str]
) -> list[str]:
    """Each column's value from its patch, or the stored one where the row has no such patch."""
    return [
        (
            f"if({patch_of[name]} IS NULL, {column}, {patch_of[name]}.{column}) AS {column}"
            if name in patch_of
            else column
        )
        for name, column in zip(columns, map(quoted, columns))
    ]


def _apply_patches(
    target: DataFrame,
    patches: DataFrame,
    patch_of: Mapping[str, str],
    patched_keys: DataFrame,
    broadcast_bytes: int,
) -> DataFrame:
    """Join the patches to the target, shuffling only the rows they touch if their keys are few."""
    keys = patched_keys.columns
    values = _patched_column_exprs(target.columns, patch_of)
    if not fits_broadcast(patched_keys, broadcast_bytes):
        return target.join(patches, keys, "full").selectExpr(*values)
    few_keys = broadcast(patched_keys)
    changed = patches.join(target.join(few_keys, keys, "left_semi"), keys, "left")
    return changed.selectExpr(*values).unionByName(
        target.join(few_keys, keys, "left_anti")
    )
