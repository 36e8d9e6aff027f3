"""Per-key aggregation and join helpers that stay parallel under data skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from emberlake.functions.sql import quoted
from emberlake.storage.scratch import ScratchSpace

# An aggregate that can be reapplied to its own partial results: min, max or sum.
MergeableAggregate = Callable[[Column | str], Column]

BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48
_GRID_BLOCK_ROWS = 64
_JOINED_ROWS_PER_TASK = 2_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's in-memory size when broadcast. Runs one aggregation."""
    string_casts = ", ".join(f"CAST({quoted(name)} AS string)" for name in df.columns)
    size_df = df.selectExpr(
        f"sum(octet_length(concat_ws(',', {string_casts})) + {_ROW_OVERHEAD_BYTES})"
    )
    return size_df.first()[0] or 0


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Return whether the DataFrame's estimated size is at most `limit` bytes."""
    return estimate_size_bytes(df) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is at most `limit` bytes."""
    return broadcast(df) if fits_broadcast(df, limit) else df


def salt(df: DataFrame, *spread_by: str) -> Column:
    """Return a salt that spreads a key's rows over all shuffle partitions and is stable on retries."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return expr(
        f"pmod(xxhash64({', '.join(map(quoted, spread_by))}), {4 * num_partitions})"
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values. Nulls sort lowest.

    Partial aggregation reduces each task's rows to one per key before the shuffle.
    """
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    sort_columns = ", ".join(map(quoted, order_by))
    last_row = expr(f"max_by(struct({value_columns}), struct({sort_columns})) AS _last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[MergeableAggregate, Column | str]],
    spread_by: str,
) -> DataFrame:
    """Add group-level aggregates to every row, without shuffling a whole group to one task.

    Groups are salted on `spread_by`. A window merges one partial aggregate per salt bucket, and
    the totals are joined back on key and salt. Keys must not be null.
    """
    salted_df = df.withColumn("_salt", salt(df, spread_by))
    partial_aggs = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    totals = {
        name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
    }
    return salted_df.join(partial_aggs.withColumns(totals), [*keys, "_salt"]).drop(
        "_salt"
    )


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Inner join two DataFrames, spreading the output of skewed many-to-many keys across tasks.

    Spark's own skew handling is based on a task's input bytes, not its output rows. Here both
    sides of a skewed key are split into blocks, and each pair of blocks is joined independently.
    Both sides are read twice, and may have only the join keys in common.
    """
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    counts = tagged_keys.groupBy(*keys).agg(
        expr("double(count_if(is_left)) AS lefts"),
        expr("count_if(NOT is_left) AS rights"),
    )
    counts = scratch.save(counts)
    is_skewed = f"greatest(lefts, rights) > {_GRID_BLOCK_ROWS}"
    estimated_rows, has_skew = counts.selectExpr(
        "sum((lefts + 1) * (rights + 1))", f"any({is_skewed})"
    ).first()
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, int(estimated_rows or 0) // _JOINED_ROWS_PER_TASK)
    if not has_skew:
        return left.join(right, list(keys))

    block_count_exprs = (
        f"least(ceil({side}s / {_GRID_BLOCK_ROWS}), {4 * num_partitions}) AS _{side}"
        for side in ("left", "right")
    )
    block_counts = broadcast_if_small(
        counts.filter(is_skewed).selectExpr(*keys, *block_count_exprs)
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        sized_df = (
            df.join(block_counts, list(keys), "left")
            .fillna(1, [salt_col, replica_col])
            .filter(f"{replica_col} > 0")
        )
        salted_df = sized_df.withColumn(
            salt_col, pmod(xxhash64(*map(quoted, df.columns)), salt_col)
        )
        replicated_df = salted_df.withColumn(
            replica_col, expr(f"explode(sequence(0, {replica_col} - 1))")
        )
        return replicated_df.repartition(num_partitions, *keys, "_left", "_right")

    join_keys = [*keys, "_left", "_right"]
    joined_df = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), join_keys
    )
    return joined_df.drop("_left", "_right")
