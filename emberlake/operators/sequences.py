"""Skew-resistant window operations that avoid processing a whole table or key in one task.

A standard window sorts each key in a single task. These operators range-partition the rows into
partitions of similar size, compute within each one, and carry a small summary across partition
boundaries. Partitions are materialized first, so losing an executor can't change their boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    isnotnull,
    lag,
    lit,
    struct,
)

from emberlake.operators.groups import MergeableAggregate
from emberlake.storage.scratch import ScratchSpace


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Add a consecutive global row number starting at 1. `order_by` must have no ties."""
    scratch = scratch or ScratchSpace(df.sparkSession)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = scratch.save(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, first_serial), start in zip(partition_stats, starts):
        offsets[partition_id] = start - first_serial
    row_number = expr(
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return partitioned.select(row_number.alias(output_column), "*").drop(
        "_slice", "_serial"
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: MergeableAggregate,
    value_column: str,
    output_column: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Add an aggregate of `value_column` over preceding rows of the same key, or null if none exist."""
    partitioned = _range_partition(df, [*keys, *order_by], scratch)
    prior_partitions = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    carryover = (
        partitioned.groupBy(*keys, "_slice")
        .agg(agg_func(value_column).alias(value_column))
        .withColumns(
            {
                value_column: agg_func(value_column).over(prior_partitions),
                "_own": lit(False),
            }
        )
        .filter(isnotnull(value_column))
    )
    prior_rows = _preceding_rows_frame(
        Window.partitionBy(*keys, "_slice").orderBy("_own", *order_by)
    )
    return _apply_window_with_carryover(
        partitioned, carryover, output_column, agg_func(value_column).over(prior_rows)
    )


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    num_lags: int,
    output_column: str,
) -> DataFrame:
    """Add an array of the key's previous `num_lags` values, nearest first and padded with nulls."""
    partitioned = _range_partition(df, [*keys, *order_by])
    partition_window = Window.partitionBy(*keys, "_slice")
    reverse_row_number = F.row_number().over(
        partition_window.orderBy(*map(desc, order_by))
    )
    prior_partitions = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(-num_lags, -1)
    )
    carryover = (
        partitioned.withColumn("_from_end", reverse_row_number)
        .filter(f"_from_end <= {num_lags:d}")
        .groupBy(*keys, "_slice")
        .agg(collect_list(struct(*order_by, value_column)).alias("_tail"))
        .withColumn("_tail", flatten(collect_list("_tail").over(prior_partitions)))
        .selectExpr(*keys, "_slice", "false AS _own", "inline(_tail)")
    )
    ordered_window = partition_window.orderBy(*order_by)
    lagged_values = array(
        *(
            lag(value_column, offset).over(ordered_window)
            for offset in range(1, num_lags + 1)
        )
    )
    return _apply_window_with_carryover(
        partitioned, carryover, output_column, lagged_values
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[str], scratch: ScratchSpace | None = None
) -> DataFrame:
    scratch = scratch or ScratchSpace(df.sparkSession)
    partitioned = df.repartitionByRange(*order_by)
    return scratch.save(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice", "true AS _own")
    )


def _preceding_rows_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _apply_window_with_carryover(
    df: DataFrame, carryover: DataFrame, output_column: str, window_expr: Column
) -> DataFrame:
    """Evaluate a window over each range partition plus its carryover rows, then drop the carryover."""
    combined = df.unionByName(carryover, allowMissingColumns=True)
    # Each range partition is one file and gets one task. Hash partitioning would put several in one task.
    num_partitions = max(
        len(df.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    combined = combined.repartitionById(num_partitions, "_slice")
    return (
        combined.withColumn(output_column, window_expr)
        .filter("_own")
        .drop("_slice", "_own")
    )
