"""Operators over all of a table's columns: rename, cast, union and collapse."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from emberlake.functions import cells
from emberlake.functions.sql import evaluate_once, literal, quoted
from emberlake.schema import COLUMN_TYPES, COLUMNS, HEADER_COLUMNS, TEXT


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = HEADER_COLUMNS
) -> DataFrame:
    """Rename the columns whose exact name is in `mapping`; the others pass through."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def clear_null_tokens(
    df: DataFrame,
    tokens: Sequence[str] = cells.NULL_TOKENS,
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Replace CSV missing-value tokens with nulls."""
    return df.selectExpr(
        *(
            (
                f"{cells.nullify_tokens(quoted(name), tokens)} AS {quoted(name)}"
                if name in columns
                else quoted(name)
            )
            for name in df.columns
        )
    )


def conform_types(
    df: DataFrame,
    column_types: Mapping[str, str] = COLUMN_TYPES,
    null_tokens: Sequence[str] = (),
    extra_time_formats: Sequence[str] = (),
    flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast each string column to its declared type and record cast failures.

    A value that fails to cast becomes null, and its column is listed in `bad_columns`: sorted,
    comma-separated, and empty if nothing failed. Null tokens become null without being listed.
    Undeclared columns pass through, and missing columns are not added.

    `flags` maps boolean columns to labels. Each such column is dropped, and where it is true its
    label is listed first in `bad_columns`.
    """
    flags = flags or {}
    cast_exprs = []
    output_exprs = []
    failure_exprs = {}
    for index, name in enumerate(name for name in df.columns if name not in flags):
        column = quoted(name)
        dtype = column_types.get(name)
        cast_alias = f"_typed_{index}"
        text_expr = (
            cells.nullify_tokens(column, null_tokens)
            if dtype and null_tokens
            else column
        )
        if dtype in (None, TEXT):
            output_exprs.append(f"{text_expr} AS {column}")
        else:
            cast_exprs.append(
                f"{cells.try_cast(column, dtype, extra_time_formats)} AS {cast_alias}"
            )
            output_exprs.append(f"{cast_alias} AS {column}")
            failure_exprs[name] = (
                f", if({cast_alias} IS NULL AND {text_expr} IS NOT NULL, {literal(name)}, NULL)"
            )
    label_exprs = [
        f", if({quoted(flag)}, {literal(label)}, NULL)" for flag, label in flags.items()
    ]
    label_exprs += map(failure_exprs.get, sorted(failure_exprs))
    bad_columns = evaluate_once(f"concat_ws(','{''.join(label_exprs)})")
    return df.selectExpr("*", *cast_exprs).selectExpr(
        *output_exprs, f"{bad_columns} AS bad_columns"
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def collapse_columns(
    df: DataFrame, keep: Sequence[str], after: Sequence[str] = ()
) -> DataFrame:
    """Return a narrow, lossless view of incident rows for display and comparison.

    Incident columns not in `keep` are concatenated into `other_values`: the non-null ones as
    name=value, sorted by name and separated by "|". The columns in `after` follow it.
    """
    dtypes = dict(df.dtypes)
    pairs = ", ".join(
        f"concat('{name}=', {cells.format_as_string(name, dtypes[name])})"
        for name in sorted(set(COLUMNS) - set(keep))
    )
    return df.selectExpr(*keep, f"concat_ws('|', {pairs}) AS other_values", *after)
