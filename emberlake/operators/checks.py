"""Data quality checks. Each returns its violations as a DataFrame, so an empty result is a pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberlake.functions.sql import literal, quoted


class CheckFailed(Exception):
    """Raised when data violates a rule that must hold before it is published."""


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicate non-null values, with their `n_records`."""
    return _count_by_keys(df.filter(f"{quoted(column)} IS NOT NULL"), [column]).filter(
        "n_records > 1"
    )


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows in which `column` is null."""
    return df.filter(f"{quoted(column)} IS NULL")


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are `missing` (null in any column) or `duplicate`, with their `n_records`."""
    has_null_key = _any_null(keys)
    violations = _count_by_keys(df, keys).filter(f"{has_null_key} OR n_records > 1")
    reason_expr = f"if({has_null_key}, 'missing', 'duplicate') AS reason"
    return violations.selectExpr(*map(quoted, keys), reason_expr, "n_records")


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> int:
    """Raise `CheckFailed` if any key is null or duplicated; otherwise return the row count."""
    key_stats = _count_by_keys(df, keys).selectExpr(
        "count(*)", f"count_if({_any_null(keys)} OR n_records > 1)"
    )
    key_count, violation_count = key_stats.first()
    if violation_count:
        raise CheckFailed(
            f"{violation_count} values of the key ({', '.join(keys)}) are null or repeated"
        )
    return key_count


def _count_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*map(quoted, keys)).agg(expr("count(*) AS n_records"))


def _any_null(keys: Sequence[str]) -> str:
    return " OR ".join(f"{quoted(key)} IS NULL" for key in keys)


@dataclass(frozen=True)
class Rule:
    """A rule on one column. `broken_when` is a row-level SQL predicate, or None for uniqueness."""

    column: str
    name: str
    broken_when: str | None


def unique(column: str) -> Rule:
    """Build a uniqueness rule. Each duplicated value is one failure; nulls pass."""
    return Rule(column, "unique", None)


def not_null(column: str) -> Rule:
    """Build a rule that fails on null values."""
    return Rule(column, "not_null", f"{quoted(column)} IS NULL")


def max_length(column: str, limit: int) -> Rule:
    """Build a rule that fails on values longer than `limit` code points; nulls pass."""
    return Rule(column, "max_length", f"length({quoted(column)}) > {limit:d}")


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the rules and return one row for each: `column_name, rule_name, failures, passed`.

    All row-level rules are evaluated in one scan; each uniqueness rule shuffles one column.
    """

    def build_result_fields(rule: Rule, failures_expr: str) -> str:
        name_fields = (
            f"{literal(rule.column)} AS column_name, {literal(rule.name)} AS rule_name"
        )
        return f"{name_fields}, {failures_expr} AS failures"

    results = [
        find_duplicate_values(df, rule.column).selectExpr(
            f"inline(array(struct({build_result_fields(rule, 'count(*)')})))"
        )
        for rule in rules
        if rule.broken_when is None
    ]
    row_rule_exprs = [
        f"struct({build_result_fields(rule, f'count_if({rule.broken_when})')})"
        for rule in rules
        if rule.broken_when is not None
    ]
    if row_rule_exprs:
        results.append(df.selectExpr(f"inline(array({', '.join(row_rule_exprs)}))"))
    return reduce(DataFrame.union, results).selectExpr("*", "failures = 0 AS passed")


def require_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise `CheckFailed` if any rule fails, listing every failed rule."""
    failed_rules = check_rules(df, rules).filter("NOT passed").collect()
    if failed_rules:
        raise CheckFailed(
            "; ".join(
                f"{row.column_name} fails {row.rule_name} ({row.failures})"
                for row in failed_rules
            )
        )
