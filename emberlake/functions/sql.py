"""Quoting and escaping helpers for SQL strings.

Expressions that are repeated over dozens of columns are written as SQL strings: building them from
Column objects takes thousands of JVM calls, which often takes longer than the query itself.
"""

from collections.abc import Collection, Iterable
from datetime import date


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_column_names(columns: Iterable[str]) -> list[str]:
    """Add a numeric suffix to column names that are empty or case-insensitive duplicates."""
    names, seen = [], {""}
    for base in columns:
        name, suffix = base, 1
        while name.lower() in seen:
            suffix += 1
            name = f"{base}_{suffix}"
        names.append(name)
        seen.add(name.lower())
    return names


def literal(value: str | date) -> str:
    """Format a string or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    # Spark substitutes ${name} even inside literals, unless the brace is escaped.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def literal_list(values: Iterable[str | date]) -> str:
    """Format values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def null_safe_in(expression: str, values: Collection[str | date | None]) -> str:
    """Build an IN predicate that accepts an empty collection and matches None to null."""
    literals = literal_list(value for value in values if value is not None)
    predicate = f"{expression} IN ({literals})" if literals else "false"
    return f"({predicate} OR {expression} IS NULL)" if None in values else predicate


def evaluate_once(expression: str) -> str:
    """Wrap an expression so that Catalyst evaluates it once per row instead of inlining it.

    Predicate pushdown copies a projected expression into every filter that uses it, repeating
    expensive parsing dozens of times. Filters are not pushed past a nondeterministic projection.
    """
    return f"if(spark_partition_id() >= 0, {expression}, NULL)"
