"""Reference DuckDB SQL that independently computes each query's result from a data directory.

`sql/<query>.sql` contains one statement. It can reference a CTE in `sql/shared/` by name, and
inline an expression from that directory with a `{{name}}` placeholder.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_SQL_DIR = _SQL_DIR / "shared"
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(query_name: str) -> str:
    """Return a query's reference SQL, including the shared CTEs it depends on."""
    return prepend_shared_ctes(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that `sql` depends on and expand its placeholders."""
    ctes: dict[str, str] = {}

    def collect_ctes(text: str) -> None:
        for relation in _RELATION_PATTERN.findall(text):
            path = _SHARED_SQL_DIR / f"{relation}.sql"
            if relation not in ctes and path.is_file():
                body = path.read_text(encoding="utf-8")
                collect_ctes(body)
                ctes[relation] = body

    collect_ctes(sql)
    if ctes:
        cte_sql = ",\n".join(
            f"{relation} AS (\n{body})" for relation, body in ctes.items()
        )
        sql = f"WITH {cte_sql}\nSELECT * FROM (\n{sql}\n)"
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text("utf-8"), sql
    )
