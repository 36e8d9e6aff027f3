"""Data quality reports for the stored incident table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberlake.functions.sql import literal, literal_list, quoted
from emberlake.operators.calendar import FIRST_DAY, LAST_DAY
from emberlake.schema import COLUMNS, KEY, TEXT

_DAY = "CAST(incident_date AS date)"
TIMELINE_RULES = {
    "missing_date": "incident_date IS NULL",
    "outside_calendar": f"{_DAY} NOT BETWEEN {literal(FIRST_DAY)} AND {literal(LAST_DAY)}",
    "date_differs_from_alarm": f"{_DAY} != CAST(alarm_dttm AS date)",
    "arrival_before_alarm": "arrival_dttm < alarm_dttm",
    "close_before_arrival": "close_dttm < arrival_dttm",
}
# The export and the feed format points differently, and every export has a new load timestamp.
_DIFF_EXCLUDED_COLUMNS = (KEY, "point", "data_loaded_at")


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, mode frequency and max string length.

    All columns share one scan and one shuffle of (column, value) counts. Frequent values are
    pre-aggregated map-side, and the values of a unique column are distributed across all tasks.
    """
    columns = df.columns
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS string)" for name in columns)
    value_counts = df.selectExpr(f"posexplode(array({cast_exprs})) AS (place, value)")
    value_counts = value_counts.groupBy("place", "value").count()
    # Zero-count placeholders ensure one row per column even if the table is empty.
    placeholders = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    is_text = ", ".join(str(dtype == TEXT) for _, dtype in df.dtypes)
    by_column = value_counts.union(placeholders).groupBy("place")
    return by_column.agg(
        expr(f"array({literal_list(columns)})[place] AS column_name"),
        expr("sum(count) AS row_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        expr("count(value) AS distinct_count"),
        expr("max(if(value IS NULL, 0, count)) AS top_count"),
        expr(f"if(array({is_text})[place], max(length(value)), NULL) AS max_length"),
    ).drop("place")


def timeline_violations(incidents: DataFrame) -> DataFrame:
    """Return one row per incident and violated timeline rule. Comparisons with null times pass."""
    checks = ", ".join(
        f"if({cond}, '{rule}', NULL)" for rule, cond in TIMELINE_RULES.items()
    )
    return incidents.filter(" OR ".join(TIMELINE_RULES.values())).selectExpr(
        KEY, f"explode(array_compact(array({checks}))) AS rule_name", "incident_date"
    )


def lookback_coverage(incidents: DataFrame, max_lookback_days: int = 7) -> DataFrame:
    """Count late-arriving changes a daily load misses for lookbacks of 1 to `max_lookback_days`.

    A change is first visible to the run at the next midnight, and is missed if it is older than
    that run's cutoff.
    """
    first_run = "date_add(CAST(data_loaded_at - INTERVAL '0.000001' SECOND AS date), 1)"
    ages = incidents.selectExpr(
        f"datediff({first_run}, CAST(data_as_of AS date)) AS age"
    )
    lookback_exprs = ", ".join(
        f"struct({days} AS lookback_days, count(age) AS changes, count_if(age > {days}) AS missed)"
        for days in range(1, max_lookback_days + 1)
    )
    counts = ages.selectExpr(f"inline(array({lookback_exprs}))")
    return counts.selectExpr("*", "try_divide(missed, changes) AS missed_share")


def snapshot_differences(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Reconcile the stored table with a typed export, both keyed by id, and return mismatches.

    `only_stored` marks a report deleted at the source. `only_export` and `changed` mark a change
    that the daily loads missed.
    """
    compare_cols = sorted(set(COLUMNS) - set(_DIFF_EXCLUDED_COLUMNS))
    row_struct = f"struct({', '.join(compare_cols)})"
    joined = stored.selectExpr(KEY, f"{row_struct} AS stored").join(
        exported.selectExpr(KEY, f"{row_struct} AS exported"), KEY, "full"
    )
    diff_exprs = ", ".join(
        f"if(stored.{name} <=> exported.{name}, NULL, '{name}')"
        for name in compare_cols
    )
    return joined.filter("NOT stored <=> exported").selectExpr(
        KEY,
        "CASE WHEN exported IS NULL THEN 'only_stored' WHEN stored IS NULL THEN 'only_export' "
        "ELSE 'changed' END AS status",
        "if(stored IS NULL OR exported IS NULL, NULL, "
        f"concat_ws(',', {diff_exprs})) AS changed_columns",
        "stored.data_as_of AS stored_as_of",
        "exported.data_as_of AS export_as_of",
    )
