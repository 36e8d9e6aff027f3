"""Daily count marts: incidents per day and area, for all days, weekends and holidays."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_first, expr

from emberlake.functions.dates import truncate_to_date
from emberlake.functions.sql import literal
from emberlake.operators.calendar import filter_days_by_flag, join_calendar
from emberlake.schema import AREA_COLUMNS, KEY, MART_GROUP_COLUMNS

# Maps each mart to the calendar flag that selects its days.
MART_FLAGS = {"time": None, "weekend": "is_weekend", "holiday": "is_holiday"}


def count_by_day(
    incidents: DataFrame,
    time_column: str = "incident_date",
    areas: Sequence[str] = AREA_COLUMNS,
    key: str = KEY,
) -> DataFrame:
    """Count keys per day and area. Every exposure is counted, and nulls form their own groups."""
    day = truncate_to_date(time_column).alias("incident_date")
    return incidents.groupBy(day, *areas).agg(count(key).alias("incident_count"))


def filter_mart_days(
    df: DataFrame, calendar: DataFrame, mart: str, time_column: str = "incident_date"
) -> DataFrame:
    """Filter incidents or daily counts to the days that a mart covers."""
    flag = MART_FLAGS[mart]
    if flag is None:
        return df
    return join_calendar(
        df, filter_days_by_flag(calendar, flag), time_column, "left_semi"
    )


def build_mart(incidents: DataFrame, calendar: DataFrame, mart: str) -> DataFrame:
    """Build one mart from the incidents, filtering to its days before the shuffle."""
    return count_by_day(filter_mart_days(incidents, calendar, mart))


def report_order(areas: Sequence[str] = AREA_COLUMNS) -> list[Column]:
    """Return the sort order: date descending, then areas ascending, with null as the largest value."""
    return [desc_nulls_first("incident_date"), *map(asc_nulls_last, areas)]


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union several marts, labelling each row with its `mart`."""
    labelled_dfs = (
        df.selectExpr(f"{literal(mart)} AS mart", "*") for mart, df in marts.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net `count_change` per day and area from each row's `before` and `after` values.

    `before` is null for an insert. Groups with a net change of zero are omitted.
    """
    unpivoted_df = changes.selectExpr(
        "stack(2, before, -1, after, 1) AS (place, change)"
    )
    deltas = unpivoted_df.filter("place IS NOT NULL").select("place.*", "change")
    groups = deltas.groupBy(
        truncate_to_date("incident_date").alias("incident_date"), *AREA_COLUMNS
    )
    return groups.agg(expr("sum(change) AS count_change")).filter("count_change != 0")


def apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each group's `count_before`, `count_after` and `count_change`, defaulting to 0."""
    combined_df = counts.unionByName(deltas, allowMissingColumns=True)
    totals = combined_df.groupBy(*MART_GROUP_COLUMNS).agg(
        expr("coalesce(sum(incident_count), 0) AS count_before"),
        expr("coalesce(sum(count_change), 0) AS count_change"),
    )
    return totals.selectExpr(
        *MART_GROUP_COLUMNS,
        "count_before",
        "count_before + count_change AS count_after",
        "count_change",
    )
