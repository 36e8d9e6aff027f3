"""Incident counts over time.

Every report first counts per area and hour, day or month, with partial aggregation before the
shuffle. Subsequent window functions and calendar joins process only those counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, row_number

from emberlake.functions.amounts import exact_sum
from emberlake.functions.dates import period_start, semester_start
from emberlake.operators.calendar import join_calendar, with_day_flags
from emberlake.operators.marts import count_by_day

_DAY_TYPE = "CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END"
_DAY_TYPES = ("holiday", "weekend", "workday")
_PERSONNEL_COLUMNS = ("suppression_personnel", "ems_personnel", "other_personnel")


def _count_by_battalion_day(incidents: DataFrame) -> DataFrame:
    dated_incidents = incidents.filter("incident_date IS NOT NULL")
    return count_by_day(dated_incidents, areas=["battalion"], key="incident_date")


def counts_by_period(incidents: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count incidents per battalion by month, quarter, semester and year, with prior-year counts."""
    daily_counts = join_calendar(_count_by_battalion_day(incidents), calendar)
    periods = daily_counts.withColumn("half", semester_start("date")).selectExpr(
        "*",
        "stack(4, 'month', trunc(date, 'month'), 'quarter', trunc(date, 'quarter'), "
        "'semester', half, 'year', trunc(date, 'year')) AS (grain, period_start)",
    )
    totals = periods.groupBy("grain", "period_start", "battalion").agg(
        expr("sum(incident_count) AS incident_count"),
        expr("sum(if(is_weekend, incident_count, 0)) AS weekend_count"),
        expr("sum(if(is_holiday, incident_count, 0)) AS holiday_count"),
    )
    prior_year_window = (
        "PARTITION BY grain, battalion, month(period_start) ORDER BY year(period_start) "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return totals.selectExpr(
        "*",
        f"coalesce(sum(incident_count) OVER ({prior_year_window}), 0) AS prior_year_count",
    )


def rolling_counts(incidents: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return daily counts per battalion with rolling 7-day and 28-day totals.

    Missing days between a battalion's first and last incident are filled with zero.
    """
    daily_counts = _count_by_battalion_day(incidents.filter("battalion IS NOT NULL"))
    daily_counts = join_calendar(daily_counts, calendar, how="left_semi").toDF(
        "day", "battalion", "count"
    )
    next_day = "lead(day) OVER (PARTITION BY battalion ORDER BY day)"
    series = (
        daily_counts.selectExpr(
            "*", f"coalesce(date_sub({next_day}, 1), day) AS quiet_until"
        )
        .selectExpr("*", "explode(sequence(day, quiet_until)) AS incident_date")
        .selectExpr(
            "battalion",
            "incident_date",
            "if(incident_date = day, count, 0) AS incident_count",
        )
    )
    battalion_window = "PARTITION BY battalion ORDER BY incident_date"
    return series.selectExpr(
        "*",
        f"sum(incident_count) OVER ({battalion_window} ROWS 6 PRECEDING) AS count_7d",
        f"sum(incident_count) OVER ({battalion_window} ROWS 27 PRECEDING) AS count_28d",
    )


def day_type_rates(incidents: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute mean incidents per holiday, weekend day and workday for each battalion and year."""
    classified_days = calendar.selectExpr(
        "date", "year AS incident_year", f"{_DAY_TYPE} AS day_type"
    )
    day_counts = classified_days.groupBy("incident_year", "day_type")
    day_counts = day_counts.agg(expr("int(count(*)) AS day_count"))
    map_args = ", ".join(
        f"'{day_type}', sum(if(day_type = '{day_type}', incident_count, 0))"
        for day_type in _DAY_TYPES
    )
    counts = (
        join_calendar(_count_by_battalion_day(incidents), classified_days)
        .groupBy("incident_year", "battalion")
        .agg(expr(f"map({map_args}) AS counts"))
        .selectExpr(
            "incident_year",
            "battalion",
            "explode(counts) AS (day_type, incident_count)",
        )
    )
    # Broadcast the day counts, which have only three rows per calendar year.
    return counts.join(broadcast(day_counts), ["incident_year", "day_type"]).selectExpr(
        "incident_year",
        "battalion",
        "day_type",
        "day_count",
        "incident_count",
        "incident_count / day_count AS per_day",
    )


def busiest_neighborhoods(incidents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each month's `top_n` neighborhoods and their incident share, breaking ties by name."""
    valid_incidents = incidents.filter(
        "incident_date IS NOT NULL AND neighborhood_district IS NOT NULL"
    )
    month = period_start("incident_date", "month").alias("month_start")
    counts = valid_incidents.groupBy(month, "neighborhood_district").agg(
        expr("count(*) AS incident_count")
    )
    month_window = Window.partitionBy("month_start")
    rank_window = month_window.orderBy(desc("incident_count"), "neighborhood_district")
    return counts.select(
        "month_start",
        row_number().over(rank_window).alias("place"),
        "neighborhood_district",
        "incident_count",
        (col("incident_count") / F.sum("incident_count").over(month_window)).alias(
            "share"
        ),
    ).filter(f"place <= {top_n:d}")


def count_spikes(
    incidents: DataFrame,
    calendar: DataFrame,
    weeks: int = 8,
    factor: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Find days exceeding `factor` times the battalion's same-weekday mean over the prior `weeks`."""
    lookback_window = (
        "PARTITION BY battalion, weekday(incident_date) ORDER BY unix_date(incident_date) "
        f"RANGE BETWEEN {7 * weeks:d} PRECEDING AND 7 PRECEDING"
    )
    baseline_expr = f"coalesce(sum(incident_count) OVER ({lookback_window}), 0) / {weeks:d} AS baseline"
    spikes = (
        _count_by_battalion_day(incidents.filter("battalion IS NOT NULL"))
        .selectExpr("battalion", "incident_date", "incident_count", baseline_expr)
        .filter(
            f"incident_count >= {min_count:d} AND incident_count > {factor} * baseline"
        )
    )
    return with_day_flags(spikes, calendar, "is_holiday")


def weekly_profile(incidents: DataFrame) -> DataFrame:
    """Return incident and personnel totals per battalion for all 168 hours of the week, zero-filled."""
    hourly_totals = (
        incidents.filter("alarm_dttm IS NOT NULL")
        .groupBy(
            "battalion", expr("weekday(alarm_dttm) * 24 + hour(alarm_dttm) AS slot")
        )
        .agg(
            expr("count(*) AS incident_count"),
            exact_sum(*_PERSONNEL_COLUMNS, empty=0).alias("personnel"),
        )
    )
    # A battalion's map has at most 168 entries.
    entries_expr = "collect_list(struct(slot, struct(incident_count, personnel)))"
    profiles = hourly_totals.groupBy("battalion").agg(
        expr(f"map_from_entries({entries_expr}) AS week")
    )
    hours_expr = "transform(sequence(0, 167), slot -> try_element_at(week, slot))"
    return profiles.selectExpr(
        "battalion", f"posexplode({hours_expr}) AS (slot, demand)"
    ).selectExpr(
        "battalion",
        "int(slot DIV 24) AS weekday",
        "slot % 24 AS alarm_hour",
        "coalesce(demand.incident_count, 0) AS incident_count",
        "coalesce(demand.personnel, 0) AS personnel",
    )
