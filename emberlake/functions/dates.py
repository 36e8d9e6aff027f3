"""Calendar attributes and time arithmetic as column expressions.

Incident timestamps have no time zone. Nothing here converts to a time-zone-aware timestamp, so the
session time zone and its DST transitions never shift a value.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    expr,
    monthname,
    quarter,
    trunc,
    year,
)

from emberlake.functions.cells import format_as_string
from emberlake.functions.sql import quoted
from emberlake.schema import TIME

# Number of days before its logical date that a daily load scans for changes.
LOOKBACK_DAYS = 2

MONDAY, THURSDAY, FRIDAY, SATURDAY = 0, 3, 4, 5

# Fixed-date US federal holidays: (month, day of month, first year observed if recent).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, None),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, None),
    "Veterans Day": (11, 11, None),
    "Christmas Day": (12, 25, None),
}
# Floating US federal holidays: (month, weekday, earliest possible day of month).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, MONDAY, 15),
    "Washington's Birthday": (2, MONDAY, 15),
    "Memorial Day": (5, MONDAY, 25),
    "Labor Day": (9, MONDAY, 1),
    "Columbus Day": (10, MONDAY, 8),
    "Thanksgiving Day": (11, THURSDAY, 22),
}


def truncate_to_date(timestamp_col: str) -> Column:
    """Truncate a timestamp column to a date."""
    return expr(f"CAST({quoted(timestamp_col)} AS date)")


def period_start(timestamp_col: str, unit: str) -> Column:
    """Return the first day of the "month", "quarter" or "year" of a date or timestamp column."""
    return trunc(truncate_to_date(timestamp_col), unit)


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    midnight = f"CAST(CAST({quoted(timestamp_col)} AS date) AS {TIME})"
    return expr(f"{midnight} + make_dt_interval(0, hour({quoted(timestamp_col)}))")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds between two timestamp columns, or null if `end` precedes `start`."""
    start, end = quoted(start), quoted(end)
    return expr(f"if({end} >= {start}, CAST({end} - {start} AS bigint), NULL)")


def format_iso_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp column as ISO 8601, e.g. 2025-05-30T00:00:00.000000."""
    return expr(f"replace({format_as_string(quoted(timestamp_col), TIME)}, ' ', 'T')")


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Dates are interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def get_lookback_cutoff(logical_date: date, days: int = LOOKBACK_DAYS) -> datetime:
    """Return the earliest change timestamp included in the load for `logical_date`."""
    return datetime.combine(logical_date - timedelta(days=days), time.min)


def lookback_cutoff_column(logical_date_col: str, days: int = LOOKBACK_DAYS) -> Column:
    """Return the equivalent of `get_lookback_cutoff` for a column of logical dates."""
    return expr(f"CAST(date_sub({quoted(logical_date_col)}, {days:d}) AS {TIME})")


def date_parts(date_col: str) -> dict[str, Column]:
    """Return the day of month, month, year and quarter."""
    return {
        "day": dayofmonth(date_col),
        "month": F.month(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
    }


def month_names(date_col: str) -> dict[str, Column]:
    """Return the three-letter and full English month names."""
    return {
        "month_name": monthname(date_col),
        "month_full_name": date_format(date_col, "MMMM"),
    }


def semester(date_col: str) -> Column:
    """Return 1 for January through June, otherwise 2."""
    return expr(f"CAST((quarter({quoted(date_col)}) + 1) DIV 2 AS int)")


def semester_start(date_col: str) -> Column:
    """Return the first day of the semester: January 1 or July 1."""
    date_col = quoted(date_col)
    return expr(
        f"add_months(trunc({date_col}, 'year'), if(month({date_col}) > 6, 6, 0))"
    )


def weekday_parts(date_col: str) -> dict[str, Column]:
    """Return the weekday number (Monday = 0, Sunday = 6) and its English name."""
    # Take the name from a fixed reference week, since some time zones have skipped an entire date.
    reference_date = f"date_add(DATE'2001-01-01', weekday({quoted(date_col)}))"
    return {
        "weekday": F.weekday(date_col),
        "weekday_name": expr(f"date_format({reference_date}, 'EEEE')"),
    }


def is_weekend(date_col: str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return expr(f"weekday({quoted(date_col)}) >= {SATURDAY}")


def is_holiday(date_col: str) -> Column:
    """Check whether the date is an actual or observed US federal holiday.

    Saturday holidays are also observed on the preceding Friday, and Sunday holidays on the
    following Monday, even across a year boundary. These rules have been in effect since 1986.
    """
    date_col = quoted(date_col)
    conditions = [
        _is_fixed_holiday(date_col),
        f"weekday({date_col}) = {FRIDAY} AND ({_is_fixed_holiday(f'date_add({date_col}, 1)')})",
        f"weekday({date_col}) = {MONDAY} AND ({_is_fixed_holiday(f'date_sub({date_col}, 1)')})",
    ]
    for month, weekday, earliest_day in FLOATING_HOLIDAYS.values():
        in_week = f"day({date_col}) BETWEEN {earliest_day} AND {earliest_day + 6}"
        conditions.append(
            f"month({date_col}) = {month} AND weekday({date_col}) = {weekday} AND {in_week}"
        )
    return expr(" OR ".join(conditions))


def _is_fixed_holiday(date_expr: str) -> str:
    return " OR ".join(
        f"month({date_expr}) = {month} AND day({date_expr}) = {day_of_month}"
        + (f" AND year({date_expr}) >= {first_year}" if first_year else "")
        for month, day_of_month, first_year in FIXED_HOLIDAYS.values()
    )
