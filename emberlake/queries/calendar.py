"""Queries that build the date dimension and add date attributes to incidents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberlake.functions import dates
from emberlake.operators import calendar
from emberlake.operators.marts import count_by_day
from emberlake.plans.calendar import report_coverage, store_calendar
from emberlake.queries.trial import Sandbox
from emberlake.schema import KEY
from emberlake.sources.tables import read_table

_DAY = "incident_day"


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the calendar, also storing the count of incidents outside its range."""
    table = Sandbox(spark, data_dir).table("calendar")
    calendar_df = store_calendar(spark, table)
    report_coverage(spark, table, read_table(spark, data_dir, "incidents"))
    return calendar_df


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents for every date in the calendar range, including dates with none."""
    return _with_incident_counts(spark, data_dir, calendar.date_spine(spark))


def calendar_flag_filter(
    spark: SparkSession, data_dir: str, flag: str = "is_holiday"
) -> DataFrame:
    """Count incidents for every calendar date where `flag` is true, including dates with none."""
    days_df = calendar.filter_days_by_flag(calendar.build_calendar(spark), flag)
    return _with_incident_counts(
        spark, data_dir, days_df.select("date", "weekday_name")
    )


def calendar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incidents to the calendar, dropping those with a null or out-of-range date."""
    incidents_df = read_table(spark, data_dir, "incidents").select(KEY, "incident_date")
    return calendar.join_calendar(incidents_df, calendar.build_calendar(spark)).drop(
        "incident_date"
    )


def cast_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each incident's timestamp to a date."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return incidents_df.select(KEY, dates.truncate_to_date("incident_date").alias(_DAY))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's day of month, month, year and quarter."""
    return _with_day_columns(spark, data_dir, dates.date_parts(_DAY))


def month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's abbreviated and full month name."""
    return _with_day_columns(spark, data_dir, dates.month_names(_DAY))


def semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's semester (half-year)."""
    return _with_day_columns(spark, data_dir, {"semester": dates.semester(_DAY)})


def weekday_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's weekday number (Monday = 0) and name."""
    return _with_day_columns(spark, data_dir, dates.weekday_parts(_DAY))


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekend incidents, including those outside the calendar range."""
    return _with_day_columns(spark, data_dir, {"is_weekend": dates.is_weekend(_DAY)})


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holiday incidents, including those outside the calendar range."""
    return _with_day_columns(spark, data_dir, {"is_holiday": dates.is_holiday(_DAY)})


def _with_day_columns(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Column]
) -> DataFrame:
    return cast_to_date(spark, data_dir).withColumns(columns)


def _with_incident_counts(
    spark: SparkSession, data_dir: str, days: DataFrame
) -> DataFrame:
    counts_df = count_by_day(
        read_table(spark, data_dir, "incidents"), areas=[], key="incident_date"
    )
    joined_df = days.join(counts_df, expr("date = incident_date"), "left")
    return joined_df.drop("incident_date").fillna(0, ["incident_count"])
