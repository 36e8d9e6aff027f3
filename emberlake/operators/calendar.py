"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from emberlake.functions import dates
from emberlake.functions.sql import literal, quoted
from emberlake.operators import checks
from emberlake.schema import to_ddl

# Default date range of the calendar.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2027, 12, 31)

CALENDAR_TYPES = {
    "date": "date",
    "day": "int",
    "month": "int",
    "month_name": "string",
    "month_full_name": "string",
    "year": "int",
    "quarter": "int",
    "semester": "int",
    "weekday": "int",
    "weekday_name": "string",
    "is_holiday": "boolean",
    "is_weekend": "boolean",
}
CALENDAR_SCHEMA = to_ddl(CALENDAR_TYPES)
CALENDAR_RULES = (
    checks.unique("date"),
    *map(checks.not_null, CALENDAR_TYPES),
    checks.max_length("month_name", 3),
    checks.max_length("month_full_name", 20),
    checks.max_length("weekday_name", 10),
)


def date_spine(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Return one `date` row per day from `start` to `end`, inclusive."""
    if start > end:
        raise ValueError(f"the start {start} is after the end {end}")
    offsets = spark.range(0, (end - start).days + 1, 1, numPartitions=1)
    return offsets.selectExpr(f"date_add({literal(start)}, CAST(id AS int)) AS date")


def build_calendar(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension from `start` to `end`, with date parts, names and flags."""
    attributes = {
        **dates.date_parts("date"),
        **dates.month_names("date"),
        **dates.weekday_parts("date"),
        "semester": dates.semester("date"),
        "is_holiday": dates.is_holiday("date"),
        "is_weekend": dates.is_weekend("date"),
    }
    return (
        date_spine(spark, start, end)
        .withColumns(attributes)
        .selectExpr(*CALENDAR_TYPES)
    )


def filter_days_by_flag(calendar: DataFrame, flag: str) -> DataFrame:
    """Return the calendar days on which `flag`, such as `is_weekend` or `is_holiday`, is true."""
    return calendar.filter(quoted(flag))


def join_calendar(
    df: DataFrame,
    calendar: DataFrame,
    time_column: str = "incident_date",
    how: str = "inner",
) -> DataFrame:
    """Join rows to the calendar by date. An inner join drops null and out-of-range dates.

    The calendar has one row per day regardless of data volume, so it is always broadcast.
    """
    days = broadcast(calendar.withColumn("_day", col("date")))
    return (
        df.withColumn("_day", dates.truncate_to_date(time_column))
        .join(days, "_day", how)
        .drop("_day")
    )


def with_day_flags(df: DataFrame, calendar: DataFrame, *flags: str) -> DataFrame:
    """Add calendar flags for each row's `incident_date`, defaulting to false for unmatched dates."""
    flagged_df = join_calendar(df, calendar.select("date", *flags), how="left")
    return flagged_df.drop("date").fillna(False, list(flags))
