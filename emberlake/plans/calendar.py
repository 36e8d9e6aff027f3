"""Build and store the date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators.calendar import (
    CALENDAR_RULES,
    CALENDAR_SCHEMA,
    FIRST_DAY,
    LAST_DAY,
    build_calendar,
    join_calendar,
)
from emberlake.operators.checks import require_rules
from emberlake.storage.published import PublishedTable


def store_calendar(
    spark: SparkSession, table: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build and validate a calendar, replace the stored one, and return the published table."""
    calendar = build_calendar(spark, start, end)
    calendar_table = PublishedTable(spark, table).create_if_absent(CALENDAR_SCHEMA)
    draft = calendar_table.write_draft(calendar)
    require_rules(draft.rows, CALENDAR_RULES)
    calendar_table.publish(draft)
    return calendar_table.read()


def report_coverage(spark: SparkSession, table: str, incidents: DataFrame) -> DataFrame:
    """Write the number of dated incidents with no matching calendar date to `<table>_coverage`.

    The weekend and holiday marts silently drop these rows, so a rising `outside_calendar` means
    that the calendar has to be extended.
    """
    calendar_dates = spark.table(table).select("date")
    incident_dates = incidents.select("incident_date").filter(
        "incident_date IS NOT NULL"
    )
    coverage = join_calendar(incident_dates, calendar_dates, how="left").selectExpr(
        "count(*) AS dated_incidents", "count_if(date IS NULL) AS outside_calendar"
    )
    return PublishedTable(spark, f"{table}_coverage").replace(coverage)
