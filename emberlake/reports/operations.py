"""Reports on incident response and losses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from emberlake.functions.amounts import exact_sum
from emberlake.functions.dates import truncate_to_hour, seconds_between
from emberlake.functions.places import extract_leading_code
from emberlake.operators.graphs import connected_components
from emberlake.operators.groups import salt, with_group_totals
from emberlake.schema import KEY


def exposure_rollup(incidents: DataFrame) -> DataFrame:
    """Aggregate by incident number, taking attributes from the lowest-numbered exposure."""
    order = "struct(exposure_number IS NULL, exposure_number, id)"
    return (
        incidents.filter("incident_number IS NOT NULL")
        .groupBy("incident_number")
        .agg(
            expr("count(*) AS exposures"),
            expr(
                f"min_by(struct(id AS main_id, battalion, primary_situation), {order}) AS main"
            ),
            expr("min(alarm_dttm) AS first_alarm"),
            expr("max(close_dttm) AS last_close"),
            exact_sum("estimated_property_loss", "estimated_contents_loss").alias(
                "total_loss"
            ),
        )
        .select(
            "incident_number",
            "exposures",
            "main.*",
            "first_alarm",
            "last_close",
            "total_loss",
        )
    )


def losses_by_situation(incidents: DataFrame) -> DataFrame:
    """Compute exact loss and casualty totals by year and situation code, ignoring label text."""
    code = extract_leading_code("primary_situation").alias("situation_code")
    return incidents.groupBy(expr("year(incident_date) AS incident_year"), code).agg(
        expr("count(*) AS incident_count"),
        exact_sum("estimated_property_loss", empty=0).alias("property_loss"),
        exact_sum("estimated_contents_loss", empty=0).alias("contents_loss"),
        exact_sum("fire_injuries", "civilian_injuries", empty=0).alias("injuries"),
        exact_sum("fire_fatalities", "civilian_fatalities", empty=0).alias(
            "fatalities"
        ),
    )


def with_response(incidents: DataFrame) -> DataFrame:
    """Filter to rows with an arrival at or after the alarm and add `response_seconds`."""
    valid = incidents.filter("arrival_dttm >= alarm_dttm")
    return valid.withColumn(
        "response_seconds", seconds_between("alarm_dttm", "arrival_dttm")
    )


def response_percentiles(incidents: DataFrame) -> DataFrame:
    """Compute exact p50 and p90 response times per year and battalion, without interpolation.

    Uses a histogram with one row per distinct response time in seconds, regardless of group size.
    """
    histogram = with_response(incidents).groupBy(
        expr("year(alarm_dttm) AS alarm_year"),
        "battalion",
        expr("response_seconds AS seconds"),
    )
    partition_by = "PARTITION BY alarm_year, battalion"
    cumulative = histogram.count().selectExpr(
        "*",
        f"sum(count) OVER ({partition_by} ORDER BY seconds) AS reached",
        f"sum(count) OVER ({partition_by}) AS total",
    )
    return cumulative.groupBy("alarm_year", "battalion").agg(
        expr("sum(count) AS responses"),
        expr("min(if(2 * reached >= total, seconds, NULL)) AS p50_seconds"),
        expr("min(if(10 * reached >= 9 * total, seconds, NULL)) AS p90_seconds"),
        expr("sum(double(seconds) * count) / sum(count) AS mean_seconds"),
    )


def peak_open(incidents: DataFrame) -> DataFrame:
    """Find each battalion's daily peak of concurrent incidents and the first alarm to reach it.

    Uses a two-stage sweep line over open and close events so that no task sorts all of a
    battalion's events: the peak and net change are computed per hour, then accumulated across hours.
    """
    intervals = incidents.filter("battalion IS NOT NULL AND close_dttm > alarm_dttm")
    events = (
        intervals.selectExpr(
            "battalion", "stack(2, alarm_dttm, 1, close_dttm, -1) AS (moment, change)"
        )
        .groupBy("battalion", "moment")
        .agg(expr("sum(change) AS change"), expr("any(change > 0) AS is_alarm"))
        .withColumn("hour", truncate_to_hour("moment"))
    )
    running_total = (
        "sum(change) OVER (PARTITION BY battalion, hour ORDER BY moment) AS rise"
    )
    hourly = (
        events.selectExpr("*", running_total)
        .groupBy("battalion", "hour")
        .agg(
            expr("sum(change) AS change"),
            expr("max(if(is_alarm, rise, NULL)) AS rise"),
            expr(
                "min_by(moment, if(is_alarm, struct(-rise, moment), NULL)) AS peak_at"
            ),
        )
    )
    open_at_hour_start = (
        "sum(change) OVER (PARTITION BY battalion ORDER BY hour) - change"
    )
    return (
        hourly.selectExpr(
            "battalion", "peak_at", f"{open_at_hour_start} + rise AS open"
        )
        .filter("peak_at IS NOT NULL")
        .groupBy("battalion", expr("CAST(peak_at AS date) AS alarm_day"))
        .agg(
            expr("max(open) AS peak_open"),
            expr("min_by(peak_at, struct(-open, peak_at)) AS peak_at"),
        )
    )


def linked_groups(incidents: DataFrame) -> DataFrame:
    """Group rows into connected components by shared incident numbers and call numbers.

    To avoid pairwise edges, each row links to the minimum id in its salt bucket for that number,
    and those bucket leaders link to the number's overall minimum id. A placeholder number shared
    by millions of rows therefore adds one edge per row and causes no task skew.
    """
    numbers = incidents.selectExpr(
        KEY, "posexplode(array(incident_number, call_number))"
    )
    numbers = numbers.toDF(KEY, "kind", "number").filter("number != ''")
    salted = numbers.withColumn("part", salt(numbers, KEY)).selectExpr(
        "*", "min(id) OVER (PARTITION BY kind, number, part) AS leader"
    )
    member_edges = salted.filter("id != leader").select(KEY, "leader")
    leader_edges = salted.filter("id = leader").selectExpr(
        KEY, "min(id) OVER (PARTITION BY kind, number)"
    )
    members = connected_components(member_edges.union(leader_edges)).toDF(
        KEY, "group_id"
    )
    totals = {"group_size": (F.sum, lit(1))}
    members = with_group_totals(members, ["group_id"], totals, spread_by=KEY)
    return (
        incidents.select(KEY)
        .join(members, KEY, "left")
        .selectExpr(
            KEY,
            "coalesce(group_id, id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
