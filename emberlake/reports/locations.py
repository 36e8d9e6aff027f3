"""Reports on incident locations."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from emberlake.functions.dates import truncate_to_date
from emberlake.functions.places import address_key, parse_coordinates
from emberlake.operators.graphs import connected_components
from emberlake.operators.groups import with_group_totals
from emberlake.storage.scratch import materialize

_PARTS_PER_DAY = 32

CELL_THOUSANDTHS = 5
# Cell ids are assigned in column-major order. The offsets keep all neighbor ids positive.
_COLUMN_OFFSET = 200_000
_ROW_OFFSET = 100_000
_ROWS = 200_000


def repeat_episodes(incidents: DataFrame) -> DataFrame:
    """Sessionize call-outs by address into episodes of 2+ incidents with no gap over 24 hours.

    Alarms on the same day are never more than 24 hours apart, so sessionization runs on daily
    aggregates, with at most one row per address and day. Calls are then joined to their episode on
    address, day and a salt, which mitigates skew even within a single day.
    """
    calls = incidents.select(
        address_key().alias("address_key"),
        truncate_to_date("alarm_dttm").alias("day"),
        "alarm_dttm",
        "incident_number",
    ).filter("alarm_dttm IS NOT NULL AND address_key != ''")
    salt_expr = f"pmod(xxhash64(incident_number, alarm_dttm), {_PARTS_PER_DAY}) AS part"
    calls = calls.selectExpr("*", salt_expr)

    daily_calls = calls.groupBy("address_key", "day").agg(
        expr("min(alarm_dttm) AS first_alarm"),
        expr("max(alarm_dttm) AS last_alarm"),
        expr("count(*) AS calls"),
        expr("collect_set(part) AS parts"),
    )
    window = "OVER (PARTITION BY address_key ORDER BY day)"
    is_same_episode = f"first_alarm <= lag(last_alarm) {window} + INTERVAL 24 HOURS"
    episode_days = (
        daily_calls.selectExpr(
            "*", f"if({is_same_episode}, NULL, first_alarm) AS start"
        )
        .selectExpr(
            "address_key",
            "day",
            "calls",
            "parts",
            f"max(start) {window} AS first_alarm",
        )
        .selectExpr(
            "*", "sum(calls) OVER (PARTITION BY address_key, first_alarm) AS exposures"
        )
        .filter("exposures > 1")
        .selectExpr(
            "address_key", "day", "explode(parts) AS part", "first_alarm", "exposures"
        )
    )
    return (
        calls.distinct()
        .join(episode_days, ["address_key", "day", "part"])
        .groupBy("address_key", "first_alarm")
        .agg(
            expr("max(alarm_dttm) AS last_alarm"),
            expr("count(DISTINCT incident_number) AS distinct_incidents"),
            expr("max(exposures) AS exposures"),
        )
        .filter("distinct_incidents >= 2")
    )


def hotspots(
    incidents: DataFrame, density_factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Cluster adjacent dense 0.005-degree grid cells into hotspots, ignoring district borders.

    A cell is dense if its incident count is at least `density_factor` times the mean of the
    non-empty cells. A hotspot is identified by its westernmost, then southernmost, cell.
    """
    cell_cols = [
        expr(f"int(floor(floor({axis}, 3) * 1000 / {CELL_THOUSANDTHS})) AS cell_{axis}")
        for axis in "xy"
    ]
    by_cell = incidents.select(parse_coordinates()).groupBy(*cell_cols)
    cells = materialize(by_cell.agg(expr("count(*) AS incident_count")))
    num_cells, num_incidents = cells.selectExpr(
        "count(*)", "coalesce(sum(incident_count), 0)"
    ).first()
    cell_id = f"(cell_x + {_COLUMN_OFFSET}L) * {_ROWS} + cell_y + {_ROW_OFFSET} AS node"
    dense = cells.filter(
        f"incident_count * {num_cells}BD >= {density_factor * num_incidents}BD"
    )
    dense = dense.selectExpr("*", cell_id)

    north_and_east_ids = (
        f"array(node + 1, node + {_ROWS - 1}, node + {_ROWS}, node + {_ROWS + 1})"
    )
    neighbors = dense.selectExpr(
        "node AS origin", f"explode({north_and_east_ids}) AS node"
    )
    components = connected_components(neighbors.join(dense, "node", "left_semi"))
    clustered = dense.join(components, "node", "left")
    clustered = clustered.withColumn("hotspot", coalesce("component", "node"))
    totals = {"hotspot_incidents": (F.sum, "incident_count")}
    return with_group_totals(
        clustered, ["hotspot"], totals, spread_by="node"
    ).selectExpr(
        "cell_x",
        "cell_y",
        "incident_count",
        f"int(hotspot DIV {_ROWS} - {_COLUMN_OFFSET}) AS hotspot_x",
        f"int(hotspot % {_ROWS} - {_ROW_OFFSET}) AS hotspot_y",
        "hotspot_incidents",
    )
