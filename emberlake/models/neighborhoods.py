"""Impute neighborhoods from coordinates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit

from emberlake.functions.dates import timestamp_literal
from emberlake.functions.places import parse_coordinates
from emberlake.operators.groups import broadcast_if_small
from emberlake.schema import KEY
from emberlake.storage.scratch import ScratchSpace, materialize

# Coordinates are snapped to grid points 0.0001 degrees apart, about ten metres.
_POINTS_PER_DEGREE = 10_000
# Cell widths in grid points, from a city block to a district.
_CELL_WIDTHS = (12, 24, 48, 96, 384)
# Each grid's cell width and offset: the base grid, plus three staggered grids per width.
_GRIDS = [
    (1, 0),
    *((width, width * i // 3) for width in _CELL_WIDTHS for i in range(3)),
]
_POINT_COLUMNS = ["x", "y"]
_CELL_COLUMNS = ["grid", "column", "row"]


def impute_neighborhoods(incidents: DataFrame, train_before: date) -> DataFrame:
    """Predict the neighborhood of geocoded rows that are unlabelled or not before `train_before`.

    Approximates a nearest-neighbor vote without a pairwise join, using staggered grids of several
    sizes. Each cell votes for the most frequent name among its training points, with smaller cells
    weighted higher. Rows with no votes fall back to the name with the most training points.
    """
    snapped_df = materialize(_snap_to_grid(incidents, train_before))
    scoring_df = snapped_df.filter("NOT is_training")
    with ScratchSpace(incidents.sparkSession) as scratch:
        # Deduplicate by grid point so that a high-volume address can't dominate the vote.
        labels = snapped_df.filter("is_training").selectExpr(
            *_POINT_COLUMNS, "neighborhood_district AS name"
        )
        point_labels = scratch.save(
            _most_frequent_per_key(
                labels.groupBy(*_POINT_COLUMNS, "name").count(), _POINT_COLUMNS
            )
        )
        fallback_name = (
            _most_frequent_per_key(point_labels.groupBy("name").count(), [])
            .first()
            .name
        )

        cell_counts = (
            point_labels.select("name", _explode_grid_cells())
            .groupBy(*_CELL_COLUMNS, "name")
            .count()
        )
        cell_votes = broadcast_if_small(
            scratch.save(_most_frequent_per_key(cell_counts, _CELL_COLUMNS))
        )
        point_votes = (
            scoring_df.select(*_POINT_COLUMNS)
            .distinct()
            .select(*_POINT_COLUMNS, _explode_grid_cells())
            .join(cell_votes, _CELL_COLUMNS)
        )
        weighted_count = expr("sum(bigint(weight * share)) AS count")
        point_predictions = materialize(
            _most_frequent_per_key(
                point_votes.groupBy(*_POINT_COLUMNS, "name").agg(weighted_count),
                _POINT_COLUMNS,
            )
        )

    prediction = coalesce("name", lit(fallback_name)).alias("predicted_neighborhood")
    joined_df = scoring_df.join(
        broadcast_if_small(point_predictions), _POINT_COLUMNS, "left"
    )
    return joined_df.select(KEY, "neighborhood_district", prediction)


def _snap_to_grid(incidents: DataFrame, train_before: date) -> DataFrame:
    is_before_cutoff = col("incident_date") < timestamp_literal(train_before)
    is_training = coalesce(
        isnotnull("neighborhood_district") & is_before_cutoff, lit(False)
    )
    columns = (KEY, "neighborhood_district", is_training.alias("is_training"))
    snapped_coords = {
        axis: expr(f"floor(double({axis}) * {_POINTS_PER_DEGREE})")
        for axis in _POINT_COLUMNS
    }
    return incidents.select(*columns, parse_coordinates()).withColumns(snapped_coords)


def _most_frequent_per_key(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's `name` with the highest `count` and its `share`, breaking ties by name."""
    return counts.groupBy(*keys).agg(
        expr("min_by(name, struct(-count, name)) AS name"),
        expr("try_divide(max(count), sum(count)) AS share"),
    )


def _explode_grid_cells() -> Column:
    """Return a generator expression for a point's cell in each grid, with that grid's vote weight."""
    cells = ", ".join(
        f"struct({grid} AS grid, floor((x + {offset}) / {width}) AS column, "
        f"floor((y + {offset}) / {width}) AS row, {10**12 // width**2}L AS weight)"
        for grid, (width, offset) in enumerate(_GRIDS)
    )
    return expr(f"inline(array({cells}))")
