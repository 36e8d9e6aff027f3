"""Distributed recursive partitioning: split regions around pivots until each fits in one task.

This follows Jacox and Samet, "Metric Space Similarity Joins" (2008), and Silva and Reed,
"Exploiting MapReduce-based Similarity Joins" (2012). Each recursion level is a narrow table with
one row per region and member. Shingles are joined in only when a task needs them.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, lit, pmod, xxhash64

from emberlake.llm.frames import lookup
from emberlake.llm.jaccard import geometry
from emberlake.llm.jaccard.geometry import JoinConfig, Region, ShingleSets
from emberlake.operators.groups import broadcast_if_small
from emberlake.storage.scratch import ScratchSpace

# `oddity` is the fraction of a set's shingles found in no other set. It is lowest for central sets.
_MEMBER_COLUMNS = ("doc_id", "load", "oddity")
_LINK_COLUMNS = ("left_id", "right_id", "intersection_size", "union_size")


def join_within_components(
    components: DataFrame, sets: DataFrame, config: JoinConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the matching pairs within each candidate component as `left_id, right_id`.

    With `config.every_link`, each match appears once, with `intersection_size` and `union_size`.
    Otherwise the pairs only preserve the connected components of the similarity graph.
    """
    members = components.selectExpr(
        "doc_id",
        f"size + {config.set_load:d} AS load",
        "private / size AS oddity",
        "island AS region",
        "true AS home",
        "false AS settled",
    )
    leaf_tiles, pivot_matches = [], []
    while True:
        members = scratch.save(members)
        region_stats = scratch.save(_compute_region_stats(members))
        oversized = region_stats.filter(
            col("home_load") + col("guest_load") > config.task_load
        )
        if oversized.isEmpty():
            leaf_tiles.append(_assign_tiles(members, region_stats, config))
            break
        assignments = scratch.save(_split(members, oversized, sets, config, scratch))
        if not config.every_link:
            pivot_matches.append(assignments.select("doc_id", explode("linked_pivots")))
        cells = assignments.selectExpr(
            *_MEMBER_COLUMNS, "region AS parent", "inline(cells)"
        )
        cells = cells.withColumn("region", xxhash64("parent", "cell")).drop("cell")
        split_regions = scratch.save(_select_regions_to_split(oversized, cells))
        leaf_regions = region_stats.join(
            split_regions.toDF("region"), "region", "left_anti"
        )
        leaf_tiles.append(_assign_tiles(members, scratch.save(leaf_regions), config))
        members = lookup(cells, split_regions, "parent", "doc_id").drop("parent")
    tiles = scratch.save(reduce(DataFrame.unionByName, leaf_tiles))
    return reduce(DataFrame.union, pivot_matches, _join_tiles(tiles, sets, config))


def _compute_region_stats(members: DataFrame, *within: str) -> DataFrame:
    """Compute each region's loads and candidate pair count, omitting regions with no pairs."""
    counts = members.groupBy(*within, "region").agg(
        expr("double(count_if(home)) AS homes"),
        expr("count_if(NOT home) AS guests"),
        expr("every(settled) AS settled"),
        expr("sum(if(home, load, 0)) AS home_load"),
        expr("sum(if(home, 0, load)) AS guest_load"),
    )
    pairs_expr = "homes * guests + if(settled, 0, homes * (homes - 1) / 2) AS pairs"
    return counts.selectExpr(
        *within, "region", "home_load", "guest_load", pairs_expr
    ).filter("pairs > 0")


def _select_regions_to_split(oversized: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each `parent` whose split prunes enough candidate pairs to guarantee termination."""
    remaining_pairs = (
        _compute_region_stats(cells, "parent")
        .groupBy("parent")
        .agg(F.sum("pairs").alias("pairs_left"))
    )
    joined = oversized.withColumnRenamed("region", "parent").join(
        remaining_pairs, "parent", "left"
    )
    return joined.filter(
        f"coalesce(pairs_left, 0) <= {geometry.PROGRESS} * pairs"
    ).select("parent")


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    return sets.join(broadcast_if_small(members), "doc_id")


def _build_region(members: pa.Table) -> Region:
    is_home, settled = (members[name].to_numpy() for name in ("home", "settled"))
    return Region(np.arange(len(members)), is_home, bool(settled.all()))


def _split(
    members: DataFrame,
    oversized: DataFrame,
    sets: DataFrame,
    config: JoinConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign members of oversized regions to `cells`, in blocks that share the region's pivots."""
    block_count = ceil((col("home_load") + col("guest_load")) / config.task_load)
    blocks_per_region = oversized.select("region", block_count.alias("blocks"))
    members = lookup(members, blocks_per_region, "region", "doc_id")
    members = scratch.save(
        _with_shingles(members, sets).withColumn("draw", xxhash64("region", "doc_id"))
    )
    pivot_expr = "min_by(struct(doc_id, shingles), struct(oddity, draw)) AS central"
    pivots = (
        members.filter("home")
        .groupBy("region", "blocks", pmod("draw", lit(config.pivots)))
        .agg(expr(pivot_expr))
        .selectExpr(
            "region AS around", "central.*", "explode(sequence(0, blocks - 1)) AS block"
        )
    )

    def assign_cells(block: pa.Table, block_pivots: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        pivot_sets = ShingleSets.of(block_pivots.sort_by("doc_id"))
        block_sets = ShingleSets.of(block)
        cells, matches = geometry.split(
            block_sets, _build_region(block), pivot_sets, config
        )
        assignments = [[] for _ in block_sets.ids]
        matched_pivots = [[] for _ in block_sets.ids]
        for cell_id, cell in enumerate(cells):
            for row, is_home in zip(cell.rows.tolist(), cell.home.tolist()):
                assignments[row].append((cell_id, is_home, cell.settled))
        for row, pivot_id in zip(
            block_sets.ids.searchsorted(matches[:, 0]), matches[:, 1]
        ):
            matched_pivots[row].append(pivot_id)
        assignment_type = pa.struct(
            {"cell": pa.int32(), "home": pa.bool_(), "settled": pa.bool_()}
        )
        return (
            block.select([*_MEMBER_COLUMNS, "region"])
            .append_column("cells", pa.array(assignments, pa.list_(assignment_type)))
            .append_column(
                "linked_pivots", pa.array(matched_pivots, pa.list_(pa.int64()))
            )
        )

    blocks = members.withColumn("block", pmod("draw", "blocks")).groupBy(
        "region", "block"
    )
    return blocks.cogroup(pivots.groupBy("around", "block")).applyInArrow(
        assign_cells,
        "doc_id long, load long, oddity double, region long,"
        " cells array<struct<cell: int, home: boolean, settled: boolean>>,"
        " linked_pivots array<long>",
    )


def _assign_tiles(
    members: DataFrame, region_stats: DataFrame, config: JoinConfig
) -> DataFrame:
    """Assign each region in `region_stats` to one tile, or to a grid if it is still oversized.

    Each tile is processed by one task. Home blocks are numbered before guest blocks. Tile (i, j)
    takes its home sets from home block i and, if j differs from i, its guest sets from block j.
    """
    block_load = config.task_load / 2
    grids = region_stats.selectExpr(
        "region",
        f"home_load + guest_load <= {config.task_load:d} AS fits",
        f"bigint(ceil(home_load / {block_load})) AS home_blocks",
        f"bigint(ceil(guest_load / {block_load})) AS guest_blocks",
    )
    block_expr = (
        "if(home, pmod(draw, home_blocks), home_blocks + pmod(draw, guest_blocks))"
    )
    paired_blocks_expr = """CASE WHEN fits THEN array(0L)
        WHEN home THEN sequence(if(settled, home_blocks, 0), home_blocks + guest_blocks - 1)
        ELSE sequence(0, home_blocks - 1) END"""
    return (
        lookup(members, grids, "region", "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
        .selectExpr(
            "*",
            f"if(fits, 0, {block_expr}) AS block",
            f"explode({paired_blocks_expr}) AS partner",
        )
        .selectExpr(
            "doc_id",
            "oddity",
            "region",
            "least(block, partner) AS tile_row",
            "greatest(block, partner) AS tile_column",
            "home AND block <= partner AS home",
            "settled OR block != partner AS settled",
        )
    )


def _join_tiles(tiles: DataFrame, sets: DataFrame, config: JoinConfig) -> DataFrame:
    output_columns = _LINK_COLUMNS if config.every_link else _LINK_COLUMNS[:2]

    def join_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by([("oddity", "ascending"), ("draw", "ascending")])
        matches = geometry.join(ShingleSets.of(members), _build_region(members), config)
        return pa.table(dict(zip(output_columns, matches.T)))

    tile_sets = _with_shingles(tiles, sets).withColumn(
        "draw", xxhash64("region", "doc_id")
    )
    schema = ", ".join(f"{name} long" for name in output_columns)
    return tile_sets.groupBy("region", "tile_row", "tile_column").applyInArrow(
        join_tile, schema
    )
