"""In-memory pivot partitioning and similarity join for the part of a region held by one task.

A region contains home sets, which are assigned to it, and guest sets, which are replicated into it.
Its candidate pairs are all home-guest pairs, plus all home-home pairs unless it is `settled`.
Splitting assigns each matching candidate pair to exactly one cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from emberlake.llm import arrays

# A split must leave at most this fraction of the candidate pairs, or the region is joined unsplit.
PROGRESS = 0.5
_LEAF_PAIRS = 256
# Sets that are farther than this from every pivot form one outer cell.
_REACH = 0.6
# Widens the distance windows so that floating-point rounding cannot exclude a set.
_EPSILON = 1e-9
_SCRATCH_CELLS = 1 << 22
# Shingles shared by more than one in this many pairs are counted by dense matrix multiplication.
_DENSITY_FACTOR = 1024


@dataclass(frozen=True)
class JoinConfig:
    """Similarity join settings. Only `threshold` and `every_link` affect the result.

    If `every_link` is false, pairs that are already transitively connected may be skipped, so a
    large cluster of near duplicates can be resolved from its distances to a few pivots. A task
    holds about `task_load` shingles, and each set adds an overhead of `set_load` shingles.
    """

    threshold: Fraction = Fraction(4, 5)
    every_link: bool = False
    pivots: int = 16
    task_load: int = 1 << 21
    set_load: int = 1 << 10

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def is_link(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


class ShingleSets(NamedTuple):
    """Shingle sets stored in one flat array, with the id and size of each set."""

    ids: np.ndarray
    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build from an Arrow table with `doc_id` and `shingles` columns."""
        return cls(table["doc_id"].to_numpy(), *arrays.unpack_int64(table["shingles"]))

    def take(self, rows: np.ndarray) -> Self:
        """Select sets by index or boolean mask."""
        indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(self.sizes)[:-1][rows], self.sizes[rows]
        )
        return ShingleSets(self.ids[rows], self.shingles[indices], self.sizes[rows])

    def owners(self) -> np.ndarray:
        """Return the index of the set that each shingle belongs to."""
        return np.repeat(np.arange(len(self.ids)), self.sizes)


class Region(NamedTuple):
    """A region's set indices, a mask of its home sets, and whether to skip home-home pairs."""

    rows: np.ndarray
    home: np.ndarray
    settled: bool

    def pairs(self) -> int:
        """Return the number of candidate pairs."""
        num_home = int(self.home.sum())
        return num_home * (len(self.rows) - num_home) + (
            0 if self.settled else num_home * (num_home - 1) // 2
        )


def split(
    sets: ShingleSets, region: Region, pivots: ShingleSets, config: JoinConfig
) -> tuple[list[Region], np.ndarray]:
    """Partition a region, returning its cells and the (set id, pivot id) matches they rely on.

    Each home set is assigned to its nearest pivot: to the core cell if it matches the pivot, and to
    the ring cell otherwise. Cells are ordered as all cores, all rings, then the outer cell. If a
    set is within radius r of a home set of pivot p, the triangle inequality puts it at most 2r
    farther from p than from its own nearest pivot, and at most r beyond that cell's boundary. It is
    replicated as a guest to every cell where this holds. Home sets are replicated only to cells
    before their own, so each home-home pair is compared once.
    """
    intersection, union = compute_overlap_sizes(sets.take(region.rows), pivots)
    distances = 1 - intersection / union
    is_match = config.is_link(intersection, union)
    radius = float(1 - config.threshold) + _EPSILON
    max_distance = max(_REACH, radius)
    num_pivots = len(pivots.ids)
    nearest = distances.argmin(axis=1)
    nearest_distance = distances.min(axis=1)
    home_cell = np.select(
        [is_match.any(axis=1), nearest_distance <= max_distance],
        [nearest, num_pivots + nearest],
        2 * num_pivots,
    )

    in_window = distances <= nearest_distance[:, None] + 2 * radius
    core_mask = in_window & (distances <= 2 * radius)
    ring_mask = in_window & (distances <= max_distance + radius)
    if config.every_link:
        is_match[:] = False
    # A set connected to a pivot, directly or via another set, is already connected to its core.
    core_mask &= ~(is_match @ (is_match.T @ is_match))
    replication_mask = np.column_stack(
        [core_mask, ring_mask, nearest_distance > max_distance - radius]
    )

    cells = []
    for cell_id, in_range in enumerate(replication_mask.T):
        is_home = region.home & (home_cell == cell_id)
        in_cell = is_home | in_range & (
            ~region.home | (home_cell > cell_id) & (not region.settled)
        )
        settled = region.settled or (cell_id < num_pivots and not config.every_link)
        cells.append(Region(region.rows[in_cell], is_home[in_cell], settled))
    rows, columns = np.nonzero(is_match)
    return cells, np.column_stack([sets.ids[region.rows[rows]], pivots.ids[columns]])


def join(sets: ShingleSets, region: Region, config: JoinConfig) -> np.ndarray:
    """Recursively partition a region and join each leaf, using the first home sets as pivots.

    Returns one row per match: both ids, the intersection size and the union size. If `every_link`
    is false, returns only id pairs, at most one per set, that form the same connected components.
    """
    num_columns = 4 if config.every_link else 2
    results = [np.zeros((0, num_columns), np.int64)]
    pending = [region]
    while pending:
        region = pending.pop()
        if region.pairs() > _LEAF_PAIRS:
            pivots = sets.take(region.rows[region.home][: config.pivots])
            cells, pivot_matches = split(sets, region, pivots, config)
            if sum(cell.pairs() for cell in cells) <= PROGRESS * region.pairs():
                results.append(pivot_matches.reshape(-1, num_columns))
                pending += cells
                continue
        if region.pairs():
            results.append(_compare_sets(sets, region, config)[:, :num_columns])
    matches = np.concatenate(results)
    return matches if config.every_link else _to_star_edges(matches)


def compute_overlap_sizes(
    left: ShingleSets, right: ShingleSets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of left and right sets."""
    sort_order = np.argsort(right.shingles)
    run_offsets = arrays.run_offsets(right.shingles[sort_order])
    vocabulary = right.shingles[sort_order[run_offsets[:-1]]]
    right_counts = np.diff(run_offsets)
    right_rows = right.owners()[sort_order]
    right_terms = np.repeat(np.arange(len(vocabulary)), right_counts)
    left_terms = vocabulary.searchsorted(left.shingles).clip(max=len(vocabulary) - 1)
    in_both = vocabulary[left_terms] == left.shingles
    left_rows = left.owners()[in_both]
    left_terms = left_terms[in_both]

    intersection = np.zeros((len(left.ids), len(right.ids)), np.int64)
    is_dense = (
        np.bincount(left_terms, minlength=len(vocabulary))
        * right_counts
        * _DENSITY_FACTOR
        > intersection.size
    )
    for left_block, right_block in zip(
        _iter_incidence_blocks(left_rows, left_terms, is_dense, intersection.shape, 0),
        _iter_incidence_blocks(
            right_rows, right_terms, is_dense, intersection.shape, 1
        ),
    ):
        intersection += (left_block @ right_block.T).astype(np.int64)

    left_rows = left_rows[~is_dense[left_terms]]
    left_terms = left_terms[~is_dense[left_terms]]
    for chunk in arrays.iter_slices(right_counts[left_terms], _SCRATCH_CELLS):
        counts = right_counts[left_terms[chunk]]
        matched_rows = right_rows[
            arrays.concat_ranges(run_offsets[left_terms[chunk]], counts)
        ]
        np.add.at(
            intersection.ravel(),
            np.repeat(left_rows[chunk], counts) * len(right.ids) + matched_rows,
            1,
        )
    return intersection, left.sizes[:, None] + right.sizes - intersection


def _iter_incidence_blocks(
    rows: np.ndarray,
    terms: np.ndarray,
    is_dense: np.ndarray,
    shape: tuple[int, int],
    axis: int,
) -> Iterator[np.ndarray]:
    """Yield one side's incidence matrix of sets by dense terms, in bounded blocks of columns."""
    rows = rows[is_dense[terms]]
    columns = (np.cumsum(is_dense) - 1)[terms[is_dense[terms]]]
    num_dense = int(is_dense.sum())
    block_size = max(_SCRATCH_CELLS // max(shape), 1)
    for start in range(0, num_dense, block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        matrix = np.zeros((shape[axis], min(block_size, num_dense - start)), np.float32)
        matrix[rows[in_block], columns[in_block] - start] = 1
        yield matrix


def _compare_sets(sets: ShingleSets, region: Region, config: JoinConfig) -> np.ndarray:
    right_mask = ~region.home | (not region.settled)
    left = sets.take(region.rows[region.home])
    right = sets.take(region.rows[right_mask])
    intersection, union = compute_overlap_sizes(left, right)
    is_candidate = ~region.home[right_mask] | (left.ids[:, None] < right.ids)
    indices = np.nonzero(config.is_link(intersection, union) & is_candidate)
    return np.column_stack(
        [
            left.ids[indices[0]],
            right.ids[indices[1]],
            intersection[indices],
            union[indices],
        ]
    )


def _to_star_edges(matches: np.ndarray) -> np.ndarray:
    """Pair each id with the smallest id in its connected component, omitting self-loops."""
    ids, edges = np.unique(matches, return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(ids))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return np.column_stack([ids, ids[root]])[ids != ids[root]]
