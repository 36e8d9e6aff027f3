"""Approximate nearest neighbours using best-bin-first search of a hierarchical k-means tree.

Follows Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
Only the centroid tree is shipped to every task. The vectors stay in a table keyed by leaf, and
each query is routed to the first leaves in its traversal order.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from emberlake.llm import arrays
from emberlake.storage.scratch import materialize

SAMPLE_ROWS = 32_768
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.95
# A task compares about this many queries with this many vectors at a time.
BLOCK_ROWS = 1024

_KMEANS_PASSES = 10
_SEARCH_GROWTH_FACTOR = 1.2
_PAIR_SCHEMA = "query_id long, vec_id long, leaf int, score double"


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as a centroid and child range (empty for leaves) per node. Node 0 is the root."""

    centres: np.ndarray
    children: list[range]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                nearest = _nearest_centre(vectors[rows], self.centres[children])
                stack += [(children[i], rows[nearest == i]) for i in np.unique(nearest)]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, descending greedily and backtracking to the nearest unexplored branch."""
        branch_heap = [(0.0, 0)]
        while branch_heap:
            _, node = heapq.heappop(branch_heap)
            while children := self.children[node]:
                distances = np.square(self.centres[children] - query).sum(axis=1)
                (_, node), *siblings = sorted(zip(distances.tolist(), children))
                for branch in siblings:
                    heapq.heappush(branch_heap, branch)
            yield node


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree with materialized `vec_id, embedding, leaf` rows and per-leaf row counts."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_rows: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return approximate top-`k` neighbours as `query_id`, `rank` (1-based), `vec_id`, `score`.

        Queries require `vec_id` and `embedding` and are validated like the indexed rows. The score
        is the double-precision Euclidean distance, ties go to the smaller id, and self-matches are
        excluded. A query has fewer than `k` results only if the index has too few other vectors.
        """
        queries = materialize(_get_valid_vectors(queries, self.tree.centres.shape[1]))
        probes = materialize(
            self._probes(queries, k, self.calibrate(queries, k, target_recall))
        )
        probes = probes.select("vec_id", "embedding", explode("leaves").alias("leaf"))

        # Split leaves with many vectors or queries into a grid of tiles to limit skew.
        def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("leaf").agg(
                ceil(count("*") / block_rows).alias(output_col)
            )

        def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str):
            tiled = df.join(broadcast(grid), "leaf")
            tiled = tiled.withColumn(salt_col, pmod(xxhash64("vec_id"), col(salt_col)))
            tiled = tiled.withColumn(
                replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
            )
            return tiled.groupBy("leaf", "query_block", "vector_block")

        def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            return _find_nearest_pairs(tile_queries, tile_vectors, k)

        grid = count_blocks(probes, "query_block").join(
            count_blocks(self.vectors, "vector_block"), "leaf"
        )
        grid = materialize(grid)
        tiles = group_by_tile(probes, "query_block", "vector_block").cogroup(
            group_by_tile(self.vectors, "vector_block", "query_block")
        )
        neighbours = _select_top_k(tiles.applyInArrow(search_tile, _PAIR_SCHEMA), k)
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> int:
        """Estimate how many leaves each query must probe to reach the target recall.

        Runs an exact search over all vectors for at most `sample_size` queries, then increases the
        probe count until their mean recall minus two standard errors meets the target.
        """
        # Sample independently of the tree's training points, which would inflate the recall.
        sample_hash = xxhash64(lit("calibration"), "vec_id")
        sample = _sample_vectors(
            _get_valid_vectors(queries, self.tree.centres.shape[1]),
            sample_hash,
            sample_size,
        )
        ids = sample["vec_id"].to_pylist()
        leaf_order = {
            query_id: list(self._filled_bins(row))
            for query_id, row in zip(ids, _table_to_matrix(sample))
        }
        probe_ranks: dict[int, list[int]] = {}
        for query_id, leaf in (
            self._exact(sample, k).select("query_id", "leaf").collect()
        ):
            probe_ranks.setdefault(query_id, []).append(
                leaf_order[query_id].index(leaf) + 1
            )

        num_probes = 1
        while probe_ranks and num_probes < np.count_nonzero(self.leaf_rows):
            recalls = np.sort(
                [
                    np.mean(np.array(ranks) <= num_probes)
                    for ranks in probe_ranks.values()
                ]
            )
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= target_recall
            ):
                break
            num_probes = math.ceil(num_probes * _SEARCH_GROWTH_FACTOR)
        return num_probes

    def _filled_bins(self, query: np.ndarray) -> Iterator[int]:
        return (leaf for leaf in self.tree.best_bins(query) if self.leaf_rows[leaf])

    def _probes(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Add the `leaves` to probe: `num_probes` of them, or more if needed for `k` other rows."""
        tree, leaf_rows = self.tree, self.leaf_rows

        def select_leaves(query: np.ndarray) -> list[int]:
            leaves, num_candidates = [], 0
            for leaf in filter(leaf_rows.__getitem__, tree.best_bins(query)):
                leaves.append(leaf)
                num_candidates += leaf_rows[leaf]
                if len(leaves) >= num_probes and num_candidates > k:
                    break
            return leaves

        @arrow_udf("array<int>")
        def select_leaves_batch(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                map(select_leaves, _embeddings_to_matrix(embeddings)),
                pa.list_(pa.int32()),
            )

        return queries.withColumn("leaves", select_leaves_batch("embedding"))

    def _exact(self, queries: pa.Table, k: int) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_pairs(queries, pa.table(batch), k).to_batches()

        return _select_top_k(self.vectors.mapInArrow(search_partition, _PAIR_SCHEMA), k)


def build_index(
    vectors: DataFrame,
    branching: int = 8,
    leaf_size: int = 512,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> TreeIndex:
    """Index all valid `vec_id, embedding` rows; other columns are ignored.

    The tree is fitted on at most `sample_rows` vectors, which also bounds its number of leaves. A
    node is split if its estimated row count in the full dataset exceeds `leaf_size`.

    A row is dropped if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids keep the
    lexicographically smallest vector. Empty input produces an index that returns no results.
    """
    dim_counts = (
        vectors.filter(_is_valid_vector())
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dim, num_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_vectors = _get_valid_vectors(vectors, dim)
    # Downsample first so that each task contributes only its share of the sample.
    fraction = min(1.0, 2 * sample_rows / max(num_rows, 1))
    sample_hash = xxhash64("vec_id")
    sample = _sample_vectors(
        valid_vectors.filter(sample_hash / 2.0**64 + 0.5 <= fraction),
        sample_hash,
        sample_rows,
    )
    points = _table_to_matrix(sample).reshape(-1, dim)
    tree = _build_tree(
        points, branching, max(leaf_size * len(points) / max(num_rows, 1), 1), seed
    )

    @arrow_udf("int")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_embeddings_to_matrix(embeddings)))

    indexed = materialize(valid_vectors.withColumn("leaf", assign_leaves("embedding")))
    leaf_rows = np.zeros(len(tree.children), np.int64)
    for leaf, row_count in indexed.groupBy("leaf").count().collect():
        leaf_rows[leaf] = row_count
    return TreeIndex(tree, indexed, leaf_rows)


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _get_valid_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    valid_vectors = vectors.filter(_is_valid_vector() & (F.size("embedding") == dim))
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, sample_hash: Column, size: int) -> pa.Table:
    return vectors.orderBy(sample_hash).limit(size).toArrow()


def _embeddings_to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values, lengths = arrays.flatten_lists(embeddings)
    return values.astype(np.float64).reshape(len(lengths), lengths.max(initial=0))


def _table_to_matrix(table: pa.Table) -> np.ndarray:
    return _embeddings_to_matrix(table["embedding"])


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `num_clusters` centroids with k-means++ seeding. Identical points yield only one."""
    centres = [points[rng.integers(len(points))]]
    sq_distances = np.square(points - centres[0]).sum(axis=1)
    while len(centres) < num_clusters and sq_distances.any():
        centres.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(points - centres[-1]).sum(axis=1)
        )
    for _ in range(_KMEANS_PASSES):
        nearest = _nearest_centre(points, np.array(centres))
        centres = [
            points[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)
        ]
    return np.array(centres)


def _build_tree(
    points: np.ndarray, branching: int, max_leaf_points: float, seed: int
) -> KMeansTree:
    rng = np.random.default_rng(seed)
    centres = [np.zeros(points.shape[1])]
    members = [np.arange(len(points))]
    children = []
    while len(children) < len(centres):
        rows, first_child = members[len(children)], len(centres)
        if len(rows) > max_leaf_points:
            num_clusters = min(branching, math.ceil(1.5 * len(rows) / max_leaf_points))
            child_centres = _fit_kmeans(points[rows], num_clusters, rng)
            nearest = _nearest_centre(points[rows], child_centres)
            if nearest.min() < nearest.max():
                centres += list(child_centres)
                members += [
                    rows[nearest == cluster] for cluster in range(len(child_centres))
                ]
        children.append(range(first_child, len(centres)))
    return KMeansTree(np.array(centres), children)


def _find_nearest_pairs(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest neighbours in `vectors`.

    Candidates are selected by matrix multiplication, with a tolerance for rounding error. Distances
    are then recomputed from element-wise differences so that identical vectors tie exactly.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    pair_query_ids, neighbour_indices, scores = (
        [np.zeros(0, dtype)] for dtype in (np.int64, np.intp, np.float64)
    )
    if len(query_ids) and len(vec_ids):
        query_matrix = _table_to_matrix(queries)
        vector_matrix = _table_to_matrix(vectors)
        sq_norms = np.square(vector_matrix).sum(axis=1)
        approx_scores = sq_norms - 2 * query_matrix @ vector_matrix.T
        # Keep k + 1 candidates, since the query itself may be among the vectors.
        kth = min(k, len(vec_ids) - 1)
        tolerance = 1e-9 * (sq_norms.max() + np.square(query_matrix).sum(axis=1))
        thresholds = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance
        candidate_mask = (approx_scores <= thresholds[:, None]) & (
            query_ids[:, None] != vec_ids
        )
        for query_id, query, candidates in zip(
            query_ids, query_matrix, map(np.flatnonzero, candidate_mask)
        ):
            distances = np.sqrt(
                np.square(vector_matrix[candidates] - query).sum(axis=1)
            )
            top_k = np.lexsort((vec_ids[candidates], distances))[:k]
            pair_query_ids.append(np.full(len(top_k), query_id))
            neighbour_indices.append(candidates[top_k])
            scores.append(distances[top_k])
    pairs = vectors.select(["vec_id", "leaf"]).take(np.concatenate(neighbour_indices))
    pairs = pairs.add_column(0, "query_id", pa.array(np.concatenate(pair_query_ids)))
    return pairs.append_column("score", pa.array(np.concatenate(scores)))


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
