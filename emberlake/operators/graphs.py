"""Graph algorithms that handle long chains in few iterations and avoid skew on high-degree nodes.

Each iteration is saved to the shared checkpoint directory and replaces the previous checkpoint.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, xxhash64

from emberlake.operators.groups import broadcast_if_small, grid_join, with_group_totals
from emberlake.storage.scratch import ScratchSpace, materialize

_EDGES_PER_TASK = 1_000_000
_MAX_EDGES_IN_MEMORY = 100_000
# Maximum number of shortcuts, as a multiple of the original edge count.
_MAX_SHORTCUT_GROWTH = 4


class _IterationCheckpointer:
    """Checkpoints each iteration's result and deletes the previous checkpoint."""

    def __init__(self, max_tasks: int | None = None) -> None:
        self._scratch: ScratchSpace | None = None
        self._most_tasks = max_tasks

    def advance(self, rows: DataFrame) -> DataFrame:
        previous, self._scratch = self._scratch, ScratchSpace(
            rows.sparkSession, self._most_tasks
        )
        checkpointed_df = self._scratch.save(rows)
        if previous:
            previous.close()
        return checkpointed_df


def connected_components(edges: DataFrame, max_tasks: int | None = None) -> DataFrame:
    """Label each node of an undirected graph with the smallest node in its connected component.

    `edges` has two columns of the same type. Returns `node, component` for every node with an edge
    to another node. Callers that know the graph's size can cap contraction tasks with `max_tasks`.

    Edges are rewired towards smaller nodes until each component is a star rooted at its minimum, as
    in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In place of their
    small-star step, each task contracts the components within its own partition of the edges.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    parent_edges = edges.toDF("a", "b").filter("a != b")
    parent_edges = parent_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    checkpointer = _IterationCheckpointer(max_tasks)
    # Rebalancing splits a high-degree node's edges; contraction leaves it at most one parent per task.
    parent_edges = checkpointer.advance(
        _contract_edges(parent_edges.hint("rebalance", "node"))
    )
    while edge_count := _count_unconverged_edges(parent_edges):
        # From here on all of a node's parents must be in one partition, or they might never merge.
        num_partitions = max(parallelism, edge_count // _EDGES_PER_TASK)
        parent_edges = checkpointer.advance(
            _contract_edges(
                _large_star(parent_edges).repartition(num_partitions, "node")
            )
        )
    roots = (
        parent_edges.select("parent").distinct().selectExpr("parent AS node", "parent")
    )
    return parent_edges.union(roots).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbor)")


def _count_unconverged_edges(edges: DataFrame) -> int:
    """Return the edge count, or 0 once the edges form stars (every node with a parent has degree 1)."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(
        expr("count(*) AS links"), expr("count_if(neighbor < node) AS parents")
    )
    return degrees.selectExpr(
        "if(any(parents > 0 AND links > 1), sum(parents), 0)"
    ).first()[0]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    aggregates = {"smallest": (F.min, least("node", "neighbor"))}
    neighbors = with_group_totals(
        _symmetrize_edges(edges), ["node"], aggregates, spread_by="neighbor"
    )
    return neighbors.filter("neighbor > node").selectExpr(
        "neighbor AS node", "smallest AS parent"
    )


def _contract_edges(
    edges: DataFrame, max_buffered_edges: int = 4 * _EDGES_PER_TASK
) -> DataFrame:
    """Replace each partition's edges, one chunk at a time, with stars that connect the same nodes."""

    # Nested so that they are serialized by value and executors need not import this package.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_buffered_edges:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            [batch.column(side) for side in (0, 1) for batch in batches]
        )
        nodes = pc.unique(endpoints).sort()
        left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        root = np.arange(len(nodes))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, next_root := root[root]):
                root = next_root
            is_unmerged = root[left] != root[right]
            left = root[left][is_unmerged]
            right = root[right][is_unmerged]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(non_roots), nodes.take(root[non_roots])], ["node", "parent"]
        )

    return edges.mapInArrow(contract_partition, edges.schema)


def shortest_paths(start_edges: DataFrame, traversal_edges: DataFrame) -> DataFrame:
    """Find shortest directed paths that begin with one of `start_edges` and follow `traversal_edges`.

    Both have `source`, `target` and the same grouping columns; a path stays within one group.
    Returns these columns and `hops` for every pair of distinct nodes that a path connects.

    Uses breadth-first search with path doubling. Alongside the paths, each iteration keeps shortcuts
    of exactly one stride and uses them to extend the frontier. Composing two shortcuts doubles the
    stride, so long chains need few iterations. If a high-degree node would produce too many
    shortcuts, the stride is unchanged, and the paths through that node are spread over many tasks.
    Cycles need no special handling, as they never add a shorter path.
    """
    scope = [name for name in start_edges.columns if name not in ("source", "target")]
    paths = start_edges.selectExpr("*", "false AS is_jump", "1 AS hops")
    shortcuts = traversal_edges.selectExpr("*", "true AS is_jump", "1 AS hops")
    checkpointer = _IterationCheckpointer()
    walks = checkpointer.advance(
        _min_hops_per_pair(paths.unionByName(shortcuts), scope)
    )
    depth, stride, max_shortcuts = 1, 1, None

    while not walks.filter(f"NOT is_jump AND hops = {depth}").isEmpty():
        shortcuts = walks.filter("is_jump")
        shortcut_count, pair_count = _count_shortcuts(shortcuts, scope)
        max_shortcuts = max_shortcuts or _MAX_SHORTCUT_GROWTH * shortcut_count
        should_double = pair_count <= max_shortcuts
        frontier = walks.filter(
            f"if(is_jump, {should_double}, hops > {depth - stride})"
        )
        next_edges = shortcuts.selectExpr(
            *scope, "source AS target", "target AS beyond"
        )
        retained_walks = walks.filter("NOT is_jump") if should_double else walks
        with ScratchSpace(walks.sparkSession) as scratch:
            extended_walks = grid_join(
                frontier, next_edges, [*scope, "target"], scratch
            ).selectExpr(
                *scope,
                "source",
                "beyond AS target",
                "is_jump",
                f"hops + {stride} AS hops",
            )
            walks = checkpointer.advance(
                _min_hops_per_pair(retained_walks.unionByName(extended_walks), scope)
            )
        depth += stride
        stride *= 2 if should_double else 1
    return walks.filter("NOT is_jump").drop("is_jump")


def _min_hops_per_pair(walks: DataFrame, scope: list[str]) -> DataFrame:
    pairs = walks.filter("source != target").groupBy(
        *scope, "source", "target", "is_jump"
    )
    return pairs.agg(expr("min(hops) AS hops"))


def _count_shortcuts(shortcuts: DataFrame, scope: list[str]) -> tuple[float, float]:
    """Count the shortcuts and the pairs of consecutive shortcuts, using only node degrees."""
    endpoints = shortcuts.selectExpr(
        *scope, "stack(2, source, true, target, false) AS (node, leaves)"
    )
    degrees = endpoints.groupBy(*scope, "node").agg(
        expr("double(count_if(leaves)) AS outgoing"),
        expr("count_if(NOT leaves) AS incoming"),
    )
    shortcut_count, pair_count = degrees.selectExpr(
        "sum(outgoing)", "sum(incoming * outgoing)"
    ).first()
    return shortcut_count or 0, pair_count or 0


def longest_paths(
    edges: DataFrame, most_steps: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return the `length` of the longest path to each `target` in a directed acyclic graph.

    `edges` has `source`, `target`, `length` and any grouping columns; a path stays within one
    group. Paths begin with an edge whose source is null, and every node needs one.

    Each group is a separate graph. Graphs with up to `most_steps` edges are shuffled once,
    regardless of depth, and solved in memory within a task. Larger graphs use a distributed
    iterative search. Both methods are exact.
    """
    scope = [
        name for name in edges.columns if name not in ("source", "target", "length")
    ]
    # A hash collision only co-locates graphs; their nodes remain distinct.
    graph_hash = xxhash64(lit(0), *scope)
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.save(edges)
        edge_counts = edges.groupBy(graph_hash.alias("_graph")).count()
        large_graphs = scratch.save(
            edge_counts.filter(f"count > {most_steps:d}").select("_graph")
        )
        if large_graphs.isEmpty():
            return materialize(_longest_paths_in_memory(edges, scope, graph_hash))
        large_graphs, is_large = broadcast_if_small(large_graphs), graph_hash == col(
            "_graph"
        )
        in_memory_paths = _longest_paths_in_memory(
            edges.join(large_graphs, is_large, "left_anti"), scope, graph_hash
        )
        distributed_paths = _longest_paths_distributed(
            edges.join(large_graphs, is_large, "left_semi"), scope
        )
        return materialize(in_memory_paths).unionByName(distributed_paths)


def _longest_paths_in_memory(
    edges: DataFrame, scope: list[str], graph_hash: Column
) -> DataFrame:
    """Traverse each graph in topological order. A task buffers one batch and one graph at a time."""

    # Nested so that they are serialized by value and executors need not import this package.
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            hashes = batch["_graph"].to_numpy()
            last_graph_start = int(np.searchsorted(hashes, hashes[-1]))
            if last_graph_start or (
                buffer and buffer[0]["_graph"][0].as_py() != hashes[0]
            ):
                yield from compute_path_lengths(
                    pa.Table.from_batches([*buffer, batch[:last_graph_start]])
                ).to_batches()
                buffer = []
            buffer.append(batch[last_graph_start:])
        if buffer:
            yield from compute_path_lengths(pa.Table.from_batches(buffer)).to_batches()

    def factorize(values: pa.ChunkedArray, group_ids: np.ndarray) -> np.ndarray:
        codes = pc.index_in(values, pc.unique(values)).to_numpy()
        return np.unique(group_ids * len(codes) + codes, return_inverse=True)[1]

    def compute_path_lengths(rows: pa.Table) -> pa.Table:
        group_ids = np.zeros(len(rows), np.int64)
        for name in scope:
            group_ids = factorize(rows[name], group_ids)
        endpoints = pa.chunked_array(rows["source"].chunks + rows["target"].chunks)
        # Node 0 is the virtual source of all paths.
        source, target = np.split(factorize(endpoints, np.tile(group_ids, 2)) + 1, 2)
        source[rows["source"].is_null().to_numpy()] = 0
        order = np.argsort(source)
        in_degree = np.bincount(target).tolist()
        offsets = np.searchsorted(source[order], np.arange(len(in_degree) + 1)).tolist()
        targets = target[order].tolist()
        lengths = rows["length"].to_numpy()[order].tolist()
        distances = [0] + [-np.inf] * (len(in_degree) - 1)
        ready = [0]
        while ready:
            node = ready.pop()
            for edge in range(offsets[node], offsets[node + 1]):
                successor = targets[edge]
                distances[successor] = max(
                    distances[successor], distances[node] + lengths[edge]
                )
                in_degree[successor] -= 1
                if not in_degree[successor]:
                    ready.append(successor)
        if any(in_degree):
            raise ValueError("the steps hold a cycle, or a node without a first step")
        nodes, row_indices = np.unique(target, return_index=True)
        path_lengths = pa.array(
            [distances[node] for node in nodes.tolist()], rows["length"].type
        )
        return (
            rows.select([*scope, "target"])
            .take(row_indices)
            .append_column("length", path_lengths)
        )

    partitioned_df = (
        edges.repartition(graph_hash)
        .withColumn("_graph", graph_hash)
        .sortWithinPartitions("_graph")
    )
    return partitioned_df.mapInArrow(
        process_partition, edges.select(*scope, "target", "length").schema
    )


def _longest_paths_distributed(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Find longest paths in graphs of any size, without loading a whole graph into one task.

    Each iteration bypasses nodes with at most one parent, so the edge count stays bounded, and
    chains, trees and nested diamonds take a logarithmic number of iterations.
    """

    def keep_longest_edges(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*scope, "source", "target").agg(
            expr("max(length) AS length")
        )

    checkpointer = _IterationCheckpointer()
    edges = checkpointer.advance(keep_longest_edges(edges))
    while not (unresolved_edges := edges.filter("source IS NOT NULL")).isEmpty():
        nodes = edges.groupBy(*scope, "target").agg(
            expr("count(source) AS parents"),
            expr("max(if(source IS NULL, length, NULL)) AS from_start"),
            expr("max(struct(source, length)) AS parent"),
        )
        bypass_expr = """inline(if(parents > 1, array(struct(source, length)), array(
            struct(NULL AS source, from_start + length AS length),
            struct(parent.source AS source, parent.length + length AS length))))"""
        with ScratchSpace(edges.sparkSession) as scratch:
            nodes = scratch.save(nodes.withColumnRenamed("target", "source"))
            rewired_edges = grid_join(
                unresolved_edges, nodes, [*scope, "source"], scratch
            )
            rewired_edges = rewired_edges.selectExpr(*scope, "target", bypass_expr)
            edges = checkpointer.advance(
                keep_longest_edges(
                    edges.filter("source IS NULL").unionByName(rewired_edges)
                )
            )
    return edges.drop("source")
