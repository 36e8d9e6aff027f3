"""Tests for joins and graph path searches with keys that are heavily skewed on both sides."""

from random import Random

from emberlake.operators import graphs
from emberlake.operators.groups import grid_join
from emberlake.session import settings
from emberlake.storage.scratch import ScratchSpace
from tests.support import make_df, rows_of

CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def test_paths_through_hub_are_balanced_across_partitions(spark, monkeypatch):
    partition_sizes = []

    def grid_join_spy(*args):
        joined_df = grid_join(*args)
        counts_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.append([count for _, count in counts_df.collect()])
        return joined_df

    monkeypatch.setattr(graphs, "grid_join", grid_join_spy)
    edges_expr = "stack(2, 'p' || id, 'hub', 'hub', 'c' || id) AS (source, target)"
    edges_df = spark.range(1_000).selectExpr(edges_expr)
    with settings(spark, CLUSTER_CONF):
        paths_df = graphs.shortest_paths(edges_df, edges_df)
    assert rows_of(paths_df.groupBy("hops").count()) == [(1, 2_000), (2, 1_000_000)]
    assert sum(partition_sizes[0]) == 1_000_000
    assert (
        max(partition_sizes[0]) <= 2 * 1_000_000 / spark.sparkContext.defaultParallelism
    )


def test_grid_join_matches_inner_join(spark):
    keys = ["both"] * 150 + ["left"] * 100 + ["few", "few", None]
    left_df = make_df(
        spark, [(key, n % 140) for n, key in enumerate(keys)], "key string, a int"
    )
    right_df = left_df.filter("NOT key <=> 'left'").toDF("key", "b")
    with ScratchSpace(spark) as scratch:
        assert rows_of(grid_join(left_df, right_df, ["key"], scratch)) == rows_of(
            left_df.join(right_df, "key")
        )


def test_longest_paths_handles_long_chain_with_skip_edges(spark):
    rng = Random(0)
    edges = [(node - 1, node, rng.randint(1, 9)) for node in range(1, 2_000)]
    edges += [(node - 3, node, rng.randint(1, 30)) for node in range(3, 2_000, 5)]
    expected = [0] * 2_000
    for source, target, length in sorted(edges):
        expected[target] = max(expected[target], expected[source] + length)
    edges += [(None, node, 0) for node in range(2_000)]
    paths_df = graphs.longest_paths(
        make_df(spark, edges, "source int, target int, length bigint")
    )
    assert rows_of(paths_df) == list(enumerate(expected))
    iterative_paths_df = graphs.longest_paths(
        make_df(spark, edges, "source int, target int, length bigint"), 0
    )
    assert rows_of(iterative_paths_df) == list(enumerate(expected))


def test_only_graphs_too_large_for_one_task_use_iterative_joins(spark, monkeypatch):
    joined_runs = set()

    def grid_join_spy(left_df, *args):
        joined_runs.update(run for (run,) in left_df.select("run").distinct().collect())
        return grid_join(left_df, *args)

    rng, edges, expected = Random(0), [], {}
    for run in range(40):
        for node in range(60 if run == 0 else run % 12 + 1):
            parents = range(min(node, 2)) if run == 0 else range(max(node - 3, 0), node)
            in_edges = [(parent, rng.randint(1, 9)) for parent in (None, *parents)]
            edges += [(run, parent, node, length) for parent, length in in_edges]
            expected[run, node] = max(
                expected.get((run, source), 0) + length for source, length in in_edges
            )
    edges_df = make_df(
        spark, edges * 2, "run int, source int, target int, length bigint"
    )
    monkeypatch.setattr(graphs, "grid_join", grid_join_spy)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "6"}):
        paths_df = graphs.longest_paths(edges_df, most_steps=100)
    assert rows_of(paths_df) == sorted(
        (*key, length) for key, length in expected.items()
    )
    assert joined_runs == {0}
