"""Reports on refresh runs and model lineage.

Results may have been uploaded twice; duplicates are counted once. A node's results are ordered by
run start time, then by run ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from emberlake.operators.graphs import shortest_paths, longest_paths
from emberlake.operators.groups import grid_join, with_group_totals
from emberlake.operators.sequences import with_previous_values, with_running_aggregate
from emberlake.storage.scratch import ScratchSpace, materialize

_IS_FAILED = "status IN ('error', 'fail')"
# Spark orders NaN above infinity, so this excludes both.
_HAS_FINITE_DURATION = "abs(duration_seconds) < double('infinity')"
_HAS_VALID_DURATION = f"duration_seconds > 0 AND {_HAS_FINITE_DURATION}"
_RUN_ORDER = ("run_started_at", "run_id")


def daily_summary(history: DataFrame) -> DataFrame:
    """Aggregate the stored history into run count, failures and mean runtime per day and node."""
    duration_expr = (
        f"if(status != 'skipped' AND {_HAS_FINITE_DURATION}, duration_seconds, NULL)"
    )
    return history.groupBy("run_day", "node_name").agg(
        expr("count(*) AS runs"),
        expr(f"count_if({_IS_FAILED}) AS failures"),
        expr(f"avg({duration_expr}) AS avg_seconds"),
    )


def bottlenecks(results: DataFrame) -> DataFrame:
    """Return each run's node counts, total runtime, and slowest node with its share of the total."""
    seconds_expr = f"if({_HAS_VALID_DURATION}, duration_seconds, NULL) AS seconds"
    deduplicated = results.selectExpr(
        "run_id", "node_name", "status", seconds_expr
    ).distinct()
    slowest_first = "if(seconds IS NULL, NULL, struct(-seconds, node_name))"
    return deduplicated.groupBy("run_id").agg(
        expr("count(*) AS nodes"),
        expr(f"count_if({_IS_FAILED}) AS failed"),
        expr("count_if(status = 'skipped') AS skipped"),
        expr("sum(seconds) AS total_seconds"),
        expr(f"min_by(node_name, {slowest_first}) AS slowest_node"),
        expr("max(seconds) / sum(seconds) AS slowest_share"),
    )


def runtime_regressions(results: DataFrame, factor: float = 2) -> DataFrame:
    """Find successful builds that took over `factor` times the median of the model's previous five."""
    builds = results.filter(
        f"kind = 'model' AND status = 'success' AND {_HAS_VALID_DURATION}"
    )
    builds = builds.select(
        "node_name", "run_id", "run_started_at", "duration_seconds"
    ).distinct()
    with_history = with_previous_values(
        builds, ["node_name"], _RUN_ORDER, "duration_seconds", 5, "recent"
    )
    return (
        with_history.filter("recent[4] IS NOT NULL")
        .selectExpr(*builds.columns, "sort_array(recent)[2] AS baseline_seconds")
        .filter(f"duration_seconds > {factor} * baseline_seconds")
        .selectExpr("*", "duration_seconds / baseline_seconds AS slowdown")
    )


def failure_streaks(results: DataFrame) -> DataFrame:
    """Return each test's streaks of consecutive failures and their recovery times.

    Uses gaps-and-islands grouping: the failures in a streak and the pass that ends it all have
    the same number of preceding passes.
    """
    tests = results.filter("kind = 'test' AND status != 'skipped'")
    passed_expr = f"if({_IS_FAILED}, 0L, 1L) AS passed"
    tests = tests.selectExpr("node_name", *_RUN_ORDER, "failures", passed_expr)
    with_pass_counts = with_running_aggregate(
        tests.distinct(), ["node_name"], _RUN_ORDER, F.sum, "passed", "passes"
    )
    return (
        with_pass_counts.groupBy("node_name", expr("coalesce(passes, 0) AS stretch"))
        .agg(
            expr("min(struct(run_started_at, run_id)) AS first"),
            expr("count_if(passed = 0) AS failed_runs"),
            expr("max(if(passed = 0, failures, NULL)) AS max_failures"),
            expr("max(if(passed = 1, run_started_at, NULL)) AS recovered_at"),
        )
        .filter("failed_runs > 0")
        .selectExpr(
            "node_name",
            "first.run_id AS first_run_id",
            "first.run_started_at AS failing_since",
            "failed_runs",
            "max_failures",
            "recovered_at",
        )
    )


def downstream_impact(edges: DataFrame) -> DataFrame:
    """Return all direct and transitive dependency pairs, with the minimum `hops` between them."""
    directed_edges = edges.selectExpr("depends_on AS source", "node_name AS target")
    return shortest_paths(directed_edges, directed_edges).toDF(
        "upstream", "downstream", "hops"
    )


def skipped_root_causes(results: DataFrame, edges: DataFrame) -> DataFrame:
    """Trace each skipped result through other skipped results to failures in the same run.

    The traversal starts at the failures, so it never enumerates all ancestors of a skipped node.
    A result that cannot be traced to a failure gets a null `root_cause`.
    """
    skipped = (
        results.filter("status = 'skipped'").select("run_id", "node_name").distinct()
    )
    blockers = results.filter(f"status = 'skipped' OR {_IS_FAILED}")
    blockers = blockers.selectExpr(
        "run_id", "node_name AS depends_on", f"{_IS_FAILED} AS failed"
    )
    with ScratchSpace(results.sparkSession) as scratch:
        blocking_edges = _with_parents(skipped, blockers.distinct(), edges, scratch)
        blocking_edges = scratch.save(
            blocking_edges.selectExpr(
                "run_id", "depends_on AS source", "node_name AS target", "failed"
            )
        )
        from_failed = blocking_edges.filter("failed")
        from_skipped = blocking_edges.filter("NOT failed")
        paths = shortest_paths(from_failed.drop("failed"), from_skipped.drop("failed"))
    causes = paths.selectExpr(
        "run_id", "target AS node_name", "source AS root_cause", "hops"
    )
    return skipped.join(causes, ["run_id", "node_name"], "left")


def critical_paths(results: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the longest path duration up to each timed result, through it, and for its whole run.

    Only dependencies in the same run that started strictly earlier are followed, so cycles in the
    lineage are safe. Speeding up a node can shorten the run only if its `through_seconds` equals
    `critical_seconds`.
    """
    timed = results.filter(f"started_at IS NOT NULL AND {_HAS_VALID_DURATION}")
    timed = timed.selectExpr(
        "run_id", "node_name", "started_at", "duration_seconds AS seconds"
    )
    with ScratchSpace(results.sparkSession) as scratch:
        timed = scratch.save(timed.distinct())
        parents = timed.toDF(
            "run_id", "depends_on", "parent_started_at", "parent_seconds"
        )
        dependencies = _with_parents(timed, parents, edges, scratch).filter(
            "parent_started_at < started_at"
        )
        # One traversal computes both upstream time (including the node itself) and downstream time.
        aliases = "AS (upstream, source, target, length)"
        seeds_expr = f"stack(2, true, NULL, node_name, seconds, false, NULL, node_name, 0D) {aliases}"
        edges_expr = "stack(2, true, depends_on, node_name, seconds, false, node_name, depends_on, seconds)"
        weighted_edges = dependencies.selectExpr("run_id", f"{edges_expr} {aliases}")
        lengths = longest_paths(
            weighted_edges.union(timed.selectExpr("run_id", seeds_expr))
        )
    path_durations = lengths.groupBy("run_id", expr("target AS node_name")).agg(
        expr("max(if(upstream, length, NULL)) AS upstream_seconds"),
        expr("sum(length) AS through_seconds"),
    )
    aggregates = {"critical_seconds": (F.max, "through_seconds")}
    return with_group_totals(
        materialize(path_durations), ["run_id"], aggregates, spread_by="node_name"
    )


def _with_parents(
    results: DataFrame, parents: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join results to the lineage on `node_name`, then to parents on `run_id` and `depends_on`."""
    lineage = scratch.save(edges.select("node_name", "depends_on").distinct())
    dependencies = scratch.save(grid_join(results, lineage, ["node_name"], scratch))
    return grid_join(dependencies, parents, ["run_id", "depends_on"], scratch)
