"""Queries on the run history and lineage of mart refreshes."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.plans.history import get_history_table, upload_results
from emberlake.queries.trial import Sandbox
from emberlake.reports import runs
from emberlake.sources.tables import read_table


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history table and return daily runs, failures and mean runtime per node."""
    history = get_history_table(spark, Sandbox(spark, data_dir).namespace)
    upload_results(history, read_table(spark, data_dir, "run_results"))
    return runs.daily_summary(history.read())


def runtime_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model builds that took more than twice as long as the same model's recent builds."""
    return runs.runtime_regressions(read_table(spark, data_dir, "run_results"))


def run_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run and identify its slowest model or test."""
    return runs.bottlenecks(read_table(spark, data_dir, "run_results"))


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data test's streaks of consecutive failures and when it recovered."""
    return runs.failure_streaks(read_table(spark, data_dir, "run_results"))


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all models and tests downstream of each source and model."""
    return runs.downstream_impact(read_table(spark, data_dir, "model_edges"))


def skipped_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the upstream failures that blocked each skipped model or test in its run."""
    results = read_table(spark, data_dir, "run_results")
    return runs.skipped_root_causes(results, read_table(spark, data_dir, "model_edges"))


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longest path to and through each node, and the critical path of its run."""
    results = read_table(spark, data_dir, "run_results")
    return runs.critical_paths(results, read_table(spark, data_dir, "model_edges"))
