"""Spark session setup and helpers for running jobs in any session."""

import functools
import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Whole-stage codegen for 66-column rows exceeds the JVM's 8,000-byte JIT limit, so the code runs
# interpreted at a third of the speed. These settings make such stages use per-operator codegen.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "50",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the warehouse defaults. If omitted, spark-submit sets `master`."""
    builder = SparkSession.builder.appName("emberlake")
    if master:
        builder = builder.master(master)
    defaults = {
        **WIDE_ROW_SETTINGS,
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(conf or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in overrides}
    changed = [name for name in overrides if previous[name] != overrides[name]]
    for name in changed:
        spark.conf.set(name, overrides[name])
    try:
        yield
    finally:
        for name in changed:
            if previous[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous[name])


def tuned(job: Callable) -> Callable:
    """Decorate a job to run with performance-only settings. Its first argument must be the session."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        # By default Spark lists a partitioned table with one task per directory.
        parallelism = str(spark.sparkContext.defaultParallelism)
        discovery_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with settings(spark, {**WIDE_ROW_SETTINGS, **discovery_conf}):
            return job(spark, *args, **kwargs)

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so small ones don't wait behind large ones.

    Returns their results in order. If any fails, the first error is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame of a few metadata rows, readable without a Python worker."""
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(0, 1, 1, 1).select(inline(parsed))
