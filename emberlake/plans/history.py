"""Run history: status, runtime and counts for every model and test executed by a job."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.dates import truncate_to_date
from emberlake.functions.sql import literal, null_safe_in
from emberlake.schema import RUN_RESULT_SCHEMA
from emberlake.session import create_small_df
from emberlake.storage import catalog
from emberlake.storage.logs import LogTable

_RESULT_KEY = ("run_id", "node_name")


def get_history_table(spark: SparkSession, namespace: str) -> LogTable:
    """Get or create a warehouse's history table, in the separate namespace `<namespace>_runs`."""
    location = catalog.get_table_location(spark, f"{namespace}.runs") + ".db"
    catalog.create_namespace(spark, f"{namespace}_runs", location)
    history = LogTable(spark, f"{namespace}_runs.run_results", _RESULT_KEY)
    return history.create_if_absent(f"{RUN_RESULT_SCHEMA}, run_day date")


def upload_results(history: LogTable, results_df: DataFrame) -> None:
    """Append results to the history, deduplicating within the upload and against existing rows."""
    dated_df = results_df.withColumn("run_day", truncate_to_date("run_started_at"))
    run_days = [day for (day,) in dated_df.select("run_day").distinct().collect()]
    history.append(
        dated_df.dropDuplicates(list(_RESULT_KEY)),
        within=null_safe_in("run_day", run_days),
    )


class RunTracker:
    """Times the steps of one job run and appends their results to the history."""

    def __init__(self, history: LogTable, label: str = "run"):
        self.run_id = f"{label}/{uuid.uuid4().hex[:12]}"
        self._history = history
        self._started_at = _now()
        self._results: list[dict] = []

    @contextmanager
    def model(self, name: str) -> Iterator[dict]:
        """Record a model build. The caller may set `row_count` in the yielded result."""
        with self._timed("model", name) as result:
            yield result
            result["status"] = "success"

    def test(self, name: str, violations_df: DataFrame) -> bool:
        """Count and record a check's violations, and return whether it passed."""
        with self._timed("test", name) as result:
            result["failures"] = violations_df.count()
            result["status"] = "fail" if result["failures"] else "pass"
        return not result["failures"]

    def skip(self, name: str) -> None:
        """Record a model as skipped."""
        self._result("model", name).update(status="skipped")

    def upload(self) -> None:
        """Flush the results recorded since the last upload to the history table."""
        results, self._results = self._results, []
        if results:
            results_df = create_small_df(
                self._history.spark, results, f"{RUN_RESULT_SCHEMA}, run_day date"
            )
            filter_prefix = (
                f"run_day = {literal(self._started_at.date())} AND run_id = "
            )
            self._history.append(
                results_df, within=filter_prefix + literal(self.run_id)
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.upload()

    def _result(self, kind: str, name: str) -> dict:
        result = {"run_id": self.run_id, "node_name": f"{kind}.{name}", "kind": kind}
        result.update(run_started_at=self._started_at, run_day=self._started_at.date())
        self._results.append(result)
        return result

    @contextmanager
    def _timed(self, kind: str, name: str) -> Iterator[dict]:
        result = self._result(kind, name)
        result.update(started_at=_now(), status="error")
        start_time = time.monotonic()
        try:
            yield result
        except Exception as error:
            result["error_text"] = str(error)
            raise
        finally:
            result["duration_seconds"] = time.monotonic() - start_time


@contextmanager
def recorded_step(spark: SparkSession, table: str, name: str) -> Iterator[dict]:
    """Record a single-table job as a standalone run in the history of the table's warehouse."""
    run = RunTracker(get_history_table(spark, catalog.split_table_name(table)[0]), name)
    with run, run.model(name) as result:
        yield result


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
