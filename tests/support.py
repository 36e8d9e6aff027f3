"""Test helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable
from datetime import date, datetime, time
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from emberlake.schema import FEED_SCHEMA, INCIDENT_SCHEMA
from emberlake.session import settings
from emberlake.sources.tables import TABLE_SCHEMAS, get_table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,9)": pa.decimal128(38, 9),
}


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    fields = [field.replace("`", "").split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_incidents_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), INCIDENT_SCHEMA)


def make_feed_rows(batches: dict[date, list]) -> list[dict]:
    """Build feed rows in input order. For dict records, `data_as_of` defaults to the batch date."""
    rows = []
    for day, records in batches.items():
        for record in records:
            if isinstance(record, dict):
                record = json.dumps({"data_as_of": day.isoformat(), **record})
            envelope = {"record_id": len(rows), "logical_date": day, "page_no": 0}
            rows.append(
                {
                    **envelope,
                    "fetched_at": datetime.combine(day, time()),
                    "payload": record,
                }
            )
    return rows


def make_feed_df(spark: SparkSession, batches: dict[date, list]) -> DataFrame:
    return make_df(spark, make_feed_rows(batches), FEED_SCHEMA)


def write_data_folder(folder: Path, **tables: list) -> str:
    """Write all tables as Parquet and return the folder path. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            get_table_path(str(folder), name),
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing only for floating-point rounding."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :],
        expected[len(actual) :],
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return type(found) is type(expected) and found == expected


def get_parquet_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each Parquet file under a folder to its modification time in nanoseconds."""
    root = Path(str(folder).removeprefix("file:"))
    return {str(path): path.stat().st_mtime_ns for path in root.rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_returned_and_scanned_rows(df: DataFrame) -> tuple[int, int]:
    """Run a query and return its output row count and the total rows read by its scans."""
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.exchange.reuse": "false",
    }
    with settings(df.sparkSession, static_plan_conf):
        returned_count = len(df.collect())
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (scans.apply(i).metrics() for i in range(scans.size()))
    return returned_count, sum(
        scan_metrics.apply("numOutputRows").value() for scan_metrics in metrics
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by the local session's tasks."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty(30_000)
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the number of input records the local session's tasks read during it."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty(30_000)
    stages = range(first_stage_id, context.dagScheduler().nextStageId())
    tracked_stages = filter(spark.sparkContext.statusTracker().getStageInfo, stages)
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in tracked_stages
    )


def drop_catalog_entries(spark: SparkSession, namespace: str) -> None:
    """Drop a namespace's catalog entries but keep their files, simulating the end of a session."""
    for table in spark.catalog.listTables(namespace):
        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {object_type} {namespace}.{table.name}")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash
