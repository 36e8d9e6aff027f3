"""Catalog helpers for namespaces, external tables and views."""

import json
import re

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.sql import literal, quoted
from emberlake.storage import files

_TABLE_NAME = re.compile(r"(\w+)\.(\w+)", re.ASCII)


def split_table_name(table: str) -> tuple[str, str]:
    """Split `namespace.table` into its lowercase namespace and table name."""
    match = _TABLE_NAME.fullmatch(table)
    if not match:
        raise ValueError(f"expected a name like namespace.table, got {table!r}")
    return match[1].lower(), match[2].lower()


def get_schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in df.dtypes)


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, at `location` or in Spark's warehouse directory."""
    location_clause = (
        f" LOCATION {literal(files.qualify_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)}{location_clause}")


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the table's root directory, creating its namespace if needed."""
    namespace, short_name = split_table_name(table)
    if not spark.catalog.databaseExists(namespace):
        create_namespace(spark, namespace)
    return (
        f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{short_name}"
    )


def create_table(
    spark: SparkSession,
    table: str,
    schema: str,
    location: str,
    partition_by: str | None = None,
) -> None:
    """Create an external Parquet table if it does not exist. Dropping it keeps its files."""
    partition_clause = (
        f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet {partition_clause} "
        f"LOCATION {literal(location)}"
    )


def describe_table(spark: SparkSession, table: str) -> dict:
    """Return catalog metadata, including `type` and any `view_text`, or `{}` if not found."""
    if not spark.catalog.tableExists(table):
        return {}
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def create_view(spark: SparkSession, view: str, query: str, comment: str = "") -> None:
    """Create or update a non-materialized view for a SQL query.

    An existing view is updated atomically with ALTER VIEW, since Spark's replace drops it first.
    """
    metadata = describe_table(spark, view)
    if not metadata:
        create_namespace(spark, split_table_name(view)[0])
        spark.sql(f"CREATE VIEW {view} COMMENT {literal(comment)} AS {query}")
    elif metadata.get("view_text") != query:
        spark.sql(f"ALTER VIEW {view} AS {query}")
