"""Restore catalog entries from storage, for catalogs that do not persist across sessions."""

import json

from pyspark.sql import SparkSession

from emberlake.storage import catalog, files
from emberlake.storage.logs import DECLARATION_FILE, LogTable
from emberlake.storage.published import VersionedTable


def restore_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if needed, and register any unregistered tables in its directory."""
    catalog.create_namespace(spark, namespace, location)
    namespace_dir = spark.catalog.getDatabase(namespace).locationUri
    for entry in files.list_names(spark, namespace_dir):
        table = f"{namespace}.{entry}"
        table_dir = f"{namespace_dir}/{entry}"
        if not entry.isidentifier() or spark.catalog.tableExists(table):
            continue
        if files.exists(spark, f"{table_dir}/{DECLARATION_FILE}"):
            definition = json.loads(
                files.read_text(spark, f"{table_dir}/{DECLARATION_FILE}")
            )
            log_table = LogTable(
                spark, table, definition["keys"], definition["partition_by"]
            )
            log_table.create_if_absent(definition["schema"])
        else:
            VersionedTable(spark, table)
