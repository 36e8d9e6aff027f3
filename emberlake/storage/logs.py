"""Append-only tables with idempotent writes, deduplicated by key."""

import json
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.sql import quoted
from emberlake.storage import catalog, files

DECLARATION_FILE = "_declaration.json"


class LogTable:
    """An append-only table, such as a quarantine, a ledger or a run history.

    Existing files are never rewritten. Rows whose `keys` already exist are skipped, so retrying
    an append, even after a partial write, completes it without creating duplicates. Keys must not
    be null. A log that grows with the data should be partitioned, so that the duplicate check can
    prune most of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.partition_by = partition_by

    def create_if_absent(self, schema: str) -> Self:
        """Create the table if it does not exist, recovering any data from earlier sessions."""
        if not self.spark.catalog.tableExists(self.name):
            table_dir = catalog.get_table_location(self.spark, self.name)
            is_new = not files.exists(self.spark, f"{table_dir}/{DECLARATION_FILE}")
            if is_new:
                definition = {
                    "schema": schema,
                    "keys": self.keys,
                    "partition_by": self.partition_by,
                }
                files.create_text_file(
                    self.spark,
                    f"{table_dir}/{DECLARATION_FILE}",
                    json.dumps(definition),
                )
            catalog.create_table(
                self.spark, self.name, schema, table_dir, self.partition_by
            )
            if self.partition_by and not is_new:
                self.spark.catalog.recoverPartitions(self.name)
        return self

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows appended by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame, within: str = "true") -> None:
        """Append the rows whose keys are not yet in the table. Keys must be unique within `df`.

        `within` is a SQL predicate that limits the duplicate check, and must match any stored copy
        of these rows. Usually no stored row matches, so the anti join is skipped.
        """
        existing_df = self.create_if_absent(catalog.get_schema_ddl(df)).read()
        existing_keys_df = existing_df.filter(within).select(*self.keys)
        if not existing_keys_df.isEmpty():
            df = df.join(existing_keys_df, self.keys, "left_anti")
            if df.isEmpty():
                return
        df.select(*map(quoted, existing_df.columns)).write.insertInto(self.name)
