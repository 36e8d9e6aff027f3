"""A temporary warehouse for running jobs against the tables in a data directory."""

import uuid
from collections.abc import Callable
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.sql import literal
from emberlake.operators.columns import collapse_columns
from emberlake.operators.records import due_records
from emberlake.schema import ARRIVAL_ORDER_COLUMNS, INCIDENT_SCHEMA, KEY
from emberlake.session import tuned
from emberlake.sources import feed
from emberlake.sources.csv_export import write_export
from emberlake.sources.tables import read_for_parsing, get_table_path
from emberlake.storage import catalog, files
from emberlake.storage.published import PublishedTable
from emberlake.storage.scratch import materialize, create_scratch_folder

DELIVERIES = 3
SUMMARY_COLUMNS = (
    "id",
    "incident_date",
    "alarm_dttm",
    "arrival_dttm",
    "close_dttm",
    "battalion",
    "estimated_property_loss",
    "supervisor_district",
    "neighborhood_district",
    "data_as_of",
    "data_loaded_at",
)


def summarize_incidents(incidents: DataFrame) -> DataFrame:
    """Select the summary columns and collapse all other columns into `other_values`."""
    return collapse_columns(incidents, SUMMARY_COLUMNS)


def read_feed(
    spark: SparkSession, data_dir: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read raw feed records with a logical date between `first` and `last`, inclusive."""
    date_filter = f"logical_date BETWEEN {literal(first)} AND {literal(last)}"
    return read_for_parsing(spark, data_dir, "feed_records").filter(date_filter)


@tuned
def saved(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` using the wide-row Spark settings instead of the caller's."""
    return materialize(rows)


def materialize_due_records(
    spark: SparkSession, raw_df: DataFrame, *columns: str
) -> DataFrame:
    """Parse due records once and materialize their key, arrival-order and requested columns."""
    return saved(
        spark,
        due_records(raw_df).selectExpr(
            *dict.fromkeys([KEY, *ARRIVAL_ORDER_COLUMNS, *columns])
        ),
    )


class Sandbox:
    """An isolated namespace and landing area for replaying deliveries from a data directory.

    When used as a context manager, it deletes the landed files on exit but keeps the tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = create_scratch_folder(spark, "trial").path
        self.namespace = f"trial_{uuid.uuid4().hex[:16]}"
        self.landing = files.ManagedFolder(spark, self.folder, "landing")
        catalog.create_namespace(spark, self.namespace, f"{self.folder}/warehouse")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.landing.remove()

    def table(self, name: str) -> str:
        """Return the table name qualified with the sandbox namespace."""
        return f"{self.namespace}.{name}"

    def adopt_incidents(self) -> str:
        """Initialize the sandbox incidents table from the data directory and return its name."""
        table = PublishedTable(self.spark, self.table("incidents"))
        return table.adopt(
            get_table_path(self.data_dir, "incidents"), INCIDENT_SCHEMA
        ).name

    def land_export(self) -> str:
        """Write the export to the landing area as CSV with display headers and return its path."""
        export_dir = f"{self.landing.path}/export"
        write_export(
            read_for_parsing(self.spark, self.data_dir, "incident_export"), export_dir
        )
        return export_dir

    def land_feed(self, first: date = date.min, last: date = date.max) -> str:
        """Write the feed batches to the landing area as JSON and return their directory."""
        feed_dir = f"{self.landing.path}/feed"
        feed.write_feed(read_feed(self.spark, self.data_dir, first, last), feed_dir)
        return feed_dir

    def stream(
        self, start: Callable[..., StreamingQuery], table: str, **options
    ) -> DataFrame:
        """Replay the feed through a streaming job in several deliveries and return the final table.

        The query stops after each delivery and restarts from its checkpoint for the next.
        """
        staging_dir = self.land_feed()
        input_dir = f"{self.landing.path}/delivered"
        files.make_folder(self.spark, input_dir)
        batch_dates = feed.list_batch_dates(self.spark, staging_dir)
        boundaries = sorted(
            {len(batch_dates) * i // DELIVERIES for i in range(1, DELIVERIES + 1)}
        )
        for start_idx, end_idx in zip([0, *boundaries], boundaries):
            for batch_date in batch_dates[start_idx:end_idx]:
                source, target = (
                    feed.get_batch_path(folder, batch_date)
                    for folder in (staging_dir, input_dir)
                )
                files.rename(self.spark, source, target)
            query = start(
                self.spark, input_dir, table, f"{self.folder}/progress", **options
            )
            query.awaitTermination()
        return self.spark.table(table)
