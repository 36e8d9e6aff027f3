"""Read the warehouse's raw inputs from a data directory with one Parquet table per input."""

from pyspark.sql import DataFrame, SparkSession

from emberlake import schema
from emberlake.storage.layout import repartition_if_needed

TABLE_SCHEMAS = {
    "incidents": schema.INCIDENT_SCHEMA,
    "incident_export": schema.EXPORT_SCHEMA,
    "export_files": schema.EXPORT_FILE_SCHEMA,
    "feed_records": schema.FEED_SCHEMA,
    "backfill_pages": schema.PAGE_SCHEMA,
    "run_results": schema.RUN_RESULT_SCHEMA,
    "model_edges": schema.MODEL_EDGE_SCHEMA,
    "callout_log": schema.CALLOUT_SCHEMA,
}
_ROW_ID_COLUMNS = {
    "incidents": "id",
    "incident_export": "row_id",
    "export_files": "file_id",
    "feed_records": "record_id",
    "backfill_pages": "page_id",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if the scan would leave cores idle."""
    return repartition_if_needed(
        read_table(spark, data_dir, name),
        get_table_path(data_dir, name),
        _ROW_ID_COLUMNS[name],
    )
