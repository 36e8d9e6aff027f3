"""The change feed's landing zone: JSON Lines files partitioned by logical date.

Each line wraps one record as it was fetched: `record_id`, `page_no`, `fetched_at` and the raw
`payload`. The payload is stored as a string so malformed records can be quarantined unchanged.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberlake.session import create_small_df
from emberlake.storage import files

_BATCH_PREFIX = "logical_date="
# The partition column must come last, or a stream started on an empty folder misaligns its columns.
_SCHEMA = "record_id bigint, page_no int, fetched_at timestamp_ntz, payload string, logical_date date"
_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def get_batch_path(folder: str, logical_date: date) -> str:
    """Return the partition path for a logical date's batch."""
    return f"{folder}/{_BATCH_PREFIX}{logical_date.isoformat()}"


def write_feed(feed: DataFrame, folder: str) -> None:
    """Append fetched records to the landing zone, partitioned by logical date."""
    feed.write.mode("append").options(**_FORMAT_OPTIONS).partitionBy(
        "logical_date"
    ).json(folder)


def list_batch_dates(spark: SparkSession, folder: str) -> list[date]:
    """List the logical dates of landed batches in ascending order, without opening any files."""
    names = (
        name
        for name in files.list_names(spark, folder)
        if name.startswith(_BATCH_PREFIX)
    )
    return sorted(
        date.fromisoformat(name.removeprefix(_BATCH_PREFIX)) for name in names
    )


def read_batches(
    spark: SparkSession, folder: str, logical_dates: Iterable[date]
) -> DataFrame:
    """Read the given batches, skipping missing ones. Files in other partitions aren't listed."""
    available_dates = sorted(set(logical_dates) & set(list_batch_dates(spark, folder)))
    if not available_dates:
        return create_small_df(spark, [], _SCHEMA)
    reader = spark.read.schema(_SCHEMA).options(basePath=folder, mode="FAILFAST")
    return reader.json([get_batch_path(folder, day) for day in available_dates])


def stream_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed as a stream. Each micro-batch contains all files added since the previous one."""
    return (
        spark.readStream.schema(_SCHEMA)
        .options(basePath=folder, mode="FAILFAST")
        .json(folder)
    )
