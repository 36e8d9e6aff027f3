"""Parquet file layouts for data skipping, used in place of database indexes.

Sorting by a column lets range scans skip files and row groups using min/max statistics.
Bloom filters let point lookups skip them on columns outside the sort order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from emberlake.functions.dates import period_start
from emberlake.schema import KEY
from emberlake.storage import files

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_PAGES = 100
_MIN_PAGE_ROWS = 32
_MAX_PAGE_ROWS = 20_000


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows so that each file covers a narrow range of the columns.

    The id breaks ties, so a skewed value, including null, is spread over many files.
    """
    return df.repartitionByRange(*columns, KEY).sortWithinPartitions(*columns, KEY)


def get_page_size_options(row_count: int) -> dict[str, str]:
    """Return Parquet write options that give even small datasets enough pages for page skipping."""
    rows_per_page = min(max(row_count // _MIN_PAGES, _MIN_PAGE_ROWS), _MAX_PAGE_ROWS)
    return {"parquet.page.row.count.limit": str(rows_per_page)}


def get_bloom_filter_options(*columns: str) -> dict[str, str]:
    """Return Parquet write options for a Bloom filter on each column, sized per row group."""
    options = {f"parquet.bloom.filter.enabled#{column}": "true" for column in columns}
    return {**options, "parquet.bloom.filter.adaptive.enabled": "true"}


def repartition_by_period(df: DataFrame, unit: str, *range_columns: str) -> DataFrame:
    """Derive a `period` column from the incident date and repartition for a partitioned write.

    Range partitioning gives a small period one file and splits a large one by `range_columns`.
    Periods are ordered by hash, so that no single task writes a long run of small periods.
    """
    with_period_df = df.withColumn("period", period_start("incident_date", unit))
    return with_period_df.repartitionByRange(xxhash64("period"), *range_columns)


def repartition_if_needed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition data read from `path` by a unique key if its scan would leave most cores idle.

    Each row group is read by a single task, even if it takes minutes to process. A table that
    exceeds the row group size, or already has enough row groups, is not shuffled.
    """
    spark = df.sparkSession
    size_bytes = files.size(spark, path)
    if size_bytes > _ROW_GROUP_BYTES:
        return df
    target_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    if size_bytes > _MIN_SPLIT_BYTES:
        scan_partitions = df.selectExpr("spark_partition_id()").distinct().count()
    else:
        scan_partitions = len(df.inputFiles())
    return (
        df.repartition(target_partitions, key)
        if 0 < scan_partitions <= target_partitions / 3
        else df
    )
