"""Build and query read-optimized copies and summaries of the incident table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberlake.functions.sql import null_safe_in
from emberlake.operators.columns import union_batches
from emberlake.operators.groups import broadcast_if_small
from emberlake.operators.membership import BloomTable
from emberlake.schema import KEY
from emberlake.session import tuned
from emberlake.storage.incidents import IncidentTable
from emberlake.storage.published import PublishedTable
from emberlake.storage.scratch import materialize

_MAX_PUSHDOWN_NUMBERS = 1_000


@tuned
def store_clustered(
    spark: SparkSession,
    incidents: DataFrame,
    table: str,
    sort_column: str = "incident_date",
) -> IncidentTable:
    """Overwrite `table` with a full copy of the incidents, in files sorted by `sort_column`."""
    clustered_table = IncidentTable(spark, table)
    clustered_table.publish_checked(
        clustered_table.write_checked(incidents, sort_column)
    )
    return clustered_table


@tuned
def look_up_incidents(
    spark: SparkSession, table: str, numbers_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return all stored exposures for each requested `incident_number`, or nulls if it is unknown.

    A short list is pushed down to the scan, where statistics and Bloom filters skip row groups. A
    long list would hit every row group anyway, so it uses a semi join instead.
    """
    keys_df = (
        numbers_df.select("incident_number")
        .filter("incident_number IS NOT NULL")
        .distinct()
    )
    keys_df = materialize(keys_df)
    incidents_df = spark.table(table).select("incident_number", *columns)
    numbers = [number for (number,) in keys_df.take(_MAX_PUSHDOWN_NUMBERS + 1)]
    if len(numbers) <= _MAX_PUSHDOWN_NUMBERS:
        matched_df = incidents_df.filter(null_safe_in("incident_number", numbers))
    else:
        matched_df = incidents_df.join(
            broadcast_if_small(keys_df), "incident_number", "left_semi"
        )
    matched_keys_df = matched_df.select("incident_number").distinct()
    return union_batches(
        matched_df, keys_df.join(matched_keys_df, "incident_number", "left_anti")
    )


def store_id_bloom_filter(
    spark: SparkSession, incidents: DataFrame, table: str
) -> None:
    """Overwrite `table` with a Bloom filter of the incident ids, using 1.5 bytes per id."""
    bloom = BloomTable.build(incidents, KEY)
    PublishedTable(spark, table).replace(
        bloom.shards, notes={"shard_count": bloom.shard_count}
    )


def screen_ids(spark: SparkSession, records_df: DataFrame, table: str) -> DataFrame:
    """Return each distinct id in the records with its `record_count` and a `maybe_stored` flag.

    Only the stored Bloom filter is read. An id that is not in the filter is definitely an insert.
    """
    bloom_table = PublishedTable(spark, table)
    id_counts_df = records_df.groupBy(KEY).agg(expr("count(*) AS record_count"))
    return BloomTable(bloom_table.read(), bloom_table.notes["shard_count"]).probe(
        id_counts_df, KEY, "maybe_stored"
    )
