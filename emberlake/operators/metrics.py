"""Metrics for extract profiling and load reconciliation."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from emberlake.functions import dates
from emberlake.functions.dates import LOOKBACK_DAYS
from emberlake.functions.sql import quoted
from emberlake.operators.records import SHAPE_KEYS_EXPR
from emberlake.schema import KEY

# Number of records requested from the source per page.
PAGE_SIZE = 1_000

LEDGER_SCHEMA = (
    "logical_date date, records_processed bigint, pre_count bigint, post_count bigint, "
    "net_change bigint, inserted bigint, updated bigint"
)


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the table's `row_count`."""
    return df.selectExpr("count(*) AS row_count")


def distinct_incidents(df: DataFrame, column: str = "incident_number") -> DataFrame:
    """Return the exact count of distinct non-null incident numbers as one `unique_incidents` row."""
    return df.selectExpr(f"count(DISTINCT {quoted(column)}) AS unique_incidents")


def missing_key_count(df: DataFrame, key: str = KEY) -> DataFrame:
    """Return one `missing_id_count` row: the count of null keys, or null if the column is absent."""
    count_expr = (
        f"count_if({quoted(key)} IS NULL)" if key in df.columns else "max(NULL)"
    )
    return df.selectExpr(f"CAST({count_expr} AS bigint) AS missing_id_count")


def extract_profile(
    records: DataFrame, lookback_days: int = LOOKBACK_DAYS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Profile each day's extract: the records changed since the cutoff, including invalid ones.

    `records` has `logical_date`, `shape`, `id`, `incident_number` and a typed `data_as_of`.
    `batch_count` is the number of requests that sequential pagination needs, including the final
    partial or empty page. `missing_id_count` is null if no record has an id key at all.
    """
    cutoff = dates.lookback_cutoff_column("logical_date", lookback_days)
    flagged = records.withColumn("extracted", col("data_as_of") >= cutoff)
    incident_counts = flagged.groupBy("logical_date").agg(
        expr("count(DISTINCT if(extracted, incident_number, NULL)) AS unique_incidents")
    )
    # `shape` has low cardinality, so aggregate by it before exploding its keys.
    shape_counts = flagged.groupBy(
        "logical_date", expr("if(extracted, shape, NULL) AS shape")
    ).agg(
        expr("count_if(extracted) AS records"),
        expr("count_if(extracted AND id IS NULL) AS without_id"),
    )
    totals = (
        shape_counts.selectExpr(
            "*", f"posexplode_outer({SHAPE_KEYS_EXPR}) AS (place, key)"
        )
        .groupBy("logical_date")
        .agg(
            expr("sum(if(place = 0, records, 0)) AS total_records"),
            expr("count(DISTINCT key) AS column_count"),
            expr(
                "if(any(key = 'id'), sum(if(place = 0, without_id, 0)), NULL) AS missing_ids"
            ),
        )
    )
    return (
        totals.join(incident_counts, "logical_date")
        .withColumn("cutoff", cutoff)
        .select(
            "logical_date",
            dates.format_iso_timestamp("cutoff").alias("extract_date"),
            "total_records",
            "unique_incidents",
            expr(f"total_records DIV {page_size:d} + 1 AS batch_count"),
            "column_count",
            expr("missing_ids AS missing_id_count"),
        )
    )


def inserts_per_batch(target: DataFrame, due: DataFrame) -> dict[date, int]:
    """Count the ids in each batch that appear in neither the target nor an earlier batch."""
    first_seen = due.groupBy(KEY).agg(expr("min(logical_date) AS logical_date"))
    new_ids = first_seen.join(target.select(KEY), KEY, "left_anti")
    return dict(new_ids.groupBy("logical_date").count().collect())


def build_ledger_rows(
    pre_count: int,
    processed_counts: Mapping[date, int],
    insert_counts: Mapping[date, int],
) -> Iterable[dict]:
    """Yield one ledger row per batch. Every processed record not inserted counts as updated."""
    for logical_date in sorted(processed_counts):
        insert_count = insert_counts.get(logical_date, 0)
        yield {
            "logical_date": logical_date.isoformat(),
            "records_processed": processed_counts[logical_date],
            "pre_count": pre_count,
            "post_count": pre_count + insert_count,
            "net_change": insert_count,
            "inserted": insert_count,
            "updated": processed_counts[logical_date] - insert_count,
        }
        pre_count += insert_count
