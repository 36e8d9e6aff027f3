"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberlake.functions.dates import period_start
from emberlake.reports.operations import with_response

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The quantile rank error is at most 1/2,000 of the row count.
_RANK_ACCURACY = 2_000
# With this many counters, the frequency error is at most 0.03% of the row count.
_TRACKED_ADDRESSES = 10_000
_MERGE_FAN_IN = 256


def monthly_sketches(incidents: DataFrame) -> DataFrame:
    """Count rows and build HLL sketches of incident numbers and addresses by month and battalion."""

    def build_sketch_expr(column: str) -> str:
        # Values are hashed first because the sketch would ignore an empty string.
        return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_REGISTER_BITS})"

    month = period_start("incident_date", "month").alias("month_start")
    return (
        incidents.filter("incident_date IS NOT NULL")
        .groupBy(month, "battalion")
        .agg(
            expr("count(*) AS incident_count"),
            expr(f"{build_sketch_expr('incident_number')} AS incidents"),
            expr(f"{build_sketch_expr('address')} AS addresses"),
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct incidents and addresses by month, year and overall from monthly sketches."""
    grains = "stack(3, 'month', month_start, 'year', trunc(month_start, 'year'), 'all', NULL)"
    return (
        sketches.selectExpr("*", f"{grains} AS (grain, period_start)")
        .groupBy("grain", "period_start", "battalion")
        .agg(
            expr("sum(incident_count) AS incident_count"),
            expr("hll_sketch_estimate(hll_union_agg(incidents)) AS approx_incidents"),
            expr("hll_sketch_estimate(hll_union_agg(addresses)) AS approx_addresses"),
        )
    )


def response_quantiles(incidents: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 response times per neighborhood and citywide."""
    quantiles = (
        f"percentile_approx(response_seconds, array(0.5, 0.9, 0.99), {_RANK_ACCURACY})"
    )
    return (
        with_response(incidents)
        .rollup("neighborhood_district")
        .agg(
            expr(
                "if(grouping(neighborhood_district) = 1, 'city', 'neighborhood') AS scope"
            ),
            expr("count(*) AS responses"),
            expr(f"{quantiles} AS seconds"),
        )
        .selectExpr(
            "scope",
            "neighborhood_district",
            "responses",
            *(
                f"seconds[{index}] AS p{pct}_seconds"
                for index, pct in enumerate((50, 90, 99))
            ),
        )
    )


def frequent_addresses(incidents: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find addresses that make up at least `min_support` of the rows with a non-null address.

    Counts are estimates. There are no false negatives, and addresses 0.1 percentage points or more
    below `min_support` are excluded. Each task builds one frequent-items sketch and the sketches
    are merged in two stages, so no address rows are shuffled.
    """
    threshold = min_support - 0.0005
    if threshold < 0.001:
        raise ValueError("shares under 0.15% are within the error of the sketch")
    partial_sketches = (
        incidents.filter("address IS NOT NULL")
        .groupBy(expr(f"spark_partition_id() DIV {_MERGE_FAN_IN} AS branch"))
        .agg(
            expr(f"approx_top_k_accumulate(address, {_TRACKED_ADDRESSES}) AS sketch"),
            expr("count(*) AS total"),
        )
    )
    merged_sketch = f"approx_top_k_combine(sketch, {_TRACKED_ADDRESSES})"
    # Use a grouped aggregation to handle empty input: combining zero sketches raises an error.
    candidates = partial_sketches.groupBy(expr("total > 0")).agg(
        expr(
            f"approx_top_k_estimate({merged_sketch}, {_TRACKED_ADDRESSES}) AS candidates"
        ),
        expr("sum(total) AS total"),
    )
    frequent_items = (
        f"filter(candidates, candidate -> candidate.count >= {threshold}D * total)"
    )
    return candidates.selectExpr(f"inline({frequent_items}) AS (address, approx_count)")
