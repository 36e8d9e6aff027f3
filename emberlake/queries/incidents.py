"""Reports, approximate aggregations and models over the incident table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberlake.models import (
    forecast,
    loss_risk,
    neighborhood_kinds,
    neighborhoods,
    response_time,
)
from emberlake.operators.records import check_records
from emberlake.plans.serving import screen_ids, store_id_bloom_filter
from emberlake.queries.trial import Sandbox, read_feed
from emberlake.reports import addresses, estimates, locations, operations
from emberlake.sources.tables import read_table
from emberlake.storage.published import PublishedTable

HOLDOUT_START = date(2024, 1, 1)


def incident_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up to one row per incident, since the marts count exposures rather than incidents."""
    return operations.exposure_rollup(_incidents(spark, data_dir))


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and p90 alarm-to-arrival time per year and battalion."""
    return operations.response_percentiles(_incidents(spark, data_dir))


def losses_by_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate losses and casualties by year and situation code."""
    return operations.losses_by_situation(_incidents(spark, data_dir))


def peak_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently open incidents per battalion and day."""
    return operations.peak_open(_incidents(spark, data_dir))


def linked_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports of the same event, linked by shared incident and call numbers."""
    return operations.linked_groups(_incidents(spark, data_dir))


def repeat_address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of call-outs to the same address, such as rekindled fires and nuisance alarms."""
    return locations.repeat_episodes(_incidents(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense grid cells into hotspots, regardless of district boundaries."""
    return locations.hotspots(_incidents(spark, data_dir))


def address_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw address to a building, with counts per address and per building."""
    return addresses.resolve_addresses(_incidents(spark, data_dir))


def callout_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each manually logged call-out to a building and its incidents."""
    callouts_df = read_table(spark, data_dir, "callout_log")
    return addresses.match_callouts(callouts_df, _incidents(spark, data_dir))


def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incidents and addresses at three grains from stored monthly sketches."""
    table = PublishedTable(spark, Sandbox(spark, data_dir).table("monthly_sketches"))
    sketches_df = table.replace(estimates.monthly_sketches(_incidents(spark, data_dir)))
    return estimates.distinct_estimates(sketches_df)


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times per neighborhood and citywide."""
    return estimates.response_quantiles(_incidents(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for at least 0.5% of call-outs, with approximate counts."""
    return estimates.frequent_addresses(_incidents(spark, data_dir))


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify feed ids that are definitely new, using only a stored Bloom filter of known ids."""
    table = Sandbox(spark, data_dir).table("known_ids")
    store_id_bloom_filter(spark, _incidents(spark, data_dir), table)
    valid_df = check_records(read_feed(spark, data_dir)).filter("fault IS NULL")
    return screen_ids(spark, valid_df, table)


def daily_count_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 1, 1),
    end_date: date = date(2025, 4, 30),
) -> DataFrame:
    """Return forecast and actual daily incident counts for each battalion."""
    return forecast.forecast_daily_counts(
        _incidents(spark, data_dir), start_date, end_date
    )


def response_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout response times with predictions from location, time and situation."""
    return response_time.score_response_times(
        _incidents(spark, data_dir), HOLDOUT_START
    )


def loss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict loss probability for holdout incidents from features available at dispatch."""
    return loss_risk.score_loss_risk(_incidents(spark, data_dir), HOLDOUT_START)


def neighborhood_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the neighborhood from coordinates for holdout rows and rows where it is missing."""
    return neighborhoods.impute_neighborhoods(
        _incidents(spark, data_dir), HOLDOUT_START
    )


def neighborhood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighborhoods into four clusters by their distribution of incident situations."""
    return neighborhood_kinds.cluster_neighborhoods(_incidents(spark, data_dir))


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")
