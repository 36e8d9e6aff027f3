"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest

from emberlake.operators.membership import BloomTable
from emberlake.queries import expected, incidents
from emberlake.reports.estimates import frequent_addresses
from tests.support import get_parquet_mtimes, read_rows, rows_of, run_sql


@pytest.fixture(scope="module", params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored(data_dir):
    return read_rows(data_dir, "incidents")


def test_distinct_estimates(spark, data_dir, stored):
    groups = defaultdict(list)
    for row in stored:
        if day := row["incident_date"]:
            periods = {
                "month": date(day.year, day.month, 1),
                "year": date(day.year, 1, 1),
                "all": None,
            }
            for period in periods.items():
                groups[*period, row["battalion"]].append(row)
    result = rows_of(incidents.approx_distinct_incidents(spark, data_dir))
    assert Counter(row[:3] for row in result) == Counter(groups.keys())
    for *group_key, row_count, distinct_incidents, distinct_addresses in result:
        rows = groups[*group_key]
        assert row_count == len(rows)
        for estimate, column in (
            (distinct_incidents, "incident_number"),
            (distinct_addresses, "address"),
        ):
            exact_count = len({row[column] for row in rows} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_response_quantiles(spark, data_dir, stored):
    groups = defaultdict(list)
    for row in stored:
        if (
            row["alarm_dttm"]
            and row["arrival_dttm"]
            and row["arrival_dttm"] >= row["alarm_dttm"]
        ):
            seconds = (row["arrival_dttm"] - row["alarm_dttm"]) // timedelta(seconds=1)
            groups["neighborhood", row["neighborhood_district"]].append(seconds)
            groups["city", None].append(seconds)
    result = rows_of(incidents.approx_response_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in result) == Counter(groups.keys())
    for scope, name, response_count, *estimates in result:
        response_times = sorted(groups[scope, name])
        assert response_count == len(response_times) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert estimate in response_times
            assert (
                bisect_left(response_times, estimate) / response_count
                <= quantile + 0.005
            )
            assert (
                bisect_right(response_times, estimate) / response_count
                >= quantile - 0.005
            )


def assert_frequency_estimates(result_df, exact_counts: Counter) -> None:
    estimates = dict(result_df.collect())
    total = exact_counts.total()
    assert all(
        address in estimates
        for address, count in exact_counts.items()
        if count >= 0.005 * total
    )
    for address, estimate in estimates.items():
        assert exact_counts[address] >= 0.004 * total
        assert abs(estimate - exact_counts[address]) <= math.ceil(0.001 * total)


def test_frequent_addresses(spark, data_dir, stored):
    exact_counts = Counter(
        row["address"] for row in stored if row["address"] is not None
    )
    assert_frequency_estimates(
        incidents.approx_frequent_addresses(spark, data_dir), exact_counts
    )


@pytest.mark.parametrize("tasks", [1, 300])
def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    address_expr = (
        "CASE WHEN id % 200 = 0 THEN 'spread' WHEN id < 1100 THEN 'first' "
        "WHEN id > 199220 THEN 'rare' END"
    )
    df = spark.range(0, 200_000, 1, tasks).selectExpr(
        f"coalesce({address_expr}, string(id)) AS address"
    )
    assert_frequency_estimates(
        frequent_addresses(df), Counter(df.toArrow()["address"].to_pylist())
    )


def test_id_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, stored
):
    valid_counts_sql = (
        "SELECT id, count(*) FROM feed_checked WHERE fault IS NULL GROUP BY id"
    )
    result = rows_of(incidents.approx_known_id_screen(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        run_sql(data_dir, expected.prepend_shared_ctes(valid_counts_sql))[1]
    )
    known_ids = {row["id"] for row in stored}
    assert all(might_exist for key, _, might_exist in result if key in known_ids)
    unknown_id_flags = [
        might_exist for key, _, might_exist in result if key not in known_ids
    ]
    assert sum(unknown_id_flags) <= 0.02 * len(unknown_id_flags) + 3


@pytest.mark.parametrize("keys", [0, 300, 100_000])
def test_bloom_table_is_compact_and_has_no_false_negatives(spark, tmp_path, keys):
    ids_df = spark.range(keys + 20_000).selectExpr(
        "string(id) AS id", f"id < {keys} AS known"
    )
    bloom = BloomTable.build(ids_df.filter("known"), "id")
    bloom.shards.write.parquet(f"{tmp_path}/bloom")
    assert (
        sum(Path(file).stat().st_size for file in get_parquet_mtimes(tmp_path))
        <= 2 * keys + 4096
    )
    false_negatives, false_positives = (
        bloom.probe(ids_df, "id", "maybe")
        .selectExpr("count_if(known AND NOT maybe)", "count_if(maybe AND NOT known)")
        .first()
    )
    assert false_negatives == 0 and false_positives < 0.01 * 20_000
