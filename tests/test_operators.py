"""Tests comparing core operators with plain Python reference implementations on skewed data."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from emberlake.operators import checks, graphs, groups, metrics, sequences
from emberlake.session import settings
from emberlake.storage.layout import repartition_by_period
from tests.support import assert_same_rows, make_df, get_physical_plan, rows_of

SERIES_SCHEMA = "key string, step int, value int"


@pytest.fixture(scope="module")
def series():
    rng = Random(1)
    keys = ["hot"] * 9 + ["a", "z", None]
    return [
        (rng.choice(keys), step, rng.choice([None, *range(20)])) for step in range(300)
    ]


def get_prior_values(series, key, step):
    return [
        value
        for row_key, row_step, value in series
        if row_key == key and row_step < step
    ]


def test_row_numbers_are_consecutive_without_single_partition(spark, series):
    result_df = sequences.with_row_number(
        make_df(spark, series, SERIES_SCHEMA), [desc("step")], "number"
    )
    assert rows_of(result_df, "number", "step") == [
        (index + 1, 299 - index) for index in range(300)
    ]
    assert "SinglePartition" not in get_physical_plan(result_df)


@pytest.mark.parametrize("merge, plain", [(F.sum, sum), (F.max, max)])
def test_running_aggregate_spans_partitions(spark, series, merge, plain):
    df = make_df(spark, series, SERIES_SCHEMA)
    result_df = sequences.with_running_aggregate(
        df, ["key"], ["step"], merge, "value", "before"
    )
    expected = []
    for key, step, value in series:
        non_null_values = [
            prior for prior in get_prior_values(series, key, step) if prior is not None
        ]
        expected.append(
            (key, step, value, plain(non_null_values) if non_null_values else None)
        )
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize("length", [9, 300])
def test_previous_values_span_partitions_of_any_size(spark, series, length):
    series = series[:length]
    df = make_df(spark, series, SERIES_SCHEMA)
    result_df = sequences.with_previous_values(
        df, ["key"], ["step"], "value", 5, "recent"
    )
    assert rows_of(result_df, "step", "recent") == [
        (step, (get_prior_values(series, key, step)[::-1] + [None] * 5)[:5])
        for key, step, _ in series
    ]


def test_group_totals_are_added_to_every_row(spark, series):
    keyed_rows = [row for row in series if row[0]]
    aggregations = {"size": (F.sum, lit(1)), "last": (F.max, "step")}
    result_df = groups.with_group_totals(
        make_df(spark, keyed_rows, SERIES_SCHEMA), ["key"], aggregations, "step"
    )
    steps_by_key = {
        key: [step for row_key, step, _ in keyed_rows if row_key == key]
        for key, _, _ in keyed_rows
    }
    expected = [
        (step, len(steps_by_key[key]), max(steps_by_key[key]))
        for key, step, _ in keyed_rows
    ]
    assert rows_of(result_df, "step", "size", "last") == expected


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(4_000).selectExpr(
        "id", "'hot' AS key", "DATE'2024-07-04' AS incident_date"
    )
    for result_df in (
        groups.with_group_totals(df, ["key"], {"last": (F.max, "id")}, spread_by="id"),
        sequences.with_running_aggregate(df, ["key"], ["id"], F.sum, "id", "before"),
        sequences.with_previous_values(
            df, ["key"], ["id"], "incident_date", 2, "recent"
        ),
        repartition_by_period(df, "month", "id"),
    ):
        partition_sizes = Counter(
            row[-1]
            for row in result_df.selectExpr("*", "spark_partition_id()").collect()
        )
        assert max(partition_sizes.values()) < 1_500, partition_sizes


def test_last_per_key_keeps_whole_rows(spark, series):
    result_df = groups.last_per_key(
        make_df(spark, series, SERIES_SCHEMA), ["key"], ["step"]
    )
    assert_same_rows(rows_of(result_df), {row[0]: row for row in series}.values())


def test_fits_broadcast_uses_measured_byte_size(spark):
    long_strings_df = make_df(spark, [("x" * 1000,)] * 3, "id string")
    assert groups.fits_broadcast(long_strings_df, limit=4000)
    assert not groups.fits_broadcast(long_strings_df, limit=3000)


@pytest.mark.parametrize(
    "conf",
    [
        {"spark.sql.adaptive.enabled": "false"},
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100"},
    ],
    ids=["not adaptive", "every partition split"],
)
def test_connected_components_of_chain_star_and_cycle(spark, conf):
    nodes = [f"n{index}" for index in range(700)] + ["é", "🚒", "ｚ", ""]
    Random(2).shuffle(nodes)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [*zip(chain, chain[1:]), *((star[0], spoke) for spoke in star)]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("alone", "alone"),
        ("alone", None),
        *edges[:9],
    ]
    with settings(spark, conf):
        result_df = graphs.connected_components(
            make_df(spark, edges, "a string, b string")
        )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize(
    "chain, shortcuts, spokes", [(200, 0, 0), (70, 20, 0), (8, 3, 40)]
)
def test_shortest_paths_match_breadth_first_search(spark, chain, shortcuts, spokes):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(chain)]
    edges += [(rng.randrange(30), rng.randrange(30)) for _ in range(shortcuts)]
    edges += [
        edge for spoke in range(20, 20 + spokes) for edge in ((1, spoke), (spoke, 1))
    ]
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    expected = []
    for start in (0, 20):
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := set().union(*(adjacency[node] for node in frontier)) - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(start, node, hops) for node in frontier]
    edges_df = make_df(spark, edges, "source int, target int")
    assert_same_rows(
        rows_of(graphs.shortest_paths(edges_df.filter("source IN (0, 20)"), edges_df)),
        expected,
    )


def test_key_checks_detect_nulls_and_duplicates(spark):
    ids_df = make_df(spark, [("a",), ("a",), ("b",), (None,), (None,)], "id string")
    assert rows_of(checks.find_duplicate_values(ids_df, "id")) == [("a", 2)]
    assert rows_of(checks.find_null_rows(ids_df, "id")) == [(None,), (None,)]
    assert rows_of(checks.primary_key_violations(ids_df, ["id"])) == [
        (None, "missing", 2),
        ("a", "duplicate", 2),
    ]
    assert rows_of(metrics.missing_key_count(ids_df)) == [(2,)]
    assert rows_of(metrics.missing_key_count(ids_df.toDF("other"))) == [(None,)]
    assert checks.require_primary_key(ids_df.dropna().distinct(), ["id"]) == 2
    for invalid_df in (ids_df.dropna(), ids_df.distinct()):
        with pytest.raises(checks.CheckFailed):
            checks.require_primary_key(invalid_df, ["id"])
    with pytest.raises(checks.CheckFailed, match=r"id fails not_null \(2\)"):
        checks.require_rules(
            ids_df, [checks.not_null("id"), checks.max_length("id", 1)]
        )
