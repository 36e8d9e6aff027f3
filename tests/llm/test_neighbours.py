import math
from itertools import islice
from unittest.mock import patch

import numpy as np
import pytest

from emberlake.llm.neighbours import TARGET_RECALL, TreeIndex, build_index
from emberlake.llm.queries import nearest_neighbours
from tests.llm.corpus import table, with_clashing_columns
from tests.support import read_rows, rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results: list, points: np.ndarray, query_stride: int) -> float:
    """Validate ranks and scores, then return recall@10 against brute-force search."""
    hits = []
    for query_id in range(0, len(points), query_stride):
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in neighbours] == pytest.approx(
            [distances[r.vec_id] for r in neighbours], 1e-12
        )
        hits += [
            row.vec_id in np.argsort(distances, kind="stable")[:10]
            for row in neighbours
        ]
    return np.mean(hits)


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    rows = sorted(
        read_rows(large_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            nearest_neighbours(spark, large_sample_dir).collect(), points, 100
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_and_duplicates_are_split_into_blocks(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 4, (40, 12))[rng.integers(40, size=6000)]
    points += rng.normal(0, 1, points.shape)
    points[::3] = points[0]
    vectors = table(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    queries = vectors.filter("vec_id % 10 = 0")
    index = build_index(vectors, leaf_size=40, sample_rows=1500)
    assert index.leaf_rows.sum() == 6000 and len(index.tree.children[0]) == 8
    low_recall_probes, high_recall_probes = (
        index.calibrate(queries, 10, target) for target in (0.5, 0.98)
    )
    assert (
        low_recall_probes < high_recall_probes < np.count_nonzero(index.leaf_rows) / 4
    )
    assert (
        compute_recall(index.search(queries, 10, block_rows=64).collect(), points, 10)
        >= 0.9
    )


def test_calibration_is_independent_of_tree_training_sample(spark):
    points = np.random.default_rng(1).normal(size=(6000, 8))
    vectors = table(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    # Simulate a very large table, where every sampled vector becomes a leaf centroid.
    index = build_index(vectors, leaf_size=1, sample_rows=200)
    with patch.object(
        TreeIndex, "_exact", autospec=True, side_effect=TreeIndex._exact
    ) as exact_spy:
        num_probes = index.calibrate(vectors, 10)
    calibration_queries = exact_spy.call_args.args[1]["embedding"].to_pylist()
    assert len(calibration_queries) == 200
    assert (
        len(
            set(map(tuple, calibration_queries))
            & set(map(tuple, index.tree.centres.tolist()))
        )
        < 20
    )
    leaves, hits = index.tree.leaves_of(points), []
    for query in points[::5]:
        nearest = np.argsort(np.square(points - query).sum(axis=1))[1:11]
        hits.append(
            np.isin(
                leaves[nearest], list(islice(index.tree.best_bins(query), num_probes))
            )
        )
    assert np.mean(hits) >= TARGET_RECALL


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (1, [9, 9]), (3, [1, 1]), (2, [1, -1])]
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1, 0])]
    vectors = with_clashing_columns(table(spark, rows, VECTOR_SCHEMA))
    assert rows_of(build_index(vectors, leaf_size=1).search(vectors, 10)) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 2.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_search_returns_empty_without_neighbours_or_queries(spark, rows):
    index = build_index(table(spark, rows, VECTOR_SCHEMA))
    assert rows_of(index.search(table(spark, [(1, [1.0])], VECTOR_SCHEMA), 3)) == []
    assert rows_of(index.search(table(spark, [], VECTOR_SCHEMA), 3)) == []
