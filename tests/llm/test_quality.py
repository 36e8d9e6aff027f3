from random import Random

import numpy as np
import pytest

from emberlake.llm.quality import score_quality
from emberlake.llm.queries import quality_scores
from emberlake.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import (
    make_edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
    random_words,
)
from tests.support import read_rows, rows_of


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = quality_scores(spark, sample_dir).collect()
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


@pytest.mark.parametrize("good", [450, 1200])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark, good):
    rng = Random(good)

    # Deliberately corrupted text: all caps, symbol noise or a repeated phrase.
    def make_low_quality_text(kind: int) -> str:
        words = random_words(rng, rng.randint(40, 200))
        return (" ".join(words).upper(), " ## ".join(words), " ".join(words[:4] * 20))[
            kind
        ]

    texts = [random_text(rng, rng.randint(40, 200)) for _ in range(good)]
    texts += [make_low_quality_text(n % 3) for n in range(1500 - good)]
    trusted_df = table(spark, [(n,) for n in range(0, good, 2)])
    model, scores = score_quality(table(spark, list(enumerate(texts))), trusted_df)
    assert model.prior == pytest.approx(good / 1500, abs=0.04)
    assert (
        np.mean(
            [(score >= 0.5) == (doc_id < good) for doc_id, score in scores.collect()]
        )
        > 0.98
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs = table(spark, [(1, "Go go #1 home.\nGo go #1 home."), (2, None)])
    (_, stats), (_, null_text_stats) = sorted(
        docs.select("doc_id", text_statistics("text")).collect()
    )
    expected = [
        np.log(9),
        np.log(3.75),
        6 / 8,
        *[2 / 29] * 4,
        1 / 29,
        3 / 8,
        2 / 8,
        3 / 8,
        0,
        1 / 2,
    ]
    assert stats == pytest.approx(expected) and null_text_stats == [0] * len(STATISTICS)


def test_scores_all_edge_case_rows(spark):
    docs = with_clashing_columns(table(spark, make_edge_case_documents()))
    trusted_df = with_clashing_columns(
        table(spark, [(9005,), (9005,), (9006,), (None,), (1,)])
    )
    scores = rows_of(score_quality(docs, trusted_df).scores)
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {score for doc_id, score in scores if doc_id in (9000, 9001, 9002)} == {0}
    assert len({score for doc_id, score in scores if doc_id == 9005}) == 1


def test_returns_neutral_score_without_training_data(spark):
    empty_df = table(spark, [])
    assert rows_of(
        score_quality(table(spark, [(1, "some text")]), empty_df).scores
    ) == [(1, 0.5)]
    assert rows_of(score_quality(empty_df, empty_df).scores) == []
