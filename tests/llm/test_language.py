import zlib
from random import Random

import numpy as np
import pytest

from emberlake.llm.language import (
    LanguageModel,
    build_codebook,
    fit_language_model,
    filter_identified,
)
from emberlake.llm.queries import language_predictions
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import read_rows, rows_of


@pytest.fixture(scope="module")
def training_rows():
    rng = Random(6)
    return [
        (n, random_text(rng, 40, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_language_model(
        with_clashing_columns(table(spark, training_rows + make_edge_case_documents()))
    )


def predict_languages(spark, model, texts, **options) -> list:
    docs = table(spark, list(enumerate(texts)))
    return [
        prediction
        for _, prediction in rows_of(docs.select("doc_id", model.identify(**options)))
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = language_predictions(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert np.mean([row.ambiguous for row in rows]) < 0.01


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decode_corrects_bit_errors(languages):
    rng = np.random.default_rng(0)
    codebook = build_codebook(languages, rng)
    min_distance = min(
        (a != b).sum() for n, a in enumerate(codebook) for b in codebook[:n]
    )
    assert min_distance >= 4
    margins = 3.0 * codebook
    for row in margins:
        row[rng.choice(len(row), (min_distance - 1) // 2, replace=False)] *= -1
    model = LanguageModel(
        (), codebook, np.full(codebook.shape, 1 / codebook.shape[1]), np.zeros(0)
    )
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits_per_language():
    codebook = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    uniform_model = LanguageModel((), codebook, np.full((2, 2), 0.5), np.zeros(0))
    weighted_model = LanguageModel(
        (), codebook, np.array([[0.9, 0.1], [0.5, 0.5]]), np.zeros(0)
    )
    assert (
        uniform_model.decode(margins).argmax(),
        weighted_model.decode(margins).argmax(),
    ) == (1, 0)


def test_prediction_uses_full_text(spark, model):
    rng = Random(7)
    text = (
        f"{random_text(rng, 3000, 'south')} {random_text(rng, 50_000, 'east').upper()}"
    )
    assert predict_languages(spark, model, [text])[0].lang_pred == "east"


def test_mixed_language_text_is_ambiguous_near_even_split(spark, model):
    rng = Random(8)
    mixed_texts = [
        f"{random_text(rng, 10 * n)} {random_text(rng, 1000 - 10 * n, 'south')}"
        for n in range(101)
    ]
    predictions = predict_languages(spark, model, mixed_texts, min_margin=0.5)
    ambiguous_percents = [
        percent
        for percent, prediction in enumerate(predictions)
        if prediction.ambiguous
    ]
    assert (
        ambiguous_percents
        and 15 < min(ambiguous_percents)
        and max(ambiguous_percents) < 85
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    assert set(predict_languages(spark, model, [None, "", " \n", "12 – 34 ½ 🙂"])) == {
        ("und", 0.0, False)
    }
    docs = with_clashing_columns(table(spark, make_edge_case_documents()))
    identified_df = filter_identified(docs, model)
    assert identified_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows_of(identified_df, "doc_id")] == [
        None,
        -7,
        9004,
        9005,
        9005,
        9006,
        9006,
    ]


def test_handles_zero_or_one_training_language(spark):
    empty_model = fit_language_model(table(spark, []))
    assert predict_languages(spark, empty_model, ["abc"]) == [("und", 0.0, False)]
    single_language_model = fit_language_model(table(spark, [(1, "abc def", "only")]))
    assert predict_languages(spark, single_language_model, ["xyz"]) == [
        ("only", 1.0, False)
    ]
    assert predict_languages(spark, single_language_model, []) == []


def test_model_is_independent_of_partitioning(spark, training_rows):
    docs = table(spark, training_rows)
    first, second = (
        fit_language_model(docs.repartition(n), max_examples=30) for n in (1, 5)
    )
    assert np.array_equal(first.classifiers, second.classifiers)
