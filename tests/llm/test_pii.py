"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
from itertools import islice

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.llm.pii import boosting, candidates
from emberlake.llm.pii.planted import sample_context_words, generate_synthetic_examples
from emberlake.llm.pii.redaction import fit_span_model, redact_documents
from emberlake.llm.pii.strict import Span, find_strict_spans
from emberlake.llm.queries import personal_data_spans
from tests.llm.corpus import make_edge_case_documents, table, with_clashing_columns
from tests.support import sort_rows, read_rows, rows_of

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = (
    *"a@._+- ()é🙂0",
    "a@b.c",
    "1.",
    "255.",
    "256",
    "4242 ",
    "+1 ",
    "0000",
    " at ",
    " dot ",
)


def find_reference_spans(text: str) -> list[Span]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        Span(kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return fit_span_model(
        generate_synthetic_examples(
            "the fire crew was at a house near our station".split()
        )
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    assert find_strict_spans(text) == find_reference_spans(text)
    if find_strict_spans(text) or list(candidates.find_candidates(text)):
        assert pc.match_substring_regex(text, candidates.PREFILTER_PATTERN).as_py()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.5) != (features[:, 1] > 0.3)
    trees = boosting.fit_trees(features[:1500], labels[:1500])
    assert (
        np.mean(
            (boosting.predict_probabilities(trees, features[1500:]) > 0.5)
            == labels[1500:]
        )
        > 0.95
    )


def test_precision_and_recall_on_unseen_examples(model):
    texts, expected = zip(
        *islice(generate_synthetic_examples(["other", "words", "über"], seed=1), 2000)
    )
    predicted = [
        {finding.span for finding in findings} for findings in model.search(list(texts))
    ]
    true_positives = sum(
        len(spans & set(true_spans)) for spans, true_spans in zip(predicted, expected)
    )
    assert true_positives >= 0.95 * sum(
        map(len, expected)
    ) and true_positives >= 0.92 * sum(map(len, predicted))


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "write to kim [at] example [dot] org today",
            [("email", "kim [at] example [dot] org")],
        ),
        ("or call (415) 555-0134 after noon", [("phone", "(415) 555-0134")]),
        ("paid with 4242.4242.4242.4242 once", [("card", "4242.4242.4242.4242")]),
        ("from 2001:db8::8a2e:7 it came", [("ip", "2001:db8::8a2e:7")]),
        ("the SSN is 987-65-4320.", [("national_id", "987-65-4320")]),
        (f'token = "{"0123456789abcdef" * 2}"', [("secret", "0123456789abcdef" * 2)]),
        (
            "+1 (415) 555-0134 192.0.2.17",
            [("phone", "+1 (415) 555-0134"), ("ip", "192.0.2.17")],
        ),
        (f"commit {'0123456789abcdef' * 2} of 2024-05-17 12:30:05", []),
        ("order 1234567890123456 cost 1 250 000, see ISBN 978-3-161-48410-1", []),
    ],
)
def test_detects_pii_from_format_and_context(model, text, expected):
    (findings,) = model.search([text])
    assert [
        (span.kind, text[span.start : span.end]) for span, _, _ in findings
    ] == expected


def test_redaction_handles_edge_case_and_adversarial_rows(spark, model):
    long_runs = " ".join(fragment * 300_000 for fragment in ("a", "7", "a.", "@", "+"))
    rows = [
        (1, "🙂 kim@example.org, 192.0.2.1"),
        (2, f"{long_runs} end kim@example.org"),
    ]
    redacted_df = redact_documents(
        with_clashing_columns(table(spark, rows + make_edge_case_documents())), model
    )
    expected = [(1, "🙂 <EMAIL>, <IP>"), (2, f"{long_runs} end <EMAIL>")]
    expected += [row[:2] for row in make_edge_case_documents()]
    assert rows_of(redacted_df, "doc_id", "text") == sort_rows(expected)
    assert redacted_df.filter("doc_id = 1").first().redactions[0] == (
        "email",
        2,
        17,
        1.0,
        True,
    )


def test_falls_back_to_strict_patterns_without_training_data(spark):
    assert sample_context_words(table(spark, [(None, None), (1, "")])) == []
    strict_only_model = fit_span_model([])
    assert redact_documents(table(spark, []), strict_only_model).count() == 0
    (findings,) = strict_only_model.search(["(415) 555-0134 or kim@example.org"])
    assert [finding.span.kind for finding in findings] == ["email"]


def test_sample_includes_all_strict_spans_and_leaves_clean_texts_unflagged(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        reference_spans = sorted(find_reference_spans(text), key=Span.order)
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{k}"] == sum(span.kind == k for span in reference_spans)
            for k in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            reference_spans or re.search(r'(?i)[0-9]{16}|token = "|555-', text)
        )
