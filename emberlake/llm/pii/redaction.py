"""PII span detection and redaction in a single pass over the texts, without a shuffle."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from emberlake.llm.pii import boosting, candidates
from emberlake.llm.pii.strict import PII_KINDS, Span, find_strict_spans

MAX_EXAMPLES = 6000
TARGET_PRECISION = 0.98

_CALIBRATION_INTERVAL = 4
# Candidates scoring below this are always rejected, regardless of calibration.
_MIN_THRESHOLD = 0.3
_SCORING_BATCH_SIZE = 20_000
_FINDINGS_DDL = "array<struct<kind: string, start: long, end: long, score: double, strict: boolean>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "strict": pa.bool_(),
    }
)


class Finding(NamedTuple):
    """A span to redact. Strict (rule-based) matches have a score of 1."""

    span: Span
    score: float
    strict: bool


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree classifier for candidate spans, with a redaction threshold per PII kind."""

    trees: list[boosting.Tree]
    thresholds: dict[str, float]

    def find(self, text: Column | str = "text") -> Column:
        """Return an array of `kind, start, end, score, strict` structs for the PII in the full text.

        Offsets are in code points and end-exclusive. Spans are sorted by start, then by PII_KINDS
        order. Strict spans are always included. When candidates overlap, the highest-scoring one is
        kept, with ties going to the longer span. Null or empty text yields no spans.
        """

        @arrow_udf(_FINDINGS_DDL)
        def find_in_batch(texts: pa.Array) -> pa.Array:
            rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, candidates.PREFILTER_PATTERN)
            )
            results = [[] for _ in range(len(texts))]
            for row, findings in zip(
                rows.to_pylist(), self.search(texts.take(rows).to_pylist())
            ):
                results[row] = [
                    (*span, score, strict) for span, score, strict in findings
                ]
            return pa.array(results, pa.list_(_FINDING_ARROW_TYPE))

        return find_in_batch(make_valid_utf8(text))

    def search(self, texts: list[str]) -> list[list[Finding]]:
        """Return the findings for each text in a batch, as described in `find`."""
        candidate_spans = (
            (row, s)
            for row, text in enumerate(texts)
            for s in candidates.find_candidates(text)
        )
        accepted: list[list[Finding]] = [[] for _ in texts]
        for batch in batched(candidate_spans, _SCORING_BATCH_SIZE):
            features = np.array(
                [candidates.extract_features(texts[row], span) for row, span in batch],
                float,
            )
            for (row, span), score in zip(
                batch, boosting.predict_probabilities(self.trees, features)
            ):
                if score >= self.thresholds[span.kind]:
                    accepted[row].append(Finding(span, float(score), False))
        return [
            _select_findings(text, findings) for text, findings in zip(texts, accepted)
        ]


def fit_span_model(
    examples: Iterable[tuple[str, list[Span]]],
    max_examples: int = MAX_EXAMPLES,
    target_precision: float = TARGET_PRECISION,
) -> SpanModel:
    """Train on up to `max_examples` texts, each labelled with all of its PII spans.

    A quarter of the examples is held out to calibrate the lowest threshold per kind that meets the
    target precision. Kinds that never meet it, or have no examples, fall back to the strict
    formats only.
    """
    features, labels, kinds, is_calibration = [], [], [], []
    for index, (text, true_spans) in enumerate(islice(examples, max_examples)):
        for span in candidates.find_candidates(text):
            features.append(candidates.extract_features(text, span))
            labels.append(span in true_spans)
            kinds.append(span.kind)
            is_calibration.append(
                index % _CALIBRATION_INTERVAL == _CALIBRATION_INTERVAL - 1
            )
    if all(is_calibration):
        return SpanModel([], dict.fromkeys(PII_KINDS, np.inf))
    features, labels, kinds, is_calibration = map(
        np.array, (features, labels, kinds, is_calibration)
    )
    trees = boosting.fit_trees(
        features[~is_calibration].astype(float), labels[~is_calibration]
    )
    scores = boosting.predict_probabilities(trees, features)
    kind_masks = {kind: is_calibration & (kinds == kind) for kind in PII_KINDS}
    return SpanModel(
        trees,
        {
            kind: _calibrate_threshold(scores[mask], labels[mask], target_precision)
            for kind, mask in kind_masks.items()
        },
    )


def redact_documents(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in `text` with placeholders such as <EMAIL> and list the spans in `redactions`.

    Overlapping spans share the first span's placeholder. Null text stays null. All rows, including
    duplicates, keep their other columns, except that an existing `redactions` is overwritten.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        has_spans = pc.greater(span_lists.value_lengths(), 0)
        pairs = zip(
            texts.filter(has_spans).to_pylist(),
            span_lists.filter(has_spans).to_pylist(),
        )
        redacted = pa.array(
            [_redact_text(text, spans) for text, spans in pairs], texts.type
        )
        return pc.replace_with_mask(texts, has_spans, redacted)

    annotated = docs.withColumn("redactions", model.find("text"))
    return annotated.withColumn(
        "text", redact_batch(make_valid_utf8("text"), "redactions")
    )


def _calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the midpoint of the lowest score meeting the target precision and the next lower one."""
    negated_scores, score_indices = np.unique(-scores, return_inverse=True)
    precisions = (
        np.bincount(score_indices, labels).cumsum()
        / np.bincount(score_indices).cumsum()
    )
    passing_indices = np.flatnonzero(precisions >= target_precision)
    if not len(passing_indices):
        return np.inf
    lowest, next_below = np.append(-negated_scores, 0)[passing_indices[-1] :][:2]
    return max(float(lowest + next_below) / 2, _MIN_THRESHOLD)


def _select_findings(text: str, accepted: list[Finding]) -> list[Finding]:
    """Return the strict spans plus the best non-overlapping candidates they don't fully cover."""
    selected = [Finding(span, 1.0, True) for span in find_strict_spans(text)]
    strict_mask, candidate_mask = np.zeros((2, len(text)), bool)
    for span, _, _ in selected:
        strict_mask[span.start : span.end] = True
    for finding in sorted(
        accepted, key=lambda f: (-f.score, f.span.start - f.span.end, f.span)
    ):
        span_slice = slice(finding.span.start, finding.span.end)
        if not candidate_mask[span_slice].any():
            candidate_mask[span_slice] = True
            if not strict_mask[span_slice].all():
                selected.append(finding)
    return sorted(selected, key=lambda finding: finding.span.order())


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"<{span['kind'].upper()}>"]
        offset = max(offset, span["end"])
    return "".join(parts) + text[offset:]
