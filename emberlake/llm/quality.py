"""A positive-unlabelled (PU) quality classifier trained on trusted documents and unlabelled text.

The corpus mixes good and bad text, so the negative-class loss is the loss on the whole corpus minus
the positive-class contribution, estimated from the trusted documents. The difference is clamped at
zero, as in Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
The class prior is estimated as in Garg et al., "Mixture Proportion Estimation and PU Learning"
(2021). Texts are read once; every later step is a pass over the statistics of all documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
)

from emberlake.llm import arrays
from emberlake.llm.text_statistics import STATISTICS, text_statistics
from emberlake.storage.scratch import materialize

_NUM_FEATURES = 1 + 2 * len(STATISTICS)
_SCORE_BINS = 256
_MIN_STDDEV = 0.01
_PRIOR_RANGE = (0.01, 0.99)
_L2_PENALTY = 1e-4
_MAX_PASSES = 40
_RISK_TOLERANCE = 1e-4
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class FeatureScaler:
    """The mean and standard deviation of each statistic over the trusted documents."""

    means: np.ndarray
    spreads: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return an intercept, then each z-score's log-scaled excess above 1 and below -1."""
        z_scores = (statistics - self.means) / self.spreads
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0)
        return np.hstack([np.ones((len(statistics), 1)), np.log1p(excess)])


@dataclass(frozen=True)
class QualityModel:
    """A logistic model and its `prior`, the estimated fraction of good text in the training corpus."""

    norms: FeatureScaler
    weights: np.ndarray
    prior: float

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is good from its `text_statistics`; 0 if it has no words."""

        @arrow_udf("double")
        def score_batch(stats_array: pa.Array) -> pa.Array:
            matrix = _to_matrix(stats_array)
            probabilities = arrays.sigmoid(
                (self.norms.features(matrix) * self.weights).sum(axis=1)
            )
            return pa.array(
                probabilities * (matrix[:, STATISTICS.index("log_words")] > 0)
            )

        return score_batch(statistics)


class ScoredCorpus(NamedTuple):
    """The fitted model, reusable on new text, and `doc_id, score` for each training row."""

    model: QualityModel
    scores: DataFrame


def score_quality(docs: DataFrame, trusted: DataFrame) -> ScoredCorpus:
    """Train a classifier with the `trusted` documents as positives and score every document.

    `docs` needs `doc_id` and `text`, and `trusted` needs `doc_id`; other columns are ignored. All
    rows of `docs`, including duplicates, form the unlabelled set. Identical texts get the same
    score, and null or blank texts score 0. Null, duplicate and unmatched trusted ids are ignored;
    if no trusted ids remain, every non-blank text scores 0.5. Empty input yields no scores.
    """
    trusted_flags = trusted.select("doc_id").distinct().withColumn("trusted", lit(True))
    doc_stats = docs.select("doc_id", text_statistics("text").alias("statistics"))
    doc_stats = materialize(
        doc_stats.join(trusted_flags, "doc_id", "left").fillna(False, "trusted")
    )
    model = fit_quality_model(doc_stats)
    return ScoredCorpus(
        model, doc_stats.select("doc_id", model.score("statistics").alias("score"))
    )


def fit_quality_model(doc_stats: DataFrame) -> QualityModel:
    """Fit on materialized `statistics` and `trusted` columns. Tasks return only fixed-size sums."""
    num_rows, num_positives = doc_stats.agg(count("*"), count_if("trusted")).first()
    if not num_positives:
        default_scaler = FeatureScaler(
            np.zeros(len(STATISTICS)), np.ones(len(STATISTICS))
        )
        return QualityModel(default_scaler, np.zeros(_NUM_FEATURES), 0.5)
    num_partitions = max(
        doc_stats.sparkSession.sparkContext.defaultParallelism,
        num_rows // _ROWS_PER_TASK,
    )
    corpus = _TrainingCorpus(
        doc_stats.coalesce(num_partitions),
        _fit_scaler(doc_stats),
        num_rows,
        num_positives,
    )
    prior = _estimate_prior(corpus)
    # Round off floating-point noise from the order of partial sums, so that reruns are reproducible.
    return QualityModel(corpus.norms, _minimise_risk(corpus, prior).round(6), prior)


def _to_matrix(stats_array: pa.Array) -> np.ndarray:
    return arrays.flatten_lists(stats_array)[0].reshape(-1, len(STATISTICS))


def _fit_scaler(doc_stats: DataFrame) -> FeatureScaler:
    columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    moments = (array(*map(moment, columns)) for moment in (avg, stddev_pop))
    means, stddevs = np.round(doc_stats.filter("trusted").agg(*moments).first(), 6)
    return FeatureScaler(means, np.maximum(stddevs, _MIN_STDDEV))


@dataclass(frozen=True)
class _TrainingCorpus:
    measured: DataFrame
    norms: FeatureScaler
    rows: int
    positives: int

    def means(
        self, sum_fn: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate feature rows with `sum_fn` and return the means over trusted and all documents."""
        scaler = self.norms

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.tile(sum_fn(np.zeros((0, _NUM_FEATURES))), 2).astype(float)
            for batch in batches:
                features = scaler.features(_to_matrix(batch["statistics"]))
                is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
                sums += np.concatenate([sum_fn(features[is_trusted]), sum_fn(features)])
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

        partial_sums = self.measured.select("statistics", "trusted").mapInArrow(
            sum_partition, "place long, value double"
        )
        sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value"))
        parallelism = sums.sparkSession.sparkContext.defaultParallelism
        values = (
            sums.coalesce(parallelism).toArrow().sort_by("place")["value"].to_numpy()
        )
        trusted_sums, corpus_sums = np.split(values, 2)
        return trusted_sums / self.positives, corpus_sums / self.rows


def _estimate_prior(corpus: _TrainingCorpus) -> float:
    """Estimate the class prior as the ratio of the corpus and trusted fractions above a score cutoff.

    This assumes that only good text scores above the cutoff, which is chosen to minimise the
    ratio's upper confidence bound.
    """
    trusted_gram, corpus_gram = corpus.means(
        lambda features: (features.T @ features).ravel()
    )
    trusted_gram = trusted_gram.reshape(_NUM_FEATURES, -1)
    corpus_gram = corpus_gram.reshape(_NUM_FEATURES, -1)
    # Fit a least-squares discriminant with target 1 for trusted documents and -1 for the corpus.
    ridge = np.eye(_NUM_FEATURES) * (_L2_PENALTY + _NUM_FEATURES / corpus.positives)
    direction = np.linalg.solve(
        trusted_gram + corpus_gram + ridge, trusted_gram[0] - corpus_gram[0]
    )

    def compute_histogram(features: np.ndarray) -> np.ndarray:
        return np.histogram(np.clip(features @ direction, -1, 1), _SCORE_BINS, (-1, 1))[
            0
        ]

    trusted_tail, corpus_tail = (
        np.cumsum(bins[::-1]) for bins in corpus.means(compute_histogram)
    )
    trusted_tail, corpus_tail = (
        trusted_tail[trusted_tail > 0],
        corpus_tail[trusted_tail > 0],
    )
    error_margin = corpus.positives**-0.5 + corpus.rows**-0.5
    cutoff = np.argmin((corpus_tail + error_margin) / trusted_tail)
    return float(np.clip(corpus_tail[cutoff] / trusted_tail[cutoff], *_PRIOR_RANGE))


class _RiskExpansion(NamedTuple):
    """A second-order Taylor expansion of a risk: its value, gradient and Hessian at given weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def after(self, step: np.ndarray) -> float:
        return self.value + step @ self.gradient + step @ self.hessian @ step / 2


def _compute_risks(
    corpus: _TrainingCorpus, prior: float, weights: np.ndarray
) -> list[_RiskExpansion]:
    """Return the unbiased risk and its positive-class term. The non-negative risk is their maximum."""

    def sum_losses(features: np.ndarray) -> np.ndarray:
        margins = features @ weights
        probabilities = arrays.sigmoid(margins)
        hessian = (
            (features.T * (probabilities * (1 - probabilities))) @ features
        ).ravel()
        positive_terms = [
            [np.logaddexp(0, -margins).sum()],
            (probabilities - 1) @ features,
            hessian,
        ]
        negative_terms = [
            [np.logaddexp(0, margins).sum()],
            probabilities @ features,
            hessian,
        ]
        return np.concatenate([*positive_terms, *negative_terms])

    trusted_losses, corpus_losses = corpus.means(sum_losses)
    (trusted_pos_loss, trusted_neg_loss), (_, corpus_neg_loss) = np.split(
        trusted_losses, 2
    ), np.split(corpus_losses, 2)
    # A small trusted set gives noisy estimates, so regularise the weights more strongly.
    ridge = np.diag(
        [_L2_PENALTY] + [_L2_PENALTY + 1 / corpus.positives] * (_NUM_FEATURES - 1)
    )
    penalty = np.concatenate(
        [[weights @ ridge @ weights / 2], ridge @ weights, ridge.ravel()]
    )
    positive_risk = prior * trusted_pos_loss + penalty
    negative_risk = corpus_neg_loss - prior * trusted_neg_loss
    return [
        _RiskExpansion(
            risk[0],
            risk[1 : _NUM_FEATURES + 1],
            risk[_NUM_FEATURES + 1 :].reshape(_NUM_FEATURES, -1),
        )
        for risk in (positive_risk + negative_risk, positive_risk)
    ]


def _newton_step(
    unbiased_risk: _RiskExpansion, positive_risk: _RiskExpansion
) -> np.ndarray:
    """Find the step minimising the maximum of two convex risks by bisecting on their mixing weight."""
    low, high = 0.0, 1.0
    for _ in range(30):
        alpha = (low + high) / 2
        step = -np.linalg.solve(
            alpha * unbiased_risk.hessian + (1 - alpha) * positive_risk.hessian,
            alpha * unbiased_risk.gradient + (1 - alpha) * positive_risk.gradient,
        )
        low, high = (
            (alpha, high)
            if unbiased_risk.after(step) > positive_risk.after(step)
            else (low, alpha)
        )
    return step


def _minimise_risk(corpus: _TrainingCorpus, prior: float) -> np.ndarray:
    """Run damped Newton steps, one corpus pass each, until the expected gain is below tolerance."""
    weights = np.zeros(_NUM_FEATURES)
    risks, damping = _compute_risks(corpus, prior, weights), 1.0
    for _ in range(_MAX_PASSES):
        current_risk, step = max(risk.value for risk in risks), damping * _newton_step(
            *risks
        )
        if current_risk - max(risk.after(step) for risk in risks) < _RISK_TOLERANCE:
            return weights
        trial_risks = _compute_risks(corpus, prior, weights + step)
        if max(risk.value for risk in trial_risks) < current_risk:
            weights, risks, damping = weights + step, trial_risks, 1.0
        else:
            damping /= 2
    raise RuntimeError(f"the quality model did not converge in {_MAX_PASSES} passes")
