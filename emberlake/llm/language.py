"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and one logistic classifier over hashed byte n-grams predicts each
bit. Codewords differ in many bits, so the prediction tolerates a few classifier errors. Decoding is
loss-weighted, as in Escalera, Pujol and Radeva, "On the Decoding Process in Ternary
Error-Correcting Output Codes" (2010): each bit is weighted by its training accuracy per language.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    size,
    split,
    struct,
    trim,
)

from emberlake.llm import arrays
from emberlake.llm.frames import stratified_sample

UNDETERMINED = "und"
MAX_EXAMPLES = 2000
# A text is ambiguous if its top two language probabilities differ by less than this.
MIN_MARGIN = 0.1

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_SLICE_BYTES = 1 << 17
_MAX_CODE_BITS = 31
_RANDOM_CODES = 200
_EPOCHS = 2
_LEARNING_RATE = 0.5
# Excerpt lengths in words. Excerpts augment the training set so the model handles short texts.
_EXCERPT_WORDS = (2, 8)
_BIT_CLASSIFIER_SCHEMA = "bit long, languages array<string>, codes array<long>, trust array<double>, weights binary"
_ASCII_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


class _SparseVectors(NamedTuple):
    """Non-empty, L2-normalized sparse rows in CSR layout, with row offsets in `bounds`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by `weights.T`, returning one column per row of `weights`."""
        starts = self.bounds[:-1]
        sums = [
            np.add.reduceat(row.take(self.features) * self.values, starts)
            for row in weights
        ]
        return np.stack(sums, axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model with a -1/+1 codeword and bit weights per language, and a classifier per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    bit_trust: np.ndarray
    classifiers: np.ndarray

    def identify(
        self, text: Column | str = "text", min_margin: float = MIN_MARGIN
    ) -> Column:
        """Classify the full text into a struct of `lang_pred`, `score` (probability) and `ambiguous`.

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties resolve to the first language in sort order and are flagged as ambiguous.
        """

        @arrow_udf("lang_pred string, score double, ambiguous boolean")
        def identify_batch(texts: pa.Array) -> pa.Array:
            chunks = arrays.iter_text_slices(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [self._identified(texts[chunk], min_margin) for chunk in chunks]
            )

        return identify_batch(make_valid_utf8(text))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to language probabilities, with one row per text."""
        pos_weights = self.bit_trust * (self.codewords > 0)
        neg_weights = self.bit_trust * (self.codewords < 0)
        losses = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        # Two codewords differ in about half their bits, so this is the mean margin of those bits.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def _identified(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        # Column 0 is UNDETERMINED; argmax selects it only when every probability is 0.
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            probs[:, 1:-1] = self.decode(
                _vectorize_ngrams(texts).times(self.classifiers)
            )
            probs *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        ambiguous = (top_prob > 0) & (top_prob - second_prob < min_margin)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(top_prob), pa.array(ambiguous)],
            ["lang_pred", "score", "ambiguous"],
        )


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> LanguageModel:
    """Train a model on the `text` and `lang` of at most `max_examples` documents.

    The limit is split evenly across languages, and `doc_id` is used only for sampling.
    Rows with a null language or no letters are ignored, and duplicate rows count once.
    Training runs on one executor using the full texts; only the model weights are collected.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "doc_id", "lang AS stratum", "text"
    )
    sample = stratified_sample(labelled, max_examples).filter(
        col("text").rlike(r"\p{L}")
    )
    words = split(trim("text"), r"\s+")
    excerpts = [
        array_join(
            F.slice(words, pmod(F.hash("draw", lit(n)), size(words)) + 1, n), " "
        )
        for n in _EXCERPT_WORDS
    ]
    augmented = sample.select("draw", "stratum", posexplode(array("text", *excerpts)))
    examples = augmented.selectExpr(
        "draw", "pos", "string(stratum)", "make_valid_utf8(col) AS text"
    )

    def fit(training_data: pa.Table) -> pa.Table:
        return _fit_code_bits(training_data, np.random.default_rng(seed))

    bit_rows = sorted(
        examples.groupBy().applyInArrow(fit, _BIT_CLASSIFIER_SCHEMA).collect()
    )
    if not bit_rows:
        return LanguageModel((), *[np.zeros((0, 0))] * 3)
    return LanguageModel(
        tuple(bit_rows[0].languages),
        np.column_stack([row.codes for row in bit_rows]),
        np.column_stack([row.trust for row in bit_rows]),
        np.stack([np.frombuffer(row.weights, np.float32) for row in bit_rows]),
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the unmodified rows whose `text` is unambiguously in one of the model's languages."""
    predictions = docs.select(
        struct("*").alias("row"), model.identify("text", min_margin).alias("it")
    )
    is_identified = (col("it.lang_pred") != UNDETERMINED) & ~col("it.ambiguous")
    return predictions.filter(is_identified).select("row.*")


def build_codebook(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build an exhaustive codebook for few languages, otherwise the best-separated random one."""
    num_splits = max(2 ** (num_languages - 1) - 1, 1)
    if num_splits <= _MAX_CODE_BITS:
        return (
            np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None] & 1
        ) * 2 - 1
    balanced_splits = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1, _MAX_CODE_BITS
    )
    codes = (rng.permuted(balanced_splits, axis=0) for _ in range(_RANDOM_CODES))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _vectorize_ngrams(texts: pa.Array) -> _SparseVectors:
    """Encode lowercased texts as square roots of hashed byte n-gram relative frequencies."""
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.string())
    data, lengths = arrays.utf8_bytes(
        pc.binary_join_element_wise(" ", lowercased, " ", "")
    )
    data = _ASCII_LETTERS_ONLY.take(data)
    keep_mask = data != ord(" ")
    keep_mask[1:] |= data[:-1] != ord(" ")
    keep_mask[arrays.lengths_to_offsets(lengths)[:-1]] = True
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths
    )[keep_mask]
    data = data[keep_mask]

    keys, ngrams = [], data.astype(np.uint32)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        start_row_keys = row_keys[: len(ngrams)]
        hashes = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
        keys.append((start_row_keys | hashes)[start_row_keys == row_keys[n - 1 :]])
        ngrams = ngrams[:-1] << 8 | data[n:]
    keys = np.sort(np.concatenate(keys))

    run_offsets = arrays.run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    bounds = arrays.run_offsets(keys >> _FEATURE_BITS)
    totals = np.repeat(np.diff(run_offsets[bounds]).astype(np.float32), np.diff(bounds))
    features = (keys & ((1 << _FEATURE_BITS) - 1)).astype(np.intp)
    return _SparseVectors(features, np.sqrt(counts.astype(np.float32) / totals), bounds)


def _fit_code_bits(examples: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Fit each code bit and return a row with its classifier and per-language value and weight."""
    examples = examples.sort_by([("draw", "ascending"), ("pos", "ascending")])
    texts = arrays.combine_chunks(examples["text"])
    languages = pc.unique(examples["stratum"]).sort()
    labels = pc.index_in(examples["stratum"], languages).to_numpy()
    codewords = build_codebook(len(languages), rng)
    classifiers = _fit_classifiers(texts, codewords[labels] > 0, rng)

    chunks = arrays.iter_text_slices(texts, _SLICE_BYTES)
    margins = np.concatenate(
        [_vectorize_ngrams(texts[chunk]).times(classifiers) for chunk in chunks]
    )
    is_correct = margins * codewords[labels] > 0
    hits = np.stack(
        [is_correct[labels == label].sum(axis=0) + 1 for label in range(len(languages))]
    )
    return pa.table(
        {
            "bit": np.arange(len(classifiers)),
            "languages": [languages.to_pylist()] * len(classifiers),
            "codes": codewords.T.tolist(),
            "trust": (hits / hits.sum(axis=1, keepdims=True)).T.tolist(),
            "weights": [weights.tobytes() for weights in classifiers],
        }
    )


def _fit_classifiers(
    texts: pa.Array, targets: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Train one logistic classifier per column of `targets`, all in the same AdaGrad loop.

    Texts are vectorized in chunks because the vectors use several times more memory than the texts.
    """
    weights = np.zeros((1 << _FEATURE_BITS, targets.shape[1]), np.float32)
    grad_sq_sums = np.full_like(weights, 1e-2)
    for _ in range(_EPOCHS):
        order = rng.permutation(len(targets))
        shuffled = texts.take(order)
        for chunk in arrays.iter_text_slices(shuffled, _SLICE_BYTES):
            vectors = _vectorize_ngrams(shuffled[chunk])
            for (start, end), target in zip(
                pairwise(vectors.bounds), targets[order[chunk]]
            ):
                features = vectors.features[start:end]
                values = vectors.values[start:end]
                active_weights = weights[features]
                gradient = np.outer(
                    values, arrays.sigmoid(values @ active_weights) - target
                )
                grad_sq_sums[features] = active_sq_sums = (
                    grad_sq_sums[features] + gradient**2
                )
                weights[features] = (
                    active_weights - _LEARNING_RATE * gradient / np.sqrt(active_sq_sums)
                )
    return np.ascontiguousarray(weights.T)
