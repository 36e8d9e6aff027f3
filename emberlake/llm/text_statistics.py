"""Language-agnostic statistics computed over the full text of a document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from emberlake.llm import arrays

STATISTICS = (
    "log_words",
    "log_word_length",
    "short_word_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "line_break_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "repeated_line_share",
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 5
_LETTER, _SPACE, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _LINE_BREAK = _CLASSES = (
    range(7)
)


def _byte_class(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return _LETTER
    if character.isalnum():
        return _CAPITAL if character.isupper() else _DIGIT
    if character in " \t\r\n":
        return _LINE_BREAK if character == "\n" else _SPACE
    return _PUNCTUATION if character in ".,;:?!'\"()-" else _SYMBOL


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint8)


def text_statistics(text: Column | str) -> Column:
    """Return an array of values in STATISTICS order. All values are 0 for null or empty text."""

    @arrow_udf("array<float>")
    def compute_batch(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [
                _compute_statistics(texts[chunk])
                for chunk in arrays.iter_text_slices(texts)
            ]
        )
        return arrays.to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * len(STATISTICS)
        )

    return compute_batch(text)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    num_texts = len(texts)
    data, sizes = arrays.utf8_bytes(texts)
    bin_indices = np.repeat(
        np.arange(num_texts) * len(_CLASSES), sizes
    ) + _BYTE_CLASSES.take(data)
    class_counts = np.bincount(
        bin_indices, minlength=num_texts * len(_CLASSES)
    ).reshape(num_texts, -1)
    byte_shares = class_counts / np.maximum(sizes, 1)[:, None]

    words = arrays.split_words(texts)
    lines = arrays.split_lines(texts)
    word_counts = np.bincount(words.owners, minlength=num_texts)

    def average_per_word(row_indices: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, amounts, num_texts) / np.maximum(word_counts, 1)

    top_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_repeats, *_count_repeated_hashes(words.owners, words.hashes))
    is_adjacent_repeat = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    bigram_hashes, phrase_hashes = (
        arrays.ngram_hashes(words, width) for width in (2, _PHRASE_WORDS)
    )
    repeated_lines = np.bincount(
        *_count_repeated_hashes(lines.owners, lines.hashes), num_texts
    )
    line_counts = np.bincount(lines.owners, minlength=num_texts)
    values = {
        "log_words": np.log1p(word_counts),
        "log_word_length": np.log1p(average_per_word(words.owners, words.lengths)),
        "short_word_share": average_per_word(
            words.owners, words.lengths <= _SHORT_WORD_BYTES
        ),
        "capital_share": byte_shares[:, _CAPITAL],
        "digit_share": byte_shares[:, _DIGIT],
        "punctuation_share": byte_shares[:, _PUNCTUATION],
        "symbol_share": byte_shares[:, _SYMBOL],
        "line_break_share": byte_shares[:, _LINE_BREAK],
        "top_word_share": top_word_repeats / np.maximum(word_counts, 1),
        "stutter_share": average_per_word(words.owners[1:], is_adjacent_repeat),
        "repeated_pair_share": average_per_word(
            *_count_repeated_hashes(words.owners, bigram_hashes)
        ),
        "repeated_phrase_share": average_per_word(
            *_count_repeated_hashes(words.owners, phrase_hashes)
        ),
        "repeated_line_share": repeated_lines / np.maximum(line_counts, 1),
    }
    return np.stack([values[name] for name in STATISTICS], axis=1).astype(np.float32)


def _count_repeated_hashes(
    row_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and repeat count (occurrences minus one) of each distinct hash per text."""
    keys = np.sort(row_indices.astype(np.uint64) << 48 | hashes >> 16)
    offsets = arrays.run_offsets(keys)
    return (keys[offsets[:-1]] >> 48).astype(np.intp), np.diff(offsets) - 1
