"""Convert each text to a sorted set of 64-bit shingle hashes, packed into one binary value."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from emberlake.llm import arrays

_SUMMARY_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "probes": pa.binary()}
)


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the packed hashes of the text's distinct n-grams of `shingle_size` words.

    A shorter text produces a single shingle, and a text with no words produces none.
    """

    @arrow_udf("binary")
    def pack_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.tobytes()
                for shingles in _iter_shingle_sets(texts, shingle_size)
            ],
            pa.binary(),
        )

    return pack_shingle_sets(text)


def set_summary(text: Column | str, shingle_size: int, probe_fraction: float) -> Column:
    """Return a struct of the shingle set's size (`n_shingles`), 128-bit `digest` and `probes`.

    Probes are the shingles in the lowest `probe_fraction` of the hash range. The sampling is
    consistent: a shingle is sampled either in every text that contains it or in none.
    """
    max_probe_hash = min(int((probe_fraction - 0.5) * 2**64), 2**63 - 1)

    def summarize_set(shingles: np.ndarray) -> tuple[int, bytes, bytes]:
        probes = shingles[: shingles.searchsorted(max_probe_hash, "right")]
        return len(shingles), xxhash.xxh3_128_digest(shingles), probes.tobytes()

    @arrow_udf("n_shingles long, digest binary, probes binary")
    def summarize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                summarize_set(shingles)
                for shingles in _iter_shingle_sets(texts, shingle_size)
            ],
            _SUMMARY_TYPE,
        )

    return summarize_batch(text)


def _iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    for chunk in arrays.iter_text_slices(texts):
        words = arrays.split_words(texts[chunk])
        hashes = arrays.mix64(arrays.ngram_hashes(words, shingle_size)).view(np.int64)
        word_counts = np.bincount(words.owners, minlength=chunk.stop - chunk.start)
        for start, end in pairwise(arrays.lengths_to_offsets(word_counts).tolist()):
            sorted_hashes = np.sort(
                hashes[start : max(end - shingle_size + 1, min(start + 1, end))]
            )
            yield sorted_hashes[arrays.run_offsets(sorted_hashes)[:-1]]
