"""Vectorized helpers for processing Arrow batches within a Spark task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
# Added to each row's size so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size exceeds `limit` by at most the last row."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `limit` bytes, to bound the memory used by per-byte operations."""
    return iter_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, limit
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the byte length of each text, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    lists = combine_chunks(lists)
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().to_numpy(),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_int64(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack int64 lists into binary values, which Spark transfers as opaque bytes."""
    byte_offsets = (8 * offsets).astype(np.int32)
    data = np.ascontiguousarray(values, np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_int64(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened int64 values of a packed column and the value count of each row."""
    data, lengths = utf8_bytes(combine_chunks(column))
    return np.require(data.view(np.int64), requirements=["ALIGNED"]), lengths // 8


class HashedSegments(NamedTuple):
    """Hash, byte length and source row index of each word or line in a batch of texts, in order."""

    hashes: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> HashedSegments:
    """Lowercase ASCII letters, split on ASCII whitespace, and hash each word."""
    return _hash_segments(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    )


def split_lines(texts: pa.Array) -> HashedSegments:
    """Split texts into lines and hash each non-empty line."""
    return _hash_segments(pc.split_pattern(texts.fill_null(""), "\n"))


def _hash_segments(lists: pa.Array) -> HashedSegments:
    encoded = lists.flatten().cast(pa.large_binary()).dictionary_encode()
    dictionary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, dictionary), np.uint64, len(dictionary)
    )
    codes = encoded.indices.to_numpy()
    lengths = pc.binary_length(encoded.dictionary).to_numpy()[codes]
    is_nonempty = lengths > 0
    row_indices = pc.list_parent_indices(lists).to_numpy()
    return HashedSegments(
        hashes[codes[is_nonempty]], lengths[is_nonempty], row_indices[is_nonempty]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(words: HashedSegments, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams are truncated at the end of their text."""
    hashes = words.hashes.copy()
    for shift in range(1, ngram_size):
        extended = mix64(hashes[:-shift]) + words.hashes[shift:]
        np.copyto(
            hashes[:-shift],
            extended,
            where=words.owners[:-shift] == words.owners[shift:],
        )
    return hashes


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
