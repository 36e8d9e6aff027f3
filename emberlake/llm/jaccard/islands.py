"""Partition shingle sets into candidate components (islands) with no matches between them.

Unrelated texts share no shingles, so they are at distance 1 from each other and from every pivot.
The triangle inequality then prunes nothing, and Voronoi windows would replicate each text to every
region. Shingle document frequencies separate these texts up front without losing any matches.

Shingles are shuffled as packed arrays, one row per source block and hash bucket (`route`). Counts
are aggregated map-side, so even a very frequent shingle is sent only once per source block.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, xxhash64

from emberlake.llm import arrays
from emberlake.llm.frames import lookup
from emberlake.operators.graphs import connected_components
from emberlake.storage.scratch import ScratchSpace

_SHINGLES_PER_TASK = 2_000_000
_SHINGLE_COUNTS_SCHEMA = "route long, shingles binary, holders binary, anchors binary"


def count_unshared_shingles(sets: DataFrame, total_shingles: int) -> DataFrame:
    """Count each document's shingles that occur in no other row.

    Returns `doc_id` and the count as `private`, omitting documents whose count is zero.
    """
    num_buckets = _get_bucket_count(sets, total_shingles)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_text_slices(
                batch["shingles"], 8 * _SHINGLES_PER_TASK
            ):
                yield from _count_shingles(
                    pa.table(batch[chunk]), num_buckets
                ).to_batches()

    def count_unshared_in_bucket(partial_counts: pa.Table) -> pa.Table:
        doc_freqs, min_doc_ids = _aggregate_counts(*_unpack_counts(partial_counts))
        doc_ids, counts = np.unique(min_doc_ids[doc_freqs == 1], return_counts=True)
        return _pack_by_bucket(
            _hash_values(doc_ids) % num_buckets, owners=doc_ids, counts=counts
        )

    def sum_by_document(partial_counts: pa.Table) -> pa.Table:
        doc_ids, inverse = np.unique(
            arrays.unpack_int64(partial_counts["owners"])[0], return_inverse=True
        )
        counts = np.bincount(inverse, arrays.unpack_int64(partial_counts["counts"])[0])
        return pa.table({"doc_id": doc_ids, "private": counts.astype(np.int64)})

    return (
        sets.mapInArrow(emit_partial_counts, _SHINGLE_COUNTS_SCHEMA)
        .groupBy("route")
        .applyInArrow(
            count_unshared_in_bucket, "route long, owners binary, counts binary"
        )
        .groupBy("route")
        .applyInArrow(sum_by_document, "doc_id long, private long")
    )


def find_candidate_components(
    sets: DataFrame, total_shingles: int, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return `doc_id, island, size, private` for each `doc_id, shingles` row that may have a match.

    Uses prefix filtering: with shingles ordered from rare to common, two matching sets share one of
    the first `size - ceil(threshold * size) + 1` shingles of each (Chaudhuri, Ganti and Kaushik,
    2006). Shingles with the same document frequency and minimum document id are adjacent in that
    order and share a prefix key. `island` identifies a component of sets connected by these keys.
    """
    num_buckets = _get_bucket_count(sets, total_shingles)

    def emit_partial_counts(block: pa.Table) -> pa.Table:
        partial_counts = _count_shingles(block, num_buckets)
        return partial_counts.append_column(
            "sender", pa.repeat(block["route"][0], len(partial_counts))
        )

    def merge_partial_counts(partial_counts: pa.Table) -> pa.Table:
        shingles, lengths = arrays.unpack_int64(partial_counts["shingles"])
        doc_freqs, min_doc_ids = _aggregate_counts(*_unpack_counts(partial_counts))
        source_buckets = np.repeat(partial_counts["sender"].to_numpy(), lengths)
        is_shared = doc_freqs > 1
        totals = {"shingles": shingles, "holders": doc_freqs, "anchors": min_doc_ids}
        return _pack_by_bucket(
            source_buckets[is_shared],
            **{name: values[is_shared] for name, values in totals.items()},
        )

    def build_block_prefix_keys(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _build_prefix_keys(block, global_counts, threshold)

    blocks = sets.withColumn(
        "route", pmod(xxhash64("doc_id"), lit(num_buckets))
    ).groupBy("route")
    partial_counts_df = blocks.applyInArrow(
        emit_partial_counts, f"{_SHINGLE_COUNTS_SCHEMA}, sender long"
    )
    global_counts_df = partial_counts_df.groupBy("route").applyInArrow(
        merge_partial_counts, _SHINGLE_COUNTS_SCHEMA
    )
    prefixes = blocks.cogroup(global_counts_df.groupBy("route")).applyInArrow(
        build_block_prefix_keys,
        "doc_id long, size long, private long, marks array<long>",
    )
    prefixes = scratch.save(
        prefixes.filter("size(marks) > 0").withColumn("node", col("marks")[0])
    )
    edges = prefixes.select("node", explode("marks"))
    components = scratch.save(connected_components(edges, scratch.most_tasks))
    return lookup(prefixes.drop("marks"), components, "node", "doc_id", "left").select(
        "doc_id", coalesce("component", "node").alias("island"), "size", "private"
    )


def _get_bucket_count(sets: DataFrame, total_shingles: int) -> int:
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, total_shingles // _SHINGLES_PER_TASK)


def _hash_values(values: np.ndarray) -> np.ndarray:
    return arrays.mix64(values.view(np.uint64)).view(np.int64)


def _unpack_counts(packed_counts: pa.Table) -> list[np.ndarray]:
    return [
        arrays.unpack_int64(packed_counts[name])[0]
        for name in ("shingles", "holders", "anchors")
    ]


def _aggregate_counts(
    shingles: np.ndarray, doc_freqs: np.ndarray, min_doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total document frequency and minimum document id of each entry's shingle."""
    sort_order = np.argsort(shingles)
    run_offsets = arrays.run_offsets(shingles[sort_order])
    run_ids = np.empty_like(sort_order)
    run_ids[sort_order] = np.repeat(
        np.arange(len(run_offsets) - 1), np.diff(run_offsets)
    )
    totals = np.add.reduceat(doc_freqs[sort_order], run_offsets[:-1])
    return (
        totals[run_ids],
        np.minimum.reduceat(min_doc_ids[sort_order], run_offsets[:-1])[run_ids],
    )


def _count_shingles(sets: pa.Table, num_buckets: int) -> pa.Table:
    """Compute partial counts for each distinct shingle in `sets`, bucketed by shingle hash."""
    shingles, sizes = arrays.unpack_int64(sets["shingles"])
    doc_ids = np.repeat(sets["doc_id"].to_numpy(), sizes)
    doc_freqs, min_doc_ids = _aggregate_counts(shingles, np.ones_like(doc_ids), doc_ids)
    is_first = min_doc_ids == doc_ids
    shingles = shingles[is_first]
    return _pack_by_bucket(
        shingles % num_buckets,
        shingles=shingles,
        holders=doc_freqs[is_first],
        anchors=doc_ids[is_first],
    )


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per bucket, with each column's entries packed into a binary value."""
    sort_order = np.argsort(bucket_ids, kind="stable")
    run_offsets = arrays.run_offsets(bucket_ids[sort_order])
    packed = {
        name: arrays.pack_int64(values[sort_order], run_offsets)
        for name, values in columns.items()
    }
    return pa.table({"route": bucket_ids[sort_order[run_offsets[:-1]]], **packed})


def _build_prefix_keys(
    sets: pa.Table, global_counts: pa.Table, threshold: Fraction
) -> pa.Table:
    """Build the keys (`marks`) of the shared shingles in each set's rarest-first prefix.

    `global_counts` must list every shared shingle in `sets`.
    """
    shingles, sizes = arrays.unpack_int64(sets["shingles"])
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared_shingles, doc_freqs, min_doc_ids = _unpack_counts(global_counts)
    sort_order = np.argsort(shared_shingles)
    shared_shingles = shared_shingles[sort_order]
    positions = shared_shingles.searchsorted(shingles)
    is_shared = shared_shingles.searchsorted(shingles, "right") > positions
    rows = rows[is_shared]
    positions = sort_order[positions[is_shared]]
    positions = positions[
        np.lexsort((min_doc_ids[positions], doc_freqs[positions], rows))
    ]

    shared_counts = np.bincount(rows, minlength=len(sets))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(shared_counts)[:-1],
        np.maximum(shared_counts - min_overlap + 1, 0),
    )
    rows = rows[prefix_indices]
    positions = positions[prefix_indices]
    prefix_keys = _hash_values(min_doc_ids[positions]) + doc_freqs[positions]
    run_starts = np.union1d(arrays.run_offsets(rows), arrays.run_offsets(prefix_keys))[
        :-1
    ]
    offsets = arrays.lengths_to_offsets(
        np.bincount(rows[run_starts], minlength=len(sets))
    )
    return pa.table(
        {
            "doc_id": sets["doc_id"],
            "size": sizes,
            "private": sizes - shared_counts,
            "marks": arrays.to_list_array(prefix_keys[run_starts], offsets),
        }
    )
