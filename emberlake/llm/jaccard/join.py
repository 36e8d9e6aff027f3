"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A document's set holds
its distinct word 5-grams, or the whole word sequence if it is shorter. Shingles are compared by
64-bit hash; nothing else is approximate, and no group is capped or sampled.

`docs` requires an integer `doc_id` column and a `text` column; other columns are ignored. Null or
blank text has an empty set and matches nothing. Rows with a null id are excluded from matching.
Rows that share an id are treated as one document, using the text with the smallest hash. Empty
input produces empty results.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from emberlake.llm.frames import lookup, apply_copy_counts
from emberlake.llm.jaccard.geometry import JoinConfig
from emberlake.llm.jaccard.islands import (
    find_candidate_components,
    count_unshared_shingles,
)
from emberlake.llm.jaccard.regions import join_within_components
from emberlake.llm.jaccard.shingles import set_summary, shingle_set
from emberlake.operators.graphs import connected_components
from emberlake.operators.groups import broadcast_if_small
from emberlake.storage.scratch import ScratchSpace, materialize

SHINGLE_WORDS = 5
# Probe sampling rate, as a multiple of the largest unshared fraction a matching set can have.
_PROBE_MARGIN = 1.6
# Cost of one document's metadata rows, measured in shingles.
_ROW_OVERHEAD = 16
_SIZE_AGGREGATES = ("count(*)", "coalesce(sum(n_shingles), 0)")


class SimilarPairs(NamedTuple):
    """All matching pairs of distinct sets, and the mapping from documents to those sets.

    `pairs` has representative ids `left_id < right_id`, `intersection_size` and `union_size`.
    `membership` has `doc_id`, `rows` (the input row count for that id), `n_shingles` and
    `representative_id` (the smallest id with an identical set).
    """

    pairs: DataFrame
    membership: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    config: JoinConfig = JoinConfig(),
    shingle_size: int = SHINGLE_WORDS,
) -> SimilarPairs:
    """Find all matching pairs of distinct sets. Identical sets are not expanded into pairs."""
    with ScratchSpace(docs.sparkSession) as scratch:
        membership, matches = _run_similarity_join(
            docs, replace(config, every_link=True), shingle_size, scratch
        )
        id_cols = col("left_id"), col("right_id")
        pairs = matches.withColumns(
            {"left_id": least(*id_cols), "right_id": greatest(*id_cols)}
        )
        return SimilarPairs(materialize(pairs), membership)


def find_near_duplicate_groups(
    docs: DataFrame,
    config: JoinConfig = JoinConfig(),
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns the `membership` of `find_similar_pairs` plus `component_id`, the smallest id in the
    document's component.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        membership, matches = _run_similarity_join(docs, config, shingle_size, scratch)
        components = connected_components(
            matches.select("left_id", "right_id"), scratch.most_tasks
        )
        components = components.toDF("representative_id", "component_id")
        components = materialize(components.coalesce(scratch.most_tasks))
    labelled = lookup(membership, components, "representative_id", "doc_id", "left")
    return labelled.withColumn(
        "component_id", coalesce("component_id", "representative_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: JoinConfig = JoinConfig(),
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row with each group's smallest id, plus all rows with a null id, unmodified."""
    copy_counts = find_near_duplicate_groups(docs, config, shingle_size).selectExpr(
        "doc_id AS key", "rows", "int(doc_id = component_id) AS copies"
    )
    return apply_copy_counts(docs, col("doc_id"), materialize(copy_counts))


def _run_similarity_join(
    docs: DataFrame, config: JoinConfig, shingle_size: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    doc_metadata = _prefilter_candidates(texts, config, shingle_size)
    candidates = doc_metadata.filter("may_link AND doc_id = representative_id")
    num_docs, total_shingles, has_duplicate_ids = candidates.selectExpr(
        *_SIZE_AGGREGATES, "any(rows > 1)"
    ).first()
    join_keys = broadcast_if_small(candidates.select("doc_id", "text_hash"))
    texts = texts.join(join_keys, join_keys.columns, "left_semi")
    if has_duplicate_ids:
        texts = texts.distinct()
    sets = scratch.save(
        texts.select("doc_id", shingle_set("text", shingle_size).alias("shingles"))
    )
    scratch.most_tasks = _estimate_task_count(sets, num_docs, total_shingles, config)
    components = find_candidate_components(
        sets, total_shingles, config.threshold, scratch
    )
    membership = doc_metadata.select(
        "doc_id", "rows", "n_shingles", "representative_id"
    )
    return membership, join_within_components(components, sets, config, scratch)


def _estimate_task_count(
    df: DataFrame, num_docs: int, num_shingles: int, config: JoinConfig
) -> int:
    """Estimate the task count from the data volume, with at least one task per core.

    This limits the number of files written for the many small intermediate tables.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, (_ROW_OVERHEAD * num_docs + num_shingles) // config.task_load)


def _prefilter_candidates(
    texts: DataFrame, config: JoinConfig, shingle_size: int
) -> DataFrame:
    """Materialize one row per id, with its representative and a `may_link` candidate flag.

    A matching set must share at least the threshold fraction of its shingles. Most documents are
    ruled out by the unshared shingles in their sample (`probes`) alone, so their remaining shingles
    are never shuffled.
    """
    probe_fraction = min(_PROBE_MARGIN * (1 - config.threshold), 1)
    summaries = texts.select(
        "doc_id",
        "text_hash",
        set_summary("text", shingle_size, probe_fraction).alias("set"),
    )
    with ScratchSpace(texts.sparkSession) as scratch:
        summaries = scratch.save(summaries.select("doc_id", "text_hash", "set.*"))
        probes = summaries.selectExpr("doc_id", "probes AS shingles")
        num_docs, total_shingles = summaries.selectExpr(*_SIZE_AGGREGATES).first()
        scratch.most_tasks = _estimate_task_count(
            summaries, num_docs, int(probe_fraction * total_shingles), config
        )
        partial_stats = summaries.selectExpr(
            "doc_id", "struct(text_hash, n_shingles, digest) AS version"
        )
        partial_stats = partial_stats.unionByName(
            count_unshared_shingles(probes, int(probe_fraction * total_shingles)), True
        )
        doc_stats = partial_stats.groupBy("doc_id").agg(
            F.min("version").alias("version"),
            count("version").alias("rows"),
            expr("coalesce(sum(private), 0) AS private"),
        )
        doc_stats = scratch.save(
            doc_stats.select("doc_id", "rows", "private", "version.*")
        )

        by_digest = doc_stats.filter("n_shingles > 0").groupBy("digest")
        duplicate_sets = by_digest.agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
        duplicate_sets = scratch.save(
            duplicate_sets.filter("copies > 1").drop("copies")
        )
        can_match = config.is_link(
            col("n_shingles") - col("private"), col("n_shingles")
        )
        return materialize(
            lookup(doc_stats, duplicate_sets, "digest", "doc_id", "left").select(
                "doc_id",
                "text_hash",
                "rows",
                "n_shingles",
                coalesce("first_id", "doc_id").alias("representative_id"),
                # Keep duplicate ids: their unshared shingles may come from another of their texts.
                ((col("n_shingles") > 0) & (can_match | (col("rows") > 1))).alias(
                    "may_link"
                ),
            )
        )
