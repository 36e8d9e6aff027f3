"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
`cumulative words in its queue / weight`. Merging the queues by finish time keeps the sources in
proportion throughout the stream, and an exhausted queue's share is redistributed to the others.
Both running totals are range-partitioned, which avoids processing a whole source in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from emberlake.llm.frames import document_key, lookup, apply_copy_counts
from emberlake.operators.sequences import with_row_number, with_running_aggregate
from emberlake.storage.scratch import ScratchSpace, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. `key` is a struct of `doc_id`, `text_hash` and `source`.

    `documents` has one row per document: `key`, input row count (`rows`), word count (`size`), its
    source's `source_size`, `weight` and `target`, and the sampled `copies` and words (`taken`).
    `schedule` has one row per copy: `key`, `size`, `epoch`, `finish_time`, and its starting
    `word_offset` in the mixed stream.
    """

    documents: DataFrame
    schedule: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each of the documents the plan was built from according to its copy count."""
        return apply_copy_counts(docs, _document_source_key(), self.documents)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `source, weight`, assigning weights round-robin in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    weight_index = ((col("place") - 1) % len(pattern)).cast("int")
    return sources.select("source", weights[weight_index].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of whole documents, capped at `budget_share` times the corpus word count.

    `docs` requires `doc_id`, `text` and `source`; other columns are ignored. `weights` has `source`
    and `weight`. The budget is allocated by weight, with each source capped at `max_epochs` times
    its size and any excess redistributed. The plan is deterministic for the given rows and
    `seed`; ties in finish time are broken by hash.

    A null source is treated as its own source, and sources without a positive weight are not
    sampled. Null or blank text has size 0. Rows are deduplicated by id, text and source. Empty
    input produces an empty plan.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget can't be negative, and at least one epoch is needed"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.select(
        _document_source_key().alias("key"), "source", word_count.alias("size")
    )
    unique_docs = doc_sizes.groupBy("key", "source", "size").agg(
        count("*").alias("rows")
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        unique_docs = scratch.save(unique_docs)
        sources = scratch.save(_aggregate_sources(unique_docs, weights))
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        target_per_weight = _solve_target_per_weight(sources, budget, max_epochs)
        target = least(
            col("weight") * target_per_weight, col("source_size") * float(max_epochs)
        )
        weighted_docs = materialize(
            lookup(unique_docs, sources.withColumn("target", target), "source", "key")
        )
        schedule = materialize(
            _merge_source_queues(weighted_docs, budget, max_epochs, seed, scratch)
        )

    copy_counts = schedule.groupBy("key").agg(count("*").alias("copies"))
    documents = (
        weighted_docs.drop("source")
        .join(copy_counts, "key", "left")
        .fillna(0, "copies")
    )
    return MixPlan(documents.withColumn("taken", col("copies") * col("size")), schedule)


def _document_source_key() -> Column:
    return document_key().withField("source", col("source"))


def _aggregate_sources(documents: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = documents.selectExpr("source", "size", "0D AS weight")
    sizes_and_weights = sizes.union(
        weights.selectExpr("source", "0L", "double(weight)")
    )
    return sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.max("weight").alias("weight")
    )


def _solve_target_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Return the target words per unit weight, i.e. the virtual time that exhausts the budget."""
    capacity = col("source_size") * max_epochs
    target_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = capacity <= col("weight") * target_per_weight
        capped_count, capped_words, uncapped_weight = (
            sources.filter("weight > 0")
            .agg(
                count_if(is_capped),
                F.sum(when(is_capped, capacity)),
                F.sum(when(~is_capped, col("weight"))),
            )
            .first()
        )
        if capped_count <= prev_capped_count or uncapped_weight is None:
            return target_per_weight
        target_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _merge_source_queues(
    weighted_docs: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Merge the source queues by finish time and truncate the stream to the word budget."""
    entries = (
        weighted_docs.filter("weight > 0")
        .select("key", "source", "size", "weight")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    )
    order_cols = ["epoch", "draw", "key"]
    with_offsets = with_running_aggregate(
        entries, ["source"], order_cols, F.sum, "size", "ahead", scratch
    )
    with_finish_times = with_offsets.selectExpr(
        *order_cols, "size", "(coalesce(ahead, 0) + size) / weight AS finish_time"
    )
    stream = with_running_aggregate(
        with_finish_times,
        [],
        ["finish_time", *order_cols],
        F.sum,
        "size",
        "ahead",
        scratch,
    )
    return stream.selectExpr(
        "key", "size", "epoch", "finish_time", "coalesce(ahead, 0) AS word_offset"
    ).filter(col("word_offset") + col("size") <= budget)
