"""Training corpus pipeline: language ID, deduplication, decontamination, mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
but the last preserves its input columns, regardless of how any extra columns are named. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from emberlake.llm.decontamination import decontaminate
from emberlake.llm.jaccard.join import drop_near_duplicates
from emberlake.llm.language import fit_language_model, filter_identified
from emberlake.llm.queries import plan_standard_mix, assign_standard_shards
from emberlake.llm.tables import held_out, read_repartitioned, read_table
from emberlake.storage.scratch import ScratchSpace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is ambiguous between languages.

    The model is trained on the `lang` labels, excluding the 25% holdout set. Rows with a null
    `lang` are ignored in training but still classified. If all labels are null, no row is kept.
    """
    return filter_identified(docs, fit_language_model(docs.filter(~held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, from each cluster of exact and near duplicates.

    Rows with no words or no ID are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap an item in the `benchmark` table. Rows with null text are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source mix.

    Null is treated as a separate source, and duplicate rows count as one document.
    """
    return plan_standard_mix(docs).apply(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `position` to every row, including duplicates and rows with nulls."""
    return assign_standard_shards(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Outputs go to the shared checkpoint directory and are deleted once the next stage is written.
    """
    docs = read_repartitioned(spark, sf_dir, "documents")
    previous_scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        current_scratch = ScratchSpace(spark)
        with previous_scratch:
            docs = current_scratch.save(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs
