"""Predefined queries that run each operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from emberlake.llm import (
    chat,
    decontamination,
    language,
    mixing,
    neighbours,
    quality,
    sharding,
)
from emberlake.llm.jaccard.join import find_near_duplicate_groups
from emberlake.llm.pii.planted import sample_context_words, generate_synthetic_examples
from emberlake.llm.pii.redaction import fit_span_model
from emberlake.llm.pii.strict import STRICT_KINDS
from emberlake.llm.tables import held_out, read_repartitioned, read_table
from emberlake.storage.scratch import create_scratch_folder

NUM_SHARDS = 24
QUALITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 10
QUERY_ID_MODULUS = 100
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def assign_standard_shards(docs: DataFrame) -> DataFrame:
    """Assign documents to 24 shards, using a new shard map in the shared checkpoint directory."""
    spark = docs.sparkSession
    store = sharding.ShardMapStore(
        spark, create_scratch_folder(spark, "shard-map").path
    )
    return sharding.shard_documents(docs, store, NUM_SHARDS)


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with cyclic source weights 5, 2, 1, a 150% word budget and at most two epochs."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, BUDGET_SHARE, MAX_EPOCHS)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a byte-balanced shard, with a consecutive `slot` within the shard."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sharded_docs = assign_standard_shards(
        docs.withColumn("text_crc32", crc32(col("text").cast("binary")))
    )
    return sharded_docs.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using only the positive labels outside the held-out fold."""
    trusted = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out()
    )
    scores = quality.score_quality(
        read_repartitioned(spark, data_dir, "documents"), trusted
    ).scores
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguity. Training excludes the held-out fold."""
    model = language.fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out())
    )
    docs = read_repartitioned(spark, data_dir, "documents")
    predictions = docs.select(
        "doc_id", held_out().alias("held_out"), model.identify().alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.build_index(vectors).search(query_vectors, NUM_NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the standard mix, along with its source's target."""
    allocations = plan_standard_mix(
        read_repartitioned(spark, data_dir, "documents")
    ).documents
    return allocations.select(
        "key.doc_id", "size", "source_size", "target", "taken", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict span counts and digest, plus all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_strict_spans(kind: str) -> Column:
        spans = F.filter(strict_spans, lambda span: span.kind == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    words = sample_context_words(read_table(spark, data_dir, "documents"))
    model = fit_span_model(generate_synthetic_examples(words))
    findings = read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", model.find().alias("found")
    )
    strict_spans = F.filter("found", lambda span: span.strict)
    return findings.select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its component at a Jaccard threshold of 0.8."""
    groups = find_near_duplicate_groups(
        read_repartitioned(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation from each participant's perspective, with tokens and loss masks."""
    messages = read_table(spark, data_dir, "conversations")
    return chat.rotate_perspectives(messages, chat.load_tokenizer())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap a benchmark item and locate the best match for each."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return decontamination.flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )
