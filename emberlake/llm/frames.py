"""DataFrame transformations shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct, xxhash64

from emberlake.operators.groups import broadcast_if_small, fits_broadcast, salt


def document_key() -> Column:
    """Return an (id, text hash) key that distinguishes documents with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table of any size on a possibly skewed key.

    Broadcasts the table if it is small enough and falls back to `salted_join` otherwise. Both
    inputs should be materialized. The join is null-safe.
    """
    if not fits_broadcast(table):
        return salted_join(rows, table, key, spread_by, how)
    broadcast_df = broadcast(table.withColumnRenamed(key, "_key"))
    return rows.join(broadcast_df, col("_key").eqNullSafe(col(key)), how).drop("_key")


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join on `key`, salting `rows` by `spread_by` and replicating `table` for each salt in use."""
    salted = rows.withColumn("_salt", salt(rows, spread_by))
    salted_keys = salted.select(
        col(key).alias("_key"), col("_salt").alias("_copy")
    ).distinct()
    keys_match = col("_key").eqNullSafe(col(key))
    replicated = salted_keys.join(table, keys_match).drop(key)
    joined = salted.join(replicated, keys_match & (col("_salt") == col("_copy")), how)
    return joined.drop("_key", "_salt", "_copy")


def apply_copy_counts(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Drop or replicate rows to reach a target count per key, preserving all columns.

    `copy_counts` has one row per `key`, with its current count in `rows` and its target count in
    `copies`. Rows with unlisted keys pass through unchanged. The texts are shuffled only if there
    are too many changed keys to broadcast.
    """
    packed = docs.select(struct("*").alias("row"), key.alias("key"))
    changes = copy_counts.filter("copies != 1 OR rows != 1").select(
        "key", "rows", "copies"
    )
    joined = packed.join(broadcast_if_small(changes), "key", "left")
    output_rows = joined.filter("coalesce(rows, 1) = 1").select("row", "copies")
    duplicate_keys = changes.filter("rows > 1 AND copies > 0")
    if not duplicate_keys.isEmpty():
        duplicates = packed.join(broadcast_if_small(duplicate_keys), "key").groupBy(
            "key", "copies"
        )
        canonical_row = expr(
            "min_by(row, struct(xxhash64(row.text), xxhash64(to_json(row)))) AS row"
        )
        output_rows = output_rows.unionByName(duplicates.agg(canonical_row).drop("key"))
    return output_rows.selectExpr("inline(array_repeat(row, int(coalesce(copies, 1))))")


def stratified_sample(texts: DataFrame, size: int) -> DataFrame:
    """Deterministically sample at most `size` rows from a `doc_id, stratum, text` DataFrame.

    Strata get roughly equal quotas, and a small stratum's unused quota goes to the others. Rows are
    selected using only the narrow columns, so only the sampled texts are shuffled. Sort by the
    returned `draw` column for a reproducible order.
    """
    counts = broadcast_if_small(texts.groupBy("stratum").agg(count("*").alias("rows")))
    # Approximate each row's rank within its stratum.
    approx_rank = (xxhash64("doc_id", "stratum") / 2.0**64 + 0.5) * col("rows")
    ranked = (
        texts.join(counts, "stratum")
        .withColumn("draw", approx_rank)
        .filter(col("draw") <= size)
    )
    cutoff = (
        ranked.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )
    selected = ranked.filter(col("draw") <= lit(cutoff).cast("double")).groupBy("draw")
    sample = selected.agg(F.min(struct("stratum", "text")).alias("row")).select(
        "draw", "row.*"
    )
    return sample.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
