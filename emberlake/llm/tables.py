"""Readers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from emberlake.sources.tables import get_table_path
from emberlake.storage.layout import repartition_if_needed

ID_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "benchmark": "item_id",
    "embeddings": "vec_id",
    "pages": "page_id",
    "conversations": "conv_id",
}
_NUM_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if the scan would leave cores idle."""
    return repartition_if_needed(
        read_table(spark, data_dir, name),
        get_table_path(data_dir, name),
        ID_COLUMNS[name],
    )


def held_out() -> Column:
    """Return whether a document is in the 25% evaluation fold, whose labels are never trained on."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS
    return fold.eqNullSafe(_HELD_OUT_FOLD)
