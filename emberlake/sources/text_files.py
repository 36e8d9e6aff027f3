"""Read and write whole-file text documents, such as API responses or small CSV files."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from emberlake.storage import files


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file in a folder as one row with its `name` and full `text`."""
    documents = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return documents.selectExpr("_metadata.file_name AS name", "value AS text")


def list_document_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the `name` of each non-empty file in a folder, without opening any files."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return listing.selectExpr("_metadata.file_name AS name")


def write_documents(documents: DataFrame, folder: str) -> int:
    """Write each row's `text` to the file given by `name`, in parallel, and return the file count.

    Spark's writers don't support custom file names. Each file is written to a hidden temporary path
    and then renamed, so readers never see a partial file and task retries are idempotent.
    """
    spark = documents.sparkSession
    files.make_folder(spark, folder)
    folder_uri = quote(files.qualify_path(spark, folder), safe="/:@").replace(
        "s3a://", "s3://", 1
    )

    # Nested so it is pickled by value and executors don't need to import this package.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"]):
                temp_path = f"{root}/_{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    return (
        documents.select("name", "text")
        .mapInArrow(write_partition, "name string")
        .count()
    )
