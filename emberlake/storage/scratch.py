"""Intermediate tables in the cluster's shared checkpoint directory.

Reused results are materialized there as Parquet. This truncates their lineage, survives executor
loss, and gives downstream readers column pruning and accurate size statistics.
"""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from emberlake.storage.files import ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir` or, if that is unset, one in the warehouse.

    All executors must reach the warehouse folder anyway, so neither is local to a machine.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/emberlake-checkpoints"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a uniquely named directory under the shared checkpoint directory."""
    return ManagedFolder(spark, get_checkpoint_dir(spark), f"emberlake-{label}")


class ScratchSpace:
    """Temporary storage for a job's intermediate tables, deleted when the context manager exits.

    A job that knows its data size can set `most_tasks` to cap the number of write tasks per table,
    regardless of the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, most_tasks: int | None = None):
        self._folder = create_scratch_folder(spark, "scratch")
        self.most_tasks = most_tasks

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        (df.coalesce(self.most_tasks) if self.most_tasks else df).write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the saved tables, invalidating any DataFrames that read them."""
        self._folder.remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize data that a returned DataFrame depends on. Like a checkpoint, files are kept."""
    return ScratchSpace(df.sparkSession).save(df)
