"""Temporary checkpoints on shared storage for the intermediate results of multi-step jobs."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wharfline.scratch import create_scratch_dir, spool
from wharfline.session import changed_settings, configure
from wharfline.sources import files

# A checkpointed step's shuffle files are never reread, so executors can delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class CheckpointWorkspace:
    """A new folder under ``spark.checkpoint.dir``, which is removed when its block ends.

    Each step is written there and read back, so a lost executor costs part of one step. What has
    to outlive the block goes through ``store``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = configure(spark)
        self._folder = create_scratch_dir(spark, "workspace")
        self._steps = count()

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to Parquet. The result is only readable until the context exits."""
        path = f"{self._folder}/{next(self._steps)}"
        with changed_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, workspace_path = files.get_filesystem_and_path(
            self._spark, self._folder
        )
        file_system.delete(workspace_path, True)


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` on shared storage for the lifetime of the application."""
    with changed_settings(configure(df.sparkSession), _SHUFFLE_CLEANUP_SETTINGS):
        return spool(df)
