"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from wharfline.session import is_local
from wharfline.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wharfline-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/wharfline-{purpose}-{uuid.uuid4().hex}"
    file_system, path = files.get_filesystem_and_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it can be reused without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize like ``checkpoint``, but as Parquet, so join planning uses the actual size."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "spool")
    rows.write.mode("append").parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def spool_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Run ``spool`` and, in the same pass, count all rows or those matching ``condition``."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized = spool(rows.observe(observation, count_expr.alias("rows")))
    return materialized, observation.get["rows"]


@contextmanager
def on_executors(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame to executor disks within the block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()
