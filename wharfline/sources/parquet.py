"""Read and write Parquet folders."""

from pyspark.sql import DataFrame, SparkSession

from wharfline.sources import files

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_MIN_TASK_BYTES = 2**18
_ROW_GROUP_BYTES = 2**25


def write(
    df: DataFrame, folder: str, mode: str = "overwrite", partition_by: str | None = None
) -> None:
    """Write Parquet with a ``_SUCCESS`` marker, even if the cluster disables markers by default.

    Overwrites are static: they replace the whole folder, not just the partitions present in ``df``.
    """
    options = {"partitionOverwriteMode": "static", SUCCESS_MARKER_SETTING: "true"}
    df.write.options(**options).parquet(folder, mode=mode, partitionBy=partition_by)


def read_repartitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, repartitioning it if it is too small to use the available cores.

    Spark cannot split a row group, so a small table may be read by a single task. Large tables
    have enough row groups and are not shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    size = files.size(spark, path)
    num_tasks = min(cores, size // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size < cores * _ROW_GROUP_BYTES
        else df
    )
