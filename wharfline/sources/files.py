"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

# Marker file that Spark creates in the output folder once a write is committed.
SUCCESS_MARK = "_SUCCESS"


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    return get_filesystem_and_path(spark, path)[1].toString()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _matches(spark, folder, pattern)
    )


def glob_exists(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under a folder matches a glob pattern."""
    return len(_matches(spark, folder, pattern)) > 0


def list_committed_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted subfolders that match a glob pattern and contain a success marker."""
    return [
        path.rpartition("/")[0]
        for path in glob(spark, folder, f"{pattern}/{SUCCESS_MARK}")
    ]


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Map the name of each matching file to its size in bytes, including hidden files."""
    statuses = (
        status for status in _matches(spark, folder, pattern) if status.isFile()
    )
    return {status.getPath().getName(): status.getLen() for status in statuses}


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at this exact path, without glob expansion."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system. The target must not exist."""
    fs, target_path = get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def _matches(spark: SparkSession, folder: str, pattern: str) -> Any:
    if re.search(r"[][{}*?\\]", folder):
        raise ValueError(f"Spark would take this folder's name for a pattern: {folder}")
    fs, hadoop_path = get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or ()
