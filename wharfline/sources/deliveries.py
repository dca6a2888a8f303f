"""Read deliveries of JSON Lines files and store them in the raw zone.

A delivery is the set of top-level ``.json`` files in a source folder. It is read either from the
folder itself or from a Parquet archive of the folder's lines. Every read path preserves lines
exactly, so a byte-order mark (BOM) remains part of a file's first line.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    regexp_count,
    replace,
    sha2,
    substr,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from wharfline.operators.ordering import with_places
from wharfline.sources import files
from wharfline.sources.inbox import MAX_BATCH_BYTES, create_stream_reader
from wharfline.sources.parquet import read_repartitioned

LINE_SCHEMA = "file_name string, line_no bigint, line string"
SUFFIX = ".json"

_BYTE_ORDER_MARK = "\ufeff"
# A Unicode noncharacter, reserved for internal use by applications.
_ESCAPE_CHAR = "\ufdd0"
_LINES_PER_TASK = 2**20
# Spark may percent-encode each byte as three characters, and folder names are limited to 255.
_MAX_PARTITION_VALUE_LENGTH = 80
_LONG_NAMES_PATH = "_long_names/names"


@dataclass(frozen=True)
class SourceFolder:
    """A drop folder for a supplier's files. ``skip`` holds the file names to exclude."""

    path: str
    skip: frozenset[str] = frozenset()

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return ``file_name`` and ``line``, preserving line order within each file."""
        return self._scan(spark).select("file_name", "line")

    def numbered_lines(self, spark: SparkSession) -> DataFrame:
        """Return ``file_name``, a 1-based ``line_no`` and ``line``.

        Lines are numbered without shuffling a whole file into a single task.
        """
        numbered_df = with_places(self._scan(spark), ["file_name"], ["block", "row"])
        return numbered_df.selectExpr("file_name", "place AS line_no", "line")

    def empty_files(self, spark: SparkSession) -> list[str]:
        """Return the names of the zero-byte files in the delivery."""
        return [name for name, size in self._sizes(spark).items() if size == 0]

    def _sizes(self, spark: SparkSession) -> dict[str, int]:
        sizes = files.get_file_sizes(spark, self.path, f"*{SUFFIX}")
        return {name: size for name, size in sizes.items() if name not in self.skip}

    def _scan(self, spark: SparkSession) -> DataFrame:
        """Read each ``line`` with its ``file_name`` and the sort keys ``block`` and ``row``."""
        names = list(self._sizes(spark))
        folder = files.qualify_path(spark, self.path)
        lines = _read_visible_files(spark, folder).filter(
            ~col("file_name").isin(*self.skip)
        )
        if hidden_files := [name for name in names if name.startswith(("_", "."))]:
            lines = lines.union(_read_hidden_files(spark, folder, hidden_files))
        lines = lines.withColumn("row", monotonically_increasing_id())
        bom = _BYTE_ORDER_MARK.encode()
        bom_files = [
            name
            for name in names
            if files.read_first_bytes(spark, f"{folder}/{name}", 3) == bom
        ]
        return _restore_byte_order_marks(lines, bom_files) if bom_files else lines


@dataclass(frozen=True)
class LineArchive:
    """A Parquet copy of a source folder, with one ``LINE_SCHEMA`` row per line.

    ``subfolder`` is a relative path with a trailing slash, or empty for the top-level folder.
    """

    path: str
    subfolder: str = ""

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return ``file_name`` and ``line``, preserving line order within each file.

        Each file's blocks of lines are assigned to consecutive partitions, which avoids the
        sampling pass of range partitioning.
        """
        lines = (
            spark.read.schema(LINE_SCHEMA)
            .parquet(self.path)
            .filter(self._is_delivered())
        )
        block = floor(col("line_no") / _LINES_PER_TASK)
        line_count, max_block = lines.agg(count("*"), zeroifnull(F.max(block))).first()
        num_buckets = max(
            spark.sparkContext.defaultParallelism, line_count // _LINES_PER_TASK
        )
        partition_id = (pmod(F.hash("file_name"), lit(num_buckets)) + block).cast("int")
        repartitioned_df = lines.repartitionById(num_buckets + max_block, partition_id)
        return repartitioned_df.sortWithinPartitions("file_name", "line_no").drop(
            "line_no"
        )

    def numbered_lines(self, spark: SparkSession) -> DataFrame:
        """Return ``file_name``, a 1-based ``line_no`` and ``line``."""
        return read_repartitioned(spark, self.path, LINE_SCHEMA).filter(
            self._is_delivered()
        )

    def empty_files(self, spark: SparkSession) -> list[str]:
        """Return an empty list, since archives do not record empty files."""
        return []

    def _is_delivered(self) -> Column:
        name = col("file_name")
        rel_path = substr(name, lit(len(self.subfolder) + 1))
        return (
            name.startswith(self.subfolder)
            & name.endswith(SUFFIX)
            & ~rel_path.contains("/")
        )


Delivery = SourceFolder | LineArchive


@dataclass(frozen=True)
class RawZone:
    """An unparsed copy of one table's files, stored as ordered ``file_name=<name>/part-*.txt``.

    Names too long for a partition folder are replaced by a hash and recorded in ``_long_names``.
    Spark strips a BOM from the start of a part file, so lines that start with one are prefixed
    with the escape character U+FDD0. A line with only that character represents an empty file.
    """

    path: str

    def land(self, lines: DataFrame, empty_files: Sequence[str] = ()) -> None:
        """Write files to the raw zone, overwriting only the partitions for those files."""
        spark = lines.sparkSession
        name = col("file_name")
        line = col("line")
        needs_escape = line.startswith(_BYTE_ORDER_MARK) | line.startswith(_ESCAPE_CHAR)
        escaped = when(needs_escape, concat(lit(_ESCAPE_CHAR), line)).otherwise(line)
        raw_df = lines.select(name, escaped.alias("line"))
        if empty_files:
            raw_df = raw_df.union(
                _names(spark, empty_files).withColumn("line", lit(_ESCAPE_CHAR))
            )
        is_long = octet_length(name) > _MAX_PARTITION_VALUE_LENGTH
        observation = Observation()
        partition_value = when(is_long, sha2(name, 256)).otherwise(name)
        (
            raw_df.observe(observation, collect_set(when(is_long, name)).alias("names"))
            .withColumns(
                {"file_name": partition_value, "row": monotonically_increasing_id()}
            )
            .sortWithinPartitions("file_name", "row")
            .select("file_name", "line")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .text(self.path)
        )
        if names := observation.get["names"]:
            _names(spark, names).write.parquet(
                f"{self.path}/{_LONG_NAMES_PATH}", mode="append"
            )

    def file_names(self, spark: SparkSession) -> frozenset[str]:
        """Return the names of all landed files."""
        folders = map(
            files.base_name, files.glob(spark, self.path, f"file_name=*{SUFFIX}")
        )
        short_names = (unquote(folder.removeprefix("file_name=")) for folder in folders)
        return frozenset(
            [*short_names, *(name for (name,) in self._long_names(spark).collect())]
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return ``file_name`` and ``line`` for all landed files."""
        lines = self._stored(spark).filter("line IS NOT NULL").drop("landing")
        return self.with_full_names(lines)

    def stream(
        self, spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Stream each file's lines as it lands. The ``landing`` column identifies the write.

        Call ``with_full_names`` on each micro-batch, since new long names can appear mid-stream.
        """
        files.make_folder(spark, self.path)
        return self._scan(create_stream_reader(spark, batch_bytes)).filter(
            "line IS NOT NULL"
        )

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return line and byte counts for each landed file, excluding line terminators."""
        return self.with_full_names(
            self._stored(spark)
            .groupBy("file_name")
            .agg(
                count("line").alias("line_count"),
                zeroifnull(F.sum(octet_length("line"))).alias("byte_count"),
            )
        )

    def with_full_names(self, df: DataFrame) -> DataFrame:
        """Replace hashed ``file_name`` values with the original long names."""
        long_names = self._long_names(df.sparkSession).selectExpr(
            "sha2(file_name, 256) AS file_name", "file_name AS full_name"
        )
        joined_df = df.join(long_names, "file_name", "left")
        return joined_df.withColumn(
            "file_name", coalesce("full_name", "file_name")
        ).drop("full_name")

    def _long_names(self, spark: SparkSession) -> DataFrame:
        folder = f"{self.path}/{_LONG_NAMES_PATH}"
        if not files.exists(spark, folder):
            return _names(spark, [])
        return spark.read.schema("file_name string").parquet(folder).distinct()

    def _stored(self, spark: SparkSession) -> DataFrame:
        if not files.glob_exists(spark, self.path, "file_name=*"):
            return _names(spark, []).selectExpr(
                "file_name", "'' AS line", "'' AS landing"
            )
        return self._scan(spark.read)

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read and unescape the stored lines. An empty file yields a single null line."""
        df = reader.schema("line string, file_name string").text(self.path)
        line = col("line")
        unescaped = nullif(substr(line, lit(2)), lit(""))
        return df.select(
            "file_name",
            when(line.startswith(_ESCAPE_CHAR), unescaped)
            .otherwise(line)
            .alias("line"),
            # Part file names from the same write share a UUID and differ only in their numbering.
            substring_index("_metadata.file_name", "-", -5)
            .substr(1, 36)
            .alias("landing"),
        )


def _names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string())}))


def _read_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    # Recursive lookup disables partition discovery for subfolders with names like a=b.
    df = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True).text(
        folder
    )
    depth = len([part for part in folder.split("/") if part])
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return _select_line_columns(
        df.filter(regexp_count("_metadata.file_path", lit("/+")) == depth), name
    )


def _read_hidden_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Read hidden files, which Spark skips, through numbered links in a per-scan ViewFs mount."""
    mount_id = uuid.uuid4().hex
    links = {
        f"fs.viewfs.mounttable.{mount_id}.link./{i}": quote(
            f"{folder}/{name}", safe="/:@"
        )
        for i, name in enumerate(names)
    }
    paths = [f"viewfs://{mount_id}/{i}" for i in range(len(names))]
    name = lit(names)[col("_metadata.file_name").cast("int")]
    return _select_line_columns(spark.read.options(**links).text(paths), name)


def _select_line_columns(df: DataFrame, file_name: Column) -> DataFrame:
    block = col("_metadata.file_block_start").alias("block")
    return df.select(file_name.alias("file_name"), block, col("value").alias("line"))


def _restore_byte_order_marks(lines: DataFrame, bom_files: list[str]) -> DataFrame:
    """Restore the BOM that Spark's reader strips from the first line of each given file."""
    first_blocks = lines.filter(col("file_name").isin(bom_files) & (col("block") == 0))
    first_row_ids = [
        row_id
        for _, row_id in first_blocks.groupBy("file_name").agg(F.min("row")).collect()
    ]
    prefix = when(col("row").isin(first_row_ids), _BYTE_ORDER_MARK).otherwise("")
    return lines.withColumn("line", concat(prefix, "line"))
