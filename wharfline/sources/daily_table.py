"""A streaming table partitioned by day, so a batch's cost depends only on the days it touches.

The layout is ``day=<day>/batch=<number>-<kind>-<label>/``. A batch lists and reads only its own
day partitions. Once a day has ``MAX_OPEN_FOLDERS`` live batch directories, the next batch compacts
it, which bounds the number that readers open. A replayed batch skips days that already contain its
label. Each table supports one writer at a time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays
from pyspark.sql.types import StructType

from wharfline.functions.dates import utc_day
from wharfline.operators.keys import get_latest_records
from wharfline.sources import files
from wharfline.sources.batch_table import DELETED

MAX_OPEN_FOLDERS = 8


class _Folder(NamedTuple):
    kind: str
    label: str
    path: str


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by the date expression ``day``.

    If ``keys`` is set, rows are upserted by key within their day partition, and a row flagged
    ``DELETED`` acts as a tombstone. Key comparison is null-safe.
    """

    spark: SparkSession
    path: str
    schema: str
    day: Column
    keys: Sequence[str] = ()

    def days(self) -> list[date]:
        """List the dates of all existing partitions."""
        partition_names = map(
            files.base_name, files.glob(self.spark, self.path, "day=*")
        )
        return [
            date.fromisoformat(name.removeprefix("day=")) for name in partition_names
        ]

    def days_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct partition dates in ``df``. One value per day keeps this small."""
        return [day for (day,) in df.select(self.day).distinct().collect()]

    def read(
        self, days: Iterable[date] | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the given days (all by default), optionally up to but excluding batch ``before``."""
        days = self.days() if days is None else set(days)
        folders = [
            folder for day in days for folder in _open(self._folders(day), before)
        ]
        return (
            self._latest(self._scan(folders))
            .filter(~col(DELETED))
            .select(*self._columns())
        )

    def write(self, df: DataFrame, days: Iterable[date], label: str) -> None:
        """Write a batch idempotently. All of its rows must belong to the given days."""
        folders_by_day = {day: self._folders(day) for day in days}
        pending_days = {
            day: folders
            for day, folders in folders_by_day.items()
            if all(folder.label != label for folder in folders)
        }
        if not pending_days:
            return
        days_to_compact = [
            day
            for day, folders in pending_days.items()
            if len(_open(folders)) >= MAX_OPEN_FOLDERS
        ]
        is_deleted = (
            col(DELETED) if DELETED in df.columns else lit(False).alias(DELETED)
        )
        changes_df = df.select(*self._columns(), is_deleted, self.day.alias("day"))
        batch_df = changes_df.filter(
            col("day").isin([day for day in pending_days if day not in days_to_compact])
        )
        if days_to_compact:
            existing_df = self._scan(
                [
                    folder
                    for day in days_to_compact
                    for folder in _open(pending_days[day])
                ]
            )
            incoming_df = changes_df.filter(
                col("day").isin(days_to_compact)
            ).withColumn("batch", lit("new"))
            # Keep this batch's tombstones so that a day with no rows left still gets a directory.
            compacted_df = self._latest(existing_df.unionByName(incoming_df))
            batch_df = batch_df.unionByName(
                compacted_df.filter(f"batch = 'new' OR NOT {DELETED}").drop("batch")
            )
        batch_names = (
            f"{len(folders):06d}-{'whole' if day in days_to_compact else 'changes'}-{label}"
            for day, folders in pending_days.items()
        )
        batch_name_by_day = map_from_arrays(
            lit(list(pending_days)), lit(list(batch_names))
        )
        output_df = batch_df.hint("rebalance", "day").withColumn(
            "batch", batch_name_by_day[col("day")]
        )
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=["day", "batch"])

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folders(self, day: date) -> list[_Folder]:
        paths = files.glob(self.spark, f"{self.path}/day={day}", "batch=*")
        return [
            _Folder(*files.base_name(path).split("-", 2)[1:], path) for path in paths
        ]

    def _scan(self, folders: Sequence[_Folder]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, {DELETED} boolean, day date, batch string"
        )
        if folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(folder.path for folder in folders))

    def _latest(self, versions: DataFrame) -> DataFrame:
        return (
            get_latest_records(versions, ["day", *self.keys], "batch")
            if self.keys
            else versions
        )


def open_seen_messages_table(
    spark: SparkSession, path: str, extra_columns: str = ""
) -> DailyTable:
    """Return a table that tracks seen messages, partitioned by the UTC date of ``sent_at``."""
    schema = ", ".join(
        filter(None, ["message_id string, sent_at timestamp", extra_columns])
    )
    return DailyTable(spark, path, schema, utc_day("sent_at"))


def _open(folders: list[_Folder], before: str | None = None) -> list[_Folder]:
    """Return a day's live batch directories: the latest full snapshot and any later changes."""
    live_folders: list[_Folder] = []
    for folder in folders:
        if folder.label == before:
            break
        live_folders = [folder] if folder.kind == "whole" else [*live_folders, folder]
    return live_folders
