"""Parquet tables written in labelled batches, each of which is committed at most once.

This makes sinks idempotent on replay: a batch becomes visible only when it is complete, and a
label that is already committed is skipped. Write cost depends only on the size of the batch. Each
table supports one writer at a time.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wharfline.operators.joins import join_null_safe
from wharfline.operators.keys import get_latest_records
from wharfline.sources import files, parquet

# Tombstone column: a true value in a keyed table's batch deletes the row with that key.
DELETED = "deleted"

_COMPACTED_PREFIX = "compacted-"
_INSERTED_PREFIX = "inserted-"


class _Batch(NamedTuple):
    number: int
    label: str

    @property
    def may_replace(self) -> bool:
        """Whether the batch may contain duplicate keys or keys from an earlier batch."""
        return not self.label.startswith((_COMPACTED_PREFIX, _INSERTED_PREFIX))


@dataclass(frozen=True)
class BatchTable:
    """An append-only table, laid out as ``batch=<number>/label=<label>/``.

    Empty marker directories at ``labels/<label>/<number>`` let writers find a label without a scan.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """Write a batch unless its label is already committed, and return the stored batch."""
        if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        markers_dir = f"{self.path}/labels/{label}"
        batch_numbers = (
            int(files.base_name(marker))
            for marker in files.glob(self.spark, markers_dir, "*")
        )
        candidates = (self._batch(number) for number in batch_numbers)
        batch = next(
            (batch for batch in candidates if batch and batch.label == label), None
        )
        if batch:
            # A stateful stream commits its state only after the micro-batch is fully consumed.
            df.write.format("noop").mode("append").save()
        else:
            batch = _Batch(self._last_number() + 1, label)
            files.make_folder(self.spark, f"{markers_dir}/{batch.number}")
            projected_df = df.select(*self._file_schema().names)
            parquet.write(
                projected_df, self._folder(batch), partition_by=self.partition_by
            )
        return self._scan([batch]).drop("batch")

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table, optionally as it was prior to the batch labelled ``before``."""
        return self._scan(self._live_batches(before)).drop("batch")

    def compact(self, beyond: int = 0) -> None:
        """Merge all batches into one if more than ``beyond`` were added since the last compaction.

        Readers then skip the earlier batch directories.
        """
        live_batches = self._live_batches(None)
        if (
            sum(not batch.label.startswith(_COMPACTED_PREFIX) for batch in live_batches)
            > beyond
        ):
            self.replace(self.read())

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table's contents."""
        self.write(df, _COMPACTED_PREFIX + uuid.uuid4().hex)

    def _file_schema(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _folder(self, batch: _Batch) -> str:
        return f"{self.path}/batch={batch.number}/label={batch.label}"

    def _batch(self, number: int) -> _Batch | None:
        paths = files.list_committed_folders(
            self.spark, f"{self.path}/batch={number}", "label=*"
        )
        return _Batch(number, paths[0].rpartition("/label=")[2]) if paths else None

    def _last_number(self) -> int:
        """Find the last batch number by exponential search. Numbers are contiguous from 1."""
        upper_bound = 1
        while self._batch(upper_bound):
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers, True, upper_bound // 2, key=lambda number: not self._batch(number)
        )

    def _live_batches(self, before: str | None) -> list[_Batch]:
        """Return the batches from the last compaction onwards, found by scanning backwards."""
        batches = map(self._batch, range(self._last_number(), 0, -1))
        live_batches: list[_Batch] = []
        for batch in batches:
            live_batches = [] if batch.label == before else [batch, *live_batches]
            if live_batches and batch.label.startswith(_COMPACTED_PREFIX):
                break
        return live_batches

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        schema = self._file_schema().add("batch", "long")
        reader = self.spark.read.schema(schema)
        if batches:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._folder, batches)).select(*schema.names)


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A merge-on-read table that upserts rows by key.

    The row from the latest batch takes precedence or, if a ``version`` column is specified, the
    row with the highest version. Key comparison is null-safe.
    """

    keys: Sequence[str] = field(kw_only=True)
    version: str = field(default="batch", kw_only=True)

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """Write changed rows, optionally with a ``DELETED`` column, and return the stored batch."""
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        return super().write(df, label)

    def insert(self, df: DataFrame, label: str) -> DataFrame:
        """Insert rows whose keys are known to be new and unique, so reads skip deduplication."""
        return self.write(df, _INSERTED_PREFIX + label)

    def read(self, before: str | None = None) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        batches = self._live_batches(before)
        base_batches = [batch for batch in batches if not batch.may_replace]
        change_batches = [batch for batch in batches if batch.may_replace]
        if not change_batches:
            current_df = self._scan(base_batches)
        elif not base_batches:
            current_df = get_latest_records(
                self._scan(change_batches), self.keys, self.version
            )
        else:
            current_df = self._apply(
                self._scan(base_batches), self._scan(change_batches)
            )
        return current_df.filter(~col(DELETED)).drop(DELETED, "batch")

    def stored_versions(self) -> DataFrame:
        """Return all versions not yet removed by compaction, leaving deduplication to the caller."""
        return super().read().drop(DELETED)

    def has_only_current_versions(self) -> bool:
        """Return whether each key is known to be stored only once."""
        return not any(batch.may_replace for batch in self._live_batches(None))

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the base rows, comparing versions only for the changed keys."""
        changed_keys_df = changes_df.select(*self.keys).distinct()
        candidates_df = join_null_safe(
            base_df, changed_keys_df, self.keys, "left_semi"
        ).unionByName(changes_df)
        unchanged_df = join_null_safe(base_df, changed_keys_df, self.keys, "left_anti")
        return unchanged_df.unionByName(
            get_latest_records(candidates_df, self.keys, self.version)
        )

    def _file_schema(self) -> StructType:
        return super()._file_schema().add(DELETED, "boolean")
