"""Ingest JSON Lines deliveries into Parquet tables registered in the catalog."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, when

from wharfline.operators import json_lines
from wharfline.operators.bags import union_with_label
from wharfline.operators.mapping import Mapping
from wharfline.session import run_concurrently
from wharfline.sources.catalog import Database
from wharfline.sources.deliveries import Delivery, RawZone

log = logging.getLogger(__name__)

READABLE_LINES = "readable_lines"
QUARANTINED_LINES = "quarantined_lines"


@dataclass(frozen=True)
class TableSpec:
    """Ingestion settings for a table: its column mapping, source, raw zone and rejects path."""

    name: str
    mapping: Mapping
    source: Delivery
    raw_zone: RawZone
    rejects_path: str

    def land(self, spark: SparkSession) -> None:
        """Copy the source files to the raw zone, including empty files."""
        self.raw_zone.land(self.source.lines(spark), self.source.empty_files(spark))


@dataclass(frozen=True)
class LoadCounts:
    """The number of lines loaded into the table and the number rejected."""

    loaded: int
    rejected: int


def ingest(database: Database, specs: Sequence[TableSpec]) -> dict[str, LoadCounts]:
    """Ingest several tables concurrently and return the load counts by table name."""
    tasks = (partial(ingest_table, database, spec) for spec in specs)
    counts = run_concurrently(database.spark, *tasks)
    return {spec.name: count for spec, count in zip(specs, counts)}


def ingest_table(database: Database, spec: TableSpec) -> LoadCounts:
    """Land the source files, then rebuild the table from its entire raw zone.

    Each step overwrites its previous output, so reruns are idempotent.
    """
    spec.land(database.spark)
    return _load_table(
        database, spec, spec.raw_zone.lines(database.spark), append=False
    )


def append_delivery(database: Database, spec: TableSpec) -> LoadCounts:
    """Append the source records to the table without deduplicating or rewriting existing files."""
    lines = spec.source.numbered_lines(database.spark).drop("line_no")
    return _load_table(database, spec, lines, append=True)


def quarantine(database: Database, deliveries: dict[str, Delivery]) -> DataFrame:
    """Split deliveries, keyed by table name, into ``readable_lines`` and ``quarantined_lines``.

    Both tables keep the file name and line number, so that a supplier can be told exactly what to
    fix. Returns the quarantine table.
    """
    lines = {
        table: source.numbered_lines(database.spark)
        for table, source in deliveries.items()
    }
    validated = json_lines.with_rejection_reason(union_with_label("table_name", lines))
    target_table = when(isnull("reason"), READABLE_LINES).otherwise(QUARANTINED_LINES)
    schemas = {
        READABLE_LINES: validated.drop("reason").schema,
        QUARANTINED_LINES: validated.schema,
    }
    database.publish_split(
        "checked_lines", validated.withColumn("part", target_table), schemas
    )
    return database.table(QUARANTINED_LINES)


def _load_table(
    database: Database, spec: TableSpec, lines: DataFrame, append: bool
) -> LoadCounts:
    write_table, mode = (
        (database.append, "append") if append else (database.publish, "overwrite")
    )
    loaded_obs = Observation()
    rejected_obs = Observation()
    row_count = F.count("*").alias("rows")
    with json_lines.sorted_out(lines, spec.mapping) as (records, rejects):
        write_table(spec.name, records.observe(loaded_obs, row_count))
        rejects.observe(rejected_obs, row_count).write.parquet(
            spec.rejects_path, mode=mode
        )
    counts = LoadCounts(loaded_obs.get["rows"], rejected_obs.get["rows"])
    log.info(
        "%s: %d records loaded, %d lines rejected",
        spec.name,
        counts.loaded,
        counts.rejected,
    )
    return counts
