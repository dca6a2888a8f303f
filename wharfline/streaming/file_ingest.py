"""Incrementally ingest JSON Lines files into a registered table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.operators import json_lines
from wharfline.operators.joins import lookup
from wharfline.sources import files
from wharfline.sources.batch_table import BatchTable
from wharfline.sources.catalog import Database
from wharfline.sources.daily_table import MAX_OPEN_FOLDERS
from wharfline.sources.inbox import MAX_BATCH_BYTES
from wharfline.streaming.job import StreamJob
from wharfline.warehouse.ingest import TableSpec

# Partition column. Each micro-batch writes one partition, which is overwritten on retry.
LOAD = "load"


def land_new_files(database: Database, spec: TableSpec) -> None:
    """Copy the spec's source files to the raw zone, skipping those that have already landed."""
    pending_source = replace(spec.source, skip=spec.raw_zone.file_names(database.spark))
    spec.raw_zone.land(pending_source.lines(database.spark))


def ingest_files(
    database: Database, spec: TableSpec, batch_bytes: int = MAX_BATCH_BYTES
) -> StreamJob:
    """Build a job that appends landed records with their ``file_name`` and saves malformed lines.

    Each file is loaded once. Only its first landing is ingested, even if its part files span
    several micro-batches. Later landings of the same file are skipped.
    """
    spark = database.spark
    lines = spec.raw_zone.stream(database.spark, batch_bytes)
    if database.stores(spec.name):
        raise ValueError(
            f"{spec.name} was loaded as a whole; a stream needs a table of its own"
        )
    base_path = f"{database.root}/{spec.name}"
    file_log = BatchTable(
        spark, f"{base_path}.files", "file_name string, landing string"
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_files = batch_df.groupBy("file_name").agg(
            F.min("landing").alias("landing")
        )
        file_log.write(
            batch_files.join(file_log.read(), "file_name", "left_anti"), batch_label
        )
        file_log.compact(beyond=MAX_OPEN_FOLDERS)
        first_landing_df = lookup(
            batch_df, file_log.read(), ["file_name", "landing"], "left_semi"
        ).drop("landing")
        resolved_df = spec.raw_zone.with_full_names(first_landing_df)
        with json_lines.sorted_out(resolved_df, spec.mapping, ["file_name"]) as (
            records,
            rejects,
        ):
            database.add_partition(spec.name, records, LOAD, batch_label)
            rejects.write.parquet(
                f"{spec.rejects_path}/{LOAD}={batch_label}", mode="overwrite"
            )

    folder = database.folder(spec.name)
    files.make_folder(spark, folder)
    schema = json_lines.parse_and_map_records(lines, spec.mapping, ["file_name"]).schema
    database.register(spec.name, folder, schema.add(LOAD, "string"), LOAD)
    return StreamJob(lines, f"{base_path}.progress", write_batch)
