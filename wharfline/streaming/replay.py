"""Replay an archive through a streaming job to backfill its table or test the job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from wharfline.scratch import create_scratch_dir
from wharfline.sources import files
from wharfline.sources.inbox import Inbox
from wharfline.streaming.job import StreamJob


def replay(
    archive: DataFrame, make_job: Callable[[DataFrame], StreamJob], runs: int = 3
) -> None:
    """Replay a full Parquet archive over several runs, preserving row order within each file.

    The job stops after each run, and the next run resumes from its checkpoint.
    """
    spark = archive.sparkSession
    scratch_dir = create_scratch_dir(spark, "replay")
    row_index = archive.metadataColumn("_metadata")["row_index"]
    max_file_rows = (archive.agg(F.max(row_index)).first()[0] or 0) + 1
    chunked_df = archive.withColumn("portion", floor(row_index * runs / max_file_rows))
    chunked_df.write.partitionBy("portion").parquet(f"{scratch_dir}/waiting")
    inbox = Inbox(spark, f"{scratch_dir}/inbox", archive.schema)
    job = make_job(inbox.stream())
    for run in range(runs):
        for chunk_path in files.glob(spark, f"{scratch_dir}/waiting", f"portion={run}"):
            files.move(spark, chunk_path, f"{inbox.path}/{run}")
        job.drain()
