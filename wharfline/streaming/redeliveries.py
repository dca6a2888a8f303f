"""Deduplicate queue messages, regardless of how often or how late they are redelivered."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from wharfline.scratch import checkpoint
from wharfline.session import run_concurrently
from wharfline.sources.daily_table import DailyTable
from wharfline.streaming.job import StreamJob


def deduplicate_messages(
    deliveries: DataFrame,
    seen_table: DailyTable,
    checkpoint_path: str,
    store: Callable[[DataFrame, list[date], str], object],
) -> StreamJob:
    """Build a job that passes each message to ``store`` only in the first batch that contains it.

    ``store`` also receives the batch's UTC days and label. All deliveries of a message have the
    same ``sent_at``, so ``seen_table`` partitions message IDs by that day and each batch reads
    only the partitions for its own days. The stream itself is stateless and needs no watermark.
    """

    def store_new_messages(batch_df: DataFrame, batch_label: str) -> None:
        # distinct() deduplicates map-side first, so heavily redelivered messages don't cause skew.
        distinct_df = checkpoint(batch_df.distinct())
        if days := seen_table.days_of(distinct_df):
            seen_messages = seen_table.read(days, before=batch_label)
            new_messages = checkpoint(
                distinct_df.join(seen_messages, "message_id", "left_anti")
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: store(new_messages, days, batch_label),
                lambda: seen_table.write(new_messages, days, batch_label),
            )

    return StreamJob(deliveries, checkpoint_path, store_new_messages)
