"""Shared streaming job support: checkpointing, state store settings and micro-batch labels."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wharfline.session import (
    changed_settings,
    configure,
    is_local,
    get_unset_settings,
    get_shuffle_partitions,
)

# Late rows are never dropped, so no watermark bounds the state. RocksDB keeps it off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its checkpoint location and micro-batch handler.

    A batch is committed after ``store`` returns, so it is retried if the job stops in between.
    The retry has the same batch label, which ``store`` must use to make its writes idempotent.
    """

    rows: DataFrame
    checkpoint: str
    store: Callable[[DataFrame, str], object]
    output_mode: str = "append"

    def drain(self) -> None:
        """Process all available data in bounded micro-batches, then stop."""
        self._start(self.rows.writeStream.trigger(availableNow=True)).awaitTermination()

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self._start(
            self.rows.writeStream.trigger(processingTime=trigger_interval)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        spark = configure(self.rows.sparkSession)
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(_choose_state_partition_count(spark))
        }
        with changed_settings(
            spark, get_unset_settings(spark, STATE_SETTINGS) | shuffle_conf
        ):
            return writer.foreachBatch(self._store_batch).start(
                outputMode=self.output_mode, checkpointLocation=self.checkpoint
            )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs start at 0 for every checkpoint, so add the query ID to make the label unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.store(batch_df, f"{query_id}-{batch_id}")


def _choose_state_partition_count(spark: SparkSession) -> int:
    # Each state partition costs one commit per batch, but the count is fixed for the lifetime of
    # the checkpoint and a cluster may scale up later.
    min_or_max = min if is_local(spark) else max
    return min_or_max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
