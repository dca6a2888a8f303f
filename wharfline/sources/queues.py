"""Named message queues backed by a durable log of Parquet files."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, expr, lit
from pyspark.sql.streaming import DataStreamReader

from wharfline.sources import files
from wharfline.sources.inbox import MAX_BATCH_BYTES, create_stream_reader

MESSAGE_SCHEMA = "message_id string, queue_name string, body string, sent_at timestamp"

_LOG_SCHEMA = (
    "message_id string, body string, sent_at timestamp, correlation_id string, "
    "send_id string, queue_name string"
)


@dataclass(frozen=True)
class Queues:
    """The queues under one root folder, partitioned as ``send_id=<id>/queue_name=<name>/``.

    Each send writes to its own folder, so producers can run concurrently. Messages have the
    ``MESSAGE_SCHEMA`` columns plus ``correlation_id``. Consuming messages does not delete them: a
    consumer acknowledges messages by recording them in its checkpoint.
    """

    spark: SparkSession
    path: str

    def send(self, messages: DataFrame) -> DataFrame:
        """Append each ``body`` to the queue given by ``queue_name``, creating queues as needed.

        Returns the stored messages with their generated IDs. Include a ``correlation_id`` column
        to match them to the input rows.
        """
        if "correlation_id" not in messages.columns:
            messages = messages.withColumn("correlation_id", lit(None))
        entries = messages.select(
            expr("uuid()").alias("message_id"),
            "body",
            current_timestamp().alias("sent_at"),
            col("correlation_id").cast("string"),
            "queue_name",
        )
        folder = f"{self.path}/send_id={uuid.uuid4().hex}"
        entries.write.partitionBy("queue_name").parquet(folder)
        return _select_message_columns(
            self.spark.read.schema(_LOG_SCHEMA).parquet(folder)
        )

    def peek(self) -> DataFrame:
        """Return all messages in all queues without acknowledging them."""
        return _select_message_columns(self._log(self.spark.read))

    def stream(self, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream messages from all queues. Filter on ``queue_name`` to consume a single queue."""
        return _select_message_columns(
            self._log(create_stream_reader(self.spark, batch_bytes))
        )

    def _log(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        files.make_folder(self.spark, self.path)
        return reader.schema(_LOG_SCHEMA).parquet(self.path)


def _select_message_columns(log_df: DataFrame) -> DataFrame:
    # Spark reads an empty partition value back as null.
    queue_name = coalesce("queue_name", lit("")).alias("queue_name")
    return log_df.select("message_id", queue_name, "body", "sent_at", "correlation_id")
