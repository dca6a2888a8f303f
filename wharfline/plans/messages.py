"""Plans that batch-process the queue message archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wharfline.plans import inputs
from wharfline.reports import events, workers
from wharfline.scratch import create_scratch_dir
from wharfline.search import messages
from wharfline.sources.queues import Queues

EVENTS_INDEX = "events"


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend archived messages in weekly batches and return the queue contents."""
    queues = Queues(spark, create_scratch_dir(spark, "queues"))
    for batch_df in inputs.build_replay_batches(spark, data_dir):
        queues.send(batch_df)
    queued_df = queues.peek().withColumnRenamed("correlation_id", "replay_of")
    return queued_df.select("replay_of", "queue_name", "body", "message_id")


def parsed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message body as JSON, preserving invalid text under ``raw``."""
    return messages.describe_bodies(inputs.read_message_archive(spark, data_dir))


def backfilled_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the index from the archive, using ``sent_at`` as each envelope's timestamp."""
    store = messages.open_message_store(spark, create_scratch_dir(spark, "index"))
    archive_df = inputs.read_message_archive(spark, data_dir)
    messages.backfill(store, EVENTS_INDEX, archive_df, clock=col("sent_at"))
    return messages.read_envelopes(store, EVENTS_INDEX).selectExpr(
        "sqs_message_id", "indexed_at", "parsed", "source AS document"
    )


def event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish shop events as a date-partitioned table that SQL users can join to orders."""
    events_df = events.event_table(inputs.messages(spark, data_dir))
    return inputs.create_scratch_database(spark, "events_db").publish(
        "events", events_df, "sent_day"
    )


def daily_worker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish plain-text worker logs as a table and report daily errors and latencies."""
    logs_df = workers.log_lines(inputs.read_message_archive(spark, data_dir))
    return workers.worker_days(
        inputs.create_scratch_database(spark, "events_db").publish("log_lines", logs_df)
    )


def cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cart update into one row per item."""
    return events.cart_items(inputs.messages(spark, data_dir))


def orders_before_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the customer's orders over a 30-day lookback window for each support request."""
    messages_df = inputs.messages(spark, data_dir)
    orders_df = inputs.orders(spark, data_dir)
    return events.orders_before_support(messages_df, orders_df)


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers at each stage of the conversion funnel: view, cart and order."""
    return events.funnel(inputs.messages(spark, data_dir))


def hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages, customers and amounts by event type and hour for a dashboard."""
    return events.hourly_histogram(inputs.messages(spark, data_dir))


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sign-up to the root customer of its referral chain."""
    return events.referral_chains(inputs.messages(spark, data_dir))
