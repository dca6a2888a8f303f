"""Plans that replay the snapshot through a streaming job, with restarts, and read its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wharfline.plans import inputs
from wharfline.plans.messages import EVENTS_INDEX
from wharfline.scratch import create_scratch_dir
from wharfline.search.fields import CONTENT, Field
from wharfline.search.messages import open_message_store, read_envelopes
from wharfline.search.request import SearchRequest
from wharfline.search.store import DocumentStore
from wharfline.sources.queues import Queues
from wharfline.streaming import file_ingest, indexing
from wharfline.streaming.metrics import DailyRevenue, QueueRates
from wharfline.streaming.payments import OrderPayments
from wharfline.streaming.replay import replay
from wharfline.streaming.sessions import CustomerSessions
from wharfline.warehouse import shop


def received_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send messages to named queues, consume and index them, and count searchable documents.

    The consumer runs after each weekly batch and processes only new messages.
    """
    base_dir = create_scratch_dir(spark, "messages")
    queues = Queues(spark, f"{base_dir}/queues")
    store = open_message_store(spark, f"{base_dir}/index")
    for batch_df in inputs.build_replay_batches(spark, data_dir):
        queues.send(batch_df)
        indexing.index_deliveries(queues.stream(), store, EVENTS_INDEX).drain()
    hits_df = SearchRequest(EVENTS_INDEX).hits(
        store.corpus(),
        queue_name=col("queue_name"),
        event=Field("body", "event").string(),
    )
    return hits_df.groupBy("queue_name", "event").agg(count("*").alias("documents"))


def indexed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index one document per message delivery and return the indexed documents."""
    store = open_message_store(spark, create_scratch_dir(spark, "index"))
    consume = partial(indexing.index_deliveries, store=store, index=EVENTS_INDEX)
    replay(inputs.messages(spark, data_dir), consume)
    return read_envelopes(store, EVENTS_INDEX).select(
        "doc_id", "sqs_message_id", "body", "event", "raw_text", "indexed_at"
    )


def indexed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index one document per message, deduplicating redeliveries, and return the documents."""
    store = open_message_store(spark, create_scratch_dir(spark, "index"))
    consume = partial(indexing.index_messages, store=store, index=EVENTS_INDEX)
    replay(inputs.messages(spark, data_dir), consume)
    return read_envelopes(store, EVENTS_INDEX).select(
        "doc_id", "message_id", "queue_name", "sent_at", "parsed", "body"
    )


def current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write stream to the indexes and return each document's latest title and content."""
    store = DocumentStore(spark, create_scratch_dir(spark, "documents"))
    replay(inputs.writes(spark, data_dir), partial(indexing.apply_writes, store=store))
    return store.corpus().current(
        "written_at",
        Field("title").string().alias("title"),
        CONTENT.string().alias("content"),
    )


def search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each document write that matches all terms of a saved search."""
    searches_df = inputs.saved_searches(spark, data_dir)
    alerts_job = indexing.SearchAlerts(
        spark, create_scratch_dir(spark, "alerts"), searches_df
    )
    replay(inputs.writes(spark, data_dir), alerts_job.follow)
    return alerts_job.table.read()


def arrived_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest all order files but the latest, then restart and ingest that file."""
    database = inputs.create_scratch_database(spark, "sales_arrivals")
    spec = inputs.spec(spark, data_dir, shop.ORDERS)
    lines_df = spec.source.lines(spark)
    is_earlier_file = col("file_name") < lines_df.agg(F.max("file_name")).first()[0]
    for batch_filter in (is_earlier_file, ~is_earlier_file):
        spec.raw_zone.land(lines_df.filter(batch_filter))
        file_ingest.ingest_files(database, spec).drain()
    return database.table(spec.name).drop(file_ingest.LOAD)


def queue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume and unparsable bodies per queue over sliding windows."""
    rates_job = QueueRates(spark, create_scratch_dir(spark, "rates"))
    replay(inputs.messages(spark, data_dir), rates_job.follow)
    return rates_job.table.read()


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per country from order events joined to the customers table."""
    revenue_job = DailyRevenue(
        spark, create_scratch_dir(spark, "revenue"), inputs.customers(spark, data_dir)
    )
    replay(inputs.messages(spark, data_dir), revenue_job.follow)
    return revenue_job.table.read()


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events, splitting on inactivity gaps longer than 30 minutes."""
    sessions_job = CustomerSessions(spark, create_scratch_dir(spark, "sessions"))
    replay(inputs.messages(spark, data_dir), sessions_job.follow)
    return sessions_job.table.read()


def order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its successful payments within one hour, or report it as unpaid."""
    payments_job = OrderPayments(spark, create_scratch_dir(spark, "payments"))
    replay(inputs.messages(spark, data_dir), payments_job.follow)
    return payments_job.table.read()
