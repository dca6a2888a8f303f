"""Streaming jobs that update document indexes and generate alerts for incoming documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from wharfline.search import messages as message_documents
from wharfline.search.corpus import Corpus
from wharfline.search.matching import satisfied_searches
from wharfline.search.store import DocumentStore
from wharfline.sources.batch_table import BatchTable
from wharfline.streaming.job import StreamJob
from wharfline.streaming.redeliveries import deduplicate_messages


def index_deliveries(
    messages: DataFrame, store: DocumentStore, index: str, consumer: str | None = None
) -> StreamJob:
    """Build a job that indexes one document per delivery, without deduplicating redeliveries.

    Each ``consumer`` has its own checkpoint. Set it when multiple streams write to the same index.
    """
    documents = message_documents.to_documents(
        messages, index, message_documents.unique_delivery_id(), current_timestamp()
    )
    return StreamJob(
        documents,
        _get_checkpoint_path(store, "deliveries", consumer or index),
        store.insert,
    )


def index_messages(
    messages: DataFrame, store: DocumentStore, index: str, consumer: str | None = None
) -> StreamJob:
    """Build a job that indexes one document per message, despite late or repeated redeliveries.

    The document ID is a hash of the message ID. Duplicates are dropped before they are parsed or
    stored, regardless of which consumer or backfill of this index first processed the message.
    """

    def insert_batch(new_messages: DataFrame, _: list[date], batch_label: str) -> None:
        doc_id = message_documents.stable_id()
        now = current_timestamp()
        store.insert(
            message_documents.to_documents(new_messages, index, doc_id, now),
            batch_label,
        )

    seen_table = message_documents.get_indexed_ids_table(store, index)
    return deduplicate_messages(
        messages,
        seen_table,
        _get_checkpoint_path(store, "messages", consumer or index),
        insert_batch,
    )


def apply_writes(
    writes: DataFrame, store: DocumentStore, consumer: str = "default"
) -> StreamJob:
    """Build a job that applies document writes. A late write never overwrites a newer one."""
    return StreamJob(
        writes, _get_checkpoint_path(store, "writes", consumer), store.apply
    )


class SearchAlerts:
    """A table with one alert for each write that matches all terms of a saved search."""

    SCHEMA = "search_id bigint, seq bigint, index_name string, doc_id string"

    def __init__(self, spark: SparkSession, path: str, searches: DataFrame) -> None:
        self.path = path
        self.searches = searches
        self.table = BatchTable(spark, f"{path}/alerts", self.SCHEMA)

    def follow(self, writes: DataFrame) -> StreamJob:
        """Build a job that matches a stream of writes against the saved searches."""
        return StreamJob(writes, f"{self.path}/progress", self._store)

    def _store(self, writes: DataFrame, batch_label: str) -> None:
        self.table.write(
            satisfied_searches(Corpus.from_writes(writes), self.searches), batch_label
        )


def _get_checkpoint_path(store: DocumentStore, job_name: str, consumer: str) -> str:
    return f"{store.path}/progress/{job_name}/{consumer}"
