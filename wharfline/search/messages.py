"""Index queue messages as searchable documents.

Each message is wrapped in a JSON envelope with three fields: ``sqs_message_id``, the ID assigned
by the queue; ``indexed_at``, a UTC timestamp; and ``body``. A valid JSON body is stored as a JSON
value. Any other body is stored as ``{"raw": text}``, so no data is lost.
"""

import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    map_keys,
    regexp_extract,
    sha2,
    struct,
    substr,
    to_json,
    unix_micros,
    when,
)

from wharfline.functions import json_values
from wharfline.search.store import DocumentStore
from wharfline.session import run_concurrently
from wharfline.sources.daily_table import DailyTable, open_seen_messages_table

METADATA_SCHEMA = (
    "message_id string, queue_name string, sent_at timestamp, parsed boolean"
)

_ENVELOPE_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}
_ENVELOPE_BODY_PATTERN = r'(?s)\A\{"body":(.*),"sqs_message_id":'


def open_message_store(spark: SparkSession, path: str) -> DocumentStore:
    """Open a document store with metadata columns for each message's origin and parse status."""
    return DocumentStore(spark, path, METADATA_SCHEMA)


def get_indexed_ids_table(store: DocumentStore, index: str) -> DailyTable:
    """Return the table consumers use to look up messages already indexed by ``stable_id``."""
    return open_seen_messages_table(
        store.spark, f"{store.path}/seen/index-{quote(index, safe='')}"
    )


def stable_id() -> Column:
    """Return a deterministic document ID that is the same for every delivery of a message."""
    return sha2("message_id", 256)


def unique_delivery_id() -> Column:
    """Return a random document ID that is unique to each delivery."""
    return expr("uuid()")


def parse_bodies(messages: DataFrame) -> DataFrame:
    """Add ``json`` (null unless ``parsed``) and ``body_json``, which is always valid JSON text."""
    body_json = coalesce("json_text", to_json(struct(col("body").alias("raw"))))
    return (
        json_values.with_json_and_text(messages, "body")
        .withColumns({"parsed": isnotnull("json"), "body_json": body_json})
        .drop("json_text")
    )


def describe_bodies(messages: DataFrame) -> DataFrame:
    """Return each message body's ``kind`` (its JSON type, or ``raw``) and count of ``entries``."""
    entry_count = coalesce(
        array_size(map_keys(json_values.members("json"))),
        array_size(json_values.elements("json")),
    )
    return parse_bodies(messages.select("message_id", "body").distinct()).select(
        "message_id",
        coalesce(json_values.kind("json"), lit("raw")).alias("kind"),
        entry_count.alias("entries"),
        expr("if(parsed, NULL, body) AS raw_text"),
        "body_json",
    )


def to_documents(
    messages: DataFrame, index: str, doc_id: Column, clock: Column
) -> DataFrame:
    """Wrap each message in an envelope for a ``DocumentStore``. Supports streaming DataFrames."""
    timestamped = parse_bodies(messages).withColumn("written_at", clock)
    header = to_json(
        expr("struct(message_id AS sqs_message_id, written_at AS indexed_at)"),
        _ENVELOPE_JSON_OPTIONS,
    )
    source = concat(lit('{"body":'), "body_json", lit(","), substr(header, lit(2)))
    document_columns = {
        "index_name": lit(index),
        "doc_id": doc_id,
        "seq": unix_micros("written_at"),
        "source": source,
    }
    return timestamped.withColumns(document_columns).drop("json", "body_json")


def backfill(
    store: DocumentStore, index: str, messages: DataFrame, clock: Column
) -> None:
    """Deduplicate and index archived messages in one batch, skipping those already indexed."""
    existing_ids = store.documents().filter(col("index_name") == index).select("doc_id")
    unindexed = messages.distinct().join(
        existing_ids, stable_id() == col("doc_id"), "left_anti"
    )
    ids_table = get_indexed_ids_table(store, index)
    ids = messages.select("message_id", "sent_at").distinct()
    run_concurrently(
        store.spark,
        lambda: store.insert(to_documents(unindexed, index, stable_id(), clock)),
        lambda: ids_table.write(ids, ids_table.days_of(messages), uuid.uuid4().hex),
    )


def read_envelopes(store: DocumentStore, index: str) -> DataFrame:
    """Read an index's documents with their envelope fields and metadata as columns."""
    raw_text = when(~col("parsed"), json_values.string("json", "body", "raw"))
    return (
        store.corpus()
        .index(index)
        .current(
            json_values.string("json", "sqs_message_id").alias("sqs_message_id"),
            json_values.string("json", "indexed_at").alias("indexed_at"),
            regexp_extract("source", _ENVELOPE_BODY_PATTERN, 1).alias("body"),
            json_values.string("json", "body", "event").alias("event"),
            raw_text.alias("raw_text"),
            "message_id",
            "queue_name",
            "sent_at",
            "parsed",
            "source",
        )
    )
