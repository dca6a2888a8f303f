"""Named indexes of JSON documents, stored as Parquet."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lit

from wharfline.functions import json_values
from wharfline.operators.keys import get_latest_records
from wharfline.search.corpus import DOCUMENT_KEY, Corpus
from wharfline.session import run_concurrently
from wharfline.sources.batch_table import BatchTable, KeyedTable

WRITE_SCHEMA = (
    "seq bigint, index_name string, doc_id string, source string, written_at timestamp"
)


class DocumentStore:
    """Document store that creates indexes on first write and keeps the highest ``seq`` per ID.

    ``metadata`` is a DDL string declaring additional columns to store with each document.
    """

    def __init__(
        self, spark: SparkSession, path: str, metadata: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        schema = f"{WRITE_SCHEMA}, {metadata}" if metadata else WRITE_SCHEMA
        self._documents = KeyedTable(
            spark,
            f"{path}/documents",
            schema,
            "index_name",
            keys=DOCUMENT_KEY,
            version="seq",
        )
        self._journal = BatchTable(
            spark,
            f"{path}/journal",
            f"{WRITE_SCHEMA}, reason string, accepted boolean",
            "accepted",
        )

    def apply(self, writes_df: DataFrame, label: str | None = None) -> None:
        """Validate and apply writes, rejecting any whose source is not exactly one JSON object.

        Writes are identified by ``seq``, so replays and late arrivals do not affect the result.
        """
        label = label or uuid.uuid4().hex
        validated_df = json_values.with_json(writes_df, "source").withColumns(
            {
                "accepted": json_values.is_object("json"),
                "reason": json_values.object_error_reason("json"),
            }
        )
        latest_df = get_latest_records(
            validated_df.filter("accepted").select(*writes_df.columns),
            DOCUMENT_KEY,
            "seq",
        )
        journal_df = validated_df.withColumn(
            "source", expr("if(accepted, NULL, source)")
        )
        run_concurrently(
            self.spark,
            lambda: self.put(latest_df, label),
            lambda: self._journal.write(journal_df, label),
        )

    def put(self, documents_df: DataFrame, label: str | None = None) -> None:
        """Upsert already validated documents. They are searchable when this returns."""
        self._documents.write(documents_df, label or uuid.uuid4().hex)

    def insert(self, documents_df: DataFrame, label: str | None = None) -> None:
        """Insert valid documents with new, unique IDs, which lets searches avoid a shuffle."""
        self._documents.insert(documents_df, label or uuid.uuid4().hex)

    def replace_index(self, index: str, documents_df: DataFrame) -> None:
        """Overwrite an index with valid documents that have unique IDs, compacting other indexes."""
        other_indexes_df = self.documents().filter(col("index_name") != index)
        index_df = documents_df.withColumn("index_name", lit(index))
        self._documents.replace(
            other_indexes_df.unionByName(index_df, allowMissingColumns=True)
        )

    def compact(self) -> None:
        """Merge recent writes into the stored documents, dropping superseded versions."""
        self._documents.compact()

    def documents(self) -> DataFrame:
        """Return the current documents without parsing their JSON."""
        return _fill_null_index_name(self._documents.read())

    def corpus(self) -> Corpus:
        """Return the documents as a searchable corpus."""
        versions_df = json_values.with_valid_json(
            _fill_null_index_name(self._documents.stored_versions()), "source"
        )
        return Corpus(
            versions_df, only_current=self._documents.has_only_current_versions()
        )

    def versions(self) -> DataFrame:
        """Return each document's ``version``: the number of its writes accepted by ``apply``."""
        accepted_df = self._journal.read().filter("accepted")
        return accepted_df.groupBy(*DOCUMENT_KEY).agg(
            count_distinct("seq").alias("version")
        )

    def rejects(self) -> DataFrame:
        """Return the rejected writes, each with its ``reason``."""
        return self._journal.read().filter("NOT accepted").drop("accepted").distinct()


def _fill_null_index_name(df: DataFrame) -> DataFrame:
    # Spark reads an empty partition value back as null.
    return df.withColumn("index_name", coalesce("index_name", lit("")))
