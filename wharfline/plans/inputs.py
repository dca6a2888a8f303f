"""Helpers that load snapshot tables as job inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wharfline.lake import Lake
from wharfline.operators import json_lines
from wharfline.scratch import create_scratch_dir
from wharfline.search.corpus import Corpus
from wharfline.sources import snapshot
from wharfline.sources.catalog import Database
from wharfline.sources.deliveries import LineArchive
from wharfline.warehouse import shop
from wharfline.warehouse.ingest import TableSpec


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse orders table."""
    return snapshot.load(spark, data_dir, "warehouse_orders")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse customers table."""
    return snapshot.load(spark, data_dir, "warehouse_customers")


def read_orders_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the orders and customers tables, in the argument order the reports expect."""
    return orders(spark, data_dir), customers(spark, data_dir)


def read_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived queue messages without repartitioning, for jobs that start with a shuffle."""
    return snapshot.load(spark, data_dir, "queue_messages")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and repartition archived queue messages, for jobs that start by parsing them."""
    return snapshot.load_repartitioned(spark, data_dir, "queue_messages")


def build_replay_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split archived messages into two deduplicated replay batches: the first week and the rest."""
    archive_df = read_message_archive(spark, data_dir).withColumnRenamed(
        "message_id", "correlation_id"
    )
    in_first_week = expr("sent_at < TIMESTAMP '2024-12-25 00:00:00Z'")
    return [
        archive_df.filter(batch_filter).distinct()
        for batch_filter in (in_first_week, ~in_first_week)
    ]


def writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document write log."""
    return snapshot.load_repartitioned(spark, data_dir, "document_writes")


def corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Build the corpus of current documents from the write log."""
    return Corpus.from_writes(writes(spark, data_dir))


def saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users' saved searches."""
    return snapshot.load(spark, data_dir, "saved_searches")


def delivery(data_dir: str, table: str) -> LineArchive:
    """Return the archive of raw files delivered for a shop table."""
    return LineArchive(snapshot.get_table_path(data_dir, f"raw_{table}"))


def read_raw_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Parse a table's raw records and map them to its schema."""
    lines_df = delivery(data_dir, table).numbered_lines(spark)
    return json_lines.parse_and_map_records(lines_df, shop.MAPPINGS[table])


def spec(spark: SparkSession, data_dir: str, table: str) -> TableSpec:
    """Build a table's ingestion spec, with its raw zone and rejects in a new scratch directory."""
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    return lake.spec(table, shop.MAPPINGS[table], delivery(data_dir, table))


def get_table_specs(spark: SparkSession, data_dir: str) -> list[TableSpec]:
    """Return the ingestion specs for the customers and orders tables."""
    return [spec(spark, data_dir, table) for table in shop.MAPPINGS]


def create_scratch_database(spark: SparkSession, name: str = shop.DATABASE) -> Database:
    """Create a database that stores its tables in a new scratch directory."""
    return Database(spark, name, create_scratch_dir(spark, name))


def create_reports_database(spark: SparkSession) -> Database:
    """Create a scratch database for published reports and summaries."""
    return create_scratch_database(spark, shop.REPORTS_DATABASE)


def create_snapshot_database(
    spark: SparkSession, data_dir: str, name: str = shop.DATABASE
) -> Database:
    """Create a scratch database with the snapshot's customers and orders registered in place."""
    database = create_scratch_database(spark, name)
    for table in (shop.CUSTOMERS, shop.ORDERS):
        snapshot_table = f"warehouse_{table}"
        schema = snapshot.load(spark, data_dir, snapshot_table).schema
        database.register(
            table, snapshot.get_table_path(data_dir, snapshot_table), schema
        )
    return database
