"""Read a shop data snapshot: one Parquet file or folder per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wharfline.session import configure
from wharfline.sources.deliveries import LINE_SCHEMA
from wharfline.sources.parquet import read_repartitioned
from wharfline.sources.queues import MESSAGE_SCHEMA

SCHEMAS = {
    "raw_customers": LINE_SCHEMA,
    "raw_orders": LINE_SCHEMA,
    "warehouse_customers": "customer_id string, name string, email string, country string",
    "warehouse_orders": (
        "order_id string, customer_id string, product string, amount double, order_date string"
    ),
    "queue_messages": MESSAGE_SCHEMA,
    "document_writes": (
        "seq bigint, index_name string, doc_id string, source string, written_at timestamp"
    ),
    "saved_searches": "search_id bigint, index_name string, query_text string, max_hits int",
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the snapshot."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[table])
        .parquet(get_table_path(data_dir, table))
    )


def load_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table like ``load``, repartitioning it if needed to parallelize text parsing."""
    return read_repartitioned(
        configure(spark), get_table_path(data_dir, table), SCHEMAS[table]
    )
