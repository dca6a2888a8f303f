"""Index warehouse data for search as one nested document per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count,
    current_timestamp,
    expr,
    sort_array,
    struct,
    to_json,
    unix_micros,
)

from wharfline.search.store import DocumentStore
from wharfline.sources.catalog import Database
from wharfline.warehouse import sales, shop

INDEX = "customers"

_CONTACT_LISTS = {"names": "name", "emails": "email", "countries": "country"}


def build_customer_documents(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a JSON ``source`` per customer ID: names, emails, countries and purchases by product.

    Both sides are aggregated before the join, so duplicate customer rows cause no fan-out. Even
    for high-volume customers, the purchases array is bounded by the number of distinct products.
    """
    aggs = (
        sort_array(collect_set(col)).alias(name) for name, col in _CONTACT_LISTS.items()
    )
    contacts = (
        customers.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(*aggs)
    )
    sorted_purchases_sql = """sort_array(collect_list(
        struct(-orders, product IS NULL, struct(product, orders, spent) AS purchase))).purchase"""
    purchases = (
        orders.groupBy("customer_id", "product")
        .agg(count("*").alias("orders"), F.sum("amount").alias("spent"))
        .groupBy("customer_id")
        .agg(expr(sorted_purchases_sql).alias("purchases"))
    )
    document = struct(
        *_CONTACT_LISTS, coalesce("purchases", array()).alias("purchases")
    )
    return contacts.join(purchases, "customer_id", "left").select(
        F.col("customer_id").alias("doc_id"),
        to_json(document, {"ignoreNullFields": "false"}).alias("source"),
    )


def rebuild_index(database: Database, store: DocumentStore, index: str = INDEX) -> None:
    """Overwrite an index with customer documents built from the database."""
    documents = build_customer_documents(
        sales.read_all_orders(database), database.table(shop.CUSTOMERS)
    )
    timestamped = documents.withColumn("written_at", current_timestamp())
    store.replace_index(index, timestamped.withColumn("seq", unix_micros("written_at")))
