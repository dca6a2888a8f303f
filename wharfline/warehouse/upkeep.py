"""Incrementally update and maintain warehouse tables as deliveries arrive.

These jobs never overwrite the files they read, and each is safe to rerun after an interruption.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from wharfline.functions.dates import iso_month
from wharfline.operators import json_lines
from wharfline.operators.bags import diff_row_counts
from wharfline.operators.joins import clear_key_partitioning
from wharfline.operators.keys import get_latest_records, upsert
from wharfline.reports.sales import customer_orders
from wharfline.scratch import spool, spool_and_count
from wharfline.session import run_concurrently
from wharfline.sources.catalog import Database
from wharfline.warehouse.ingest import TableSpec
from wharfline.warehouse.shop import (
    CUSTOMER_ORDERS,
    CUSTOMERS,
    DELIVERED_ORDERS,
    ORDERS,
)

ORDER_MONTH = "order_month"


def load_latest_records(database: Database, spec: TableSpec, key: str) -> DataFrame:
    """Return the delivery's latest record for each key, by file name and line number.

    Malformed lines and records missing the key are written to ``spec.rejects_path``.
    """
    lines = spec.source.numbered_lines(database.spark)
    sort_cols = ["file_name", "line_no"]
    with json_lines.sorted_out(lines, spec.mapping, sort_cols, required=[key]) as (
        records,
        rejects,
    ):
        latest = spool(
            get_latest_records(records, [key], struct(*sort_cols)).drop(*sort_cols)
        )
        rejects.write.parquet(spec.rejects_path, mode="overwrite")
    return latest


def upsert_with_outcome(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates``, replacing all existing rows for each key, and add an ``outcome`` column.

    ``outcome`` is ``inserted`` for a new key, ``confirmed`` if every replaced row already equalled
    the update, ``updated`` if not, and ``kept`` for existing rows with no matching update.
    """
    existing = existing.select(*updates.columns)
    # All rows for a key equal the update if and only if their minimum and maximum both do.
    row = struct(*updates.columns)
    bounds = existing.groupBy(key).agg(
        F.min(row).alias("_least"), F.max(row).alias("_greatest")
    )
    outcome = (
        when(isnull("_least"), "inserted")
        .when((col("_least") == row) & (col("_greatest") == row), "confirmed")
        .otherwise("updated")
    )
    tagged_updates = updates.join(bounds, key, "left").select(
        *updates.columns, outcome.alias("outcome")
    )
    return upsert(existing.withColumn("outcome", lit("kept")), tagged_updates, key)


def merge_customers(database: Database, spec: TableSpec) -> DataFrame:
    """Upsert a delivery into the customers table, keeping the latest record for each id."""
    updates = load_latest_records(database, spec, "customer_id")
    merged = upsert_with_outcome(database.table(spec.name), updates, "customer_id")
    return database.republish(spec.name, merged)


def publish_by_month(database: Database, table: str, orders: DataFrame) -> DataFrame:
    """Publish orders partitioned by month, with undated orders in the ``unknown`` partition."""
    return database.republish(
        table, _rebalance_by_month(_with_order_month(orders)), ORDER_MONTH
    )


def merge_orders(database: Database, spec: TableSpec) -> DataFrame:
    """Upsert new, late-arriving and corrected orders into a table created by ``publish_by_month``.

    An order replaces the existing rows with its id in any month partition. Only partitions that
    gain or lose rows are rewritten, so a delivery with no changes leaves the table untouched.
    """
    existing = database.table(spec.name)
    updates = _with_order_month(load_latest_records(database, spec, "order_id"))
    matched = existing.join(updates, "order_id", "left_semi")
    changed_partitions = (
        diff_row_counts(matched, updates).select(ORDER_MONTH).distinct()
    )
    # Safe to collect: there is at most one row per month.
    months = [row[ORDER_MONTH] for row in changed_partitions.collect()]
    if not months:
        return existing
    partition_filter = col(ORDER_MONTH).isin(months)
    merged = upsert(existing.filter(partition_filter), updates, "order_id").filter(
        partition_filter
    )
    return database.replace_partitions(
        spec.name, _rebalance_by_month(merged), ORDER_MONTH, months
    )


def refresh_customer_orders(
    database: Database, customers_spec: TableSpec, orders_spec: TableSpec
) -> DataFrame:
    """Incrementally apply a delivery to the joined table, with the same result as a full rebuild.

    New orders are joined separately and appended, leaving existing files untouched. The table is
    rewritten only if existing rows become stale, because a customer with orders changes or an
    already processed file is redelivered with different content. Even then, only the affected
    customers are rejoined. Replaying a delivery is a no-op, and a rerun completes an interrupted
    refresh.
    """
    customer_updates, (incoming_orders, file_names) = run_concurrently(
        database.spark,
        lambda: load_latest_records(database, customers_spec, "customer_id"),
        lambda: _load_delivered_orders(database, orders_spec),
    )
    if not database.stores(DELIVERED_ORDERS):
        database.publish(DELIVERED_ORDERS, incoming_orders.limit(0))
    existing = database.finish_appends(DELIVERED_ORDERS).filter(
        col("file_name").isin(file_names)
    )
    processed_files = _collect_file_names(existing)
    redelivered = incoming_orders.filter(col("file_name").isin(processed_files))
    changed_files = (
        _collect_file_names(diff_row_counts(existing, redelivered))
        if processed_files
        else []
    )
    _remove_stale_rows(database, customer_updates, changed_files)

    pending_files = sorted(set(file_names) - set(processed_files) | set(changed_files))
    pending_orders = incoming_orders.filter(col("file_name").isin(pending_files))
    if not pending_orders.isEmpty():
        idempotency_key = hashlib.sha256(repr(pending_files).encode()).hexdigest()
        joined = customer_orders(pending_orders, database.table(CUSTOMERS))
        database.append_once(CUSTOMER_ORDERS, joined, idempotency_key)
        database.append_once(DELIVERED_ORDERS, pending_orders, idempotency_key)
    return database.table(CUSTOMER_ORDERS)


def compact(database: Database, table: str) -> DataFrame:
    """Deduplicate a table, recording each row's number of occurrences in ``copies``."""
    df = database.table(table)
    value_cols = [df[name] for name in df.columns if name != "copies"]
    copies = coalesce("copies", lit(1)) if "copies" in df.columns else lit(1)
    return database.republish(
        table, df.groupBy(*value_cols).agg(F.sum(copies).alias("copies"))
    )


def _load_delivered_orders(
    database: Database, spec: TableSpec
) -> tuple[DataFrame, list[str]]:
    """Return the delivery's records with their ``file_name``, and the names of all its files."""
    lines = spec.source.numbered_lines(database.spark)
    with json_lines.sorted_out(lines, spec.mapping, ["file_name"]) as (
        records,
        rejects,
    ):
        orders = spool(records)
        rejects.write.parquet(spec.rejects_path, mode="overwrite")
    return orders, _collect_file_names(lines) + spec.source.empty_files(database.spark)


def _collect_file_names(df: DataFrame) -> list[str]:
    """Collect the distinct file names. The result is bounded by the file count of one delivery."""
    return [name for (name,) in df.select("file_name").distinct().collect()]


def _remove_stale_rows(
    database: Database, updates: DataFrame, changed_files: list[str]
) -> None:
    """Apply customer updates and delete the orders previously loaded from ``changed_files``.

    The joined table is written first, so a rerun after an interruption detects the same changes.
    """
    existing = database.table(CUSTOMERS).select(*updates.columns)
    customer_diff = diff_row_counts(
        existing.join(updates, "customer_id", "left_semi"), updates
    )
    delivered = database.table(DELIVERED_ORDERS)
    is_stale = col("file_name").isin(changed_files)
    ids = customer_diff.select("customer_id").union(
        delivered.filter(is_stale).select("customer_id")
    )
    affected_ids, affected_count = spool_and_count(ids.distinct())
    if not affected_count:
        return
    customers = upsert(existing, updates, "customer_id")
    retained_orders = delivered.filter(~is_stale)
    orders = database.table(ORDERS).unionByName(
        retained_orders, allowMissingColumns=True
    )
    if (
        changed_files
        or not orders.join(affected_ids, "customer_id", "left_semi").isEmpty()
    ):
        affected_customers = customers.join(affected_ids, "customer_id", "left_semi")
        rejoined = customer_orders(
            orders, clear_key_partitioning(affected_customers, "customer_id")
        )
        unaffected = database.table(CUSTOMER_ORDERS).join(
            affected_ids, "customer_id", "left_anti"
        )
        database.republish(CUSTOMER_ORDERS, rejoined.unionByName(unaffected))
    if changed_files:
        database.republish(DELIVERED_ORDERS, retained_orders)
    database.republish(CUSTOMERS, customers)


def _with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        ORDER_MONTH, coalesce(iso_month("order_date"), lit("unknown"))
    )


def _rebalance_by_month(orders: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files, while still splitting skewed partitions."""
    return orders.hint("rebalance", ORDER_MONTH)
