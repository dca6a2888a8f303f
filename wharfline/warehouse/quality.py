"""Data quality checks for warehouse tables."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    rint,
    split,
    when,
)

from wharfline.functions.dates import iso_day
from wharfline.operators.joins import lookup, clear_key_partitioning
from wharfline.scratch import spool
from wharfline.sources.catalog import Database

log = logging.getLogger(__name__)

CLEAN_ORDERS = "clean_orders"
QUARANTINED_ORDERS = "quarantined_orders"

# Maps each rule name to the SQL condition that detects a violation, in reporting order.
ORDER_RULES = {
    "no_order_id": "coalesce(order_id, '') = ''",
    "repeated_order_id": "id_is_repeated",
    "no_customer_id": "coalesce(customer_id, '') = ''",
    "unknown_customer": "customer_id <> '' AND customer_is_known IS NULL",
    "no_amount": "amount IS NULL",
    "bad_date": "order_day IS NULL",
}


def check_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``problems`` column of comma-separated rule violations, empty for valid orders."""
    duplicate_ids = (
        orders.filter("order_id <> ''")
        .groupBy("order_id")
        .agg(expr("count(*) > 1 AS id_is_repeated"))
        .filter("id_is_repeated")
    )
    known_customers = customers.selectExpr(
        "customer_id", "true AS customer_is_known"
    ).distinct()
    violations = (
        when(expr(condition), rule) for rule, condition in ORDER_RULES.items()
    )
    return (
        orders.join(spool(duplicate_ids), "order_id", "left")
        .join(
            clear_key_partitioning(known_customers, "customer_id"),
            "customer_id",
            "left",
        )
        .withColumn("order_day", iso_day("order_date"))
        .select(*orders.columns, concat_ws(",", *violations).alias("problems"))
    )


def validate_orders(
    database: Database, orders: DataFrame, customers: DataFrame
) -> dict[str, int]:
    """Split orders into clean and quarantine tables, and return the violation count per rule."""
    validated = check_orders(orders, customers)
    target_table = when(col("problems") == "", CLEAN_ORDERS).otherwise(
        QUARANTINED_ORDERS
    )
    schemas = {CLEAN_ORDERS: orders.schema, QUARANTINED_ORDERS: validated.schema}
    database.publish_split(
        "checked_orders", validated.withColumn("part", target_table), schemas
    )

    violations = database.table(QUARANTINED_ORDERS).select(
        explode(split("problems", ","))
    )
    observed_counts = dict(violations.groupBy(*violations.columns).count().collect())
    counts = {rule: observed_counts.get(rule, 0) for rule in ORDER_RULES}
    log.info("orders per problem: %s", counts)
    return counts


def compute_join_fanout(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return duplicate customer ids and the extra rows and revenue they add to the joined table."""
    duplicate_customers = (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "name", "email", "country")
        .count()
        .groupBy("customer_id")
        .agg(F.sum("count").alias("customer_rows"), count("*").alias("versions"))
        .filter("customer_rows > 1")
    )
    order_totals = orders.groupBy("customer_id").agg(
        count("*").alias("orders"), F.sum("amount").alias("revenue")
    )
    return duplicate_customers.join(order_totals, "customer_id", "left").selectExpr(
        "customer_id",
        "customer_rows",
        "versions",
        "coalesce(orders, 0) AS order_rows",
        "coalesce(orders, 0) * (customer_rows - 1) AS extra_rows",
        "coalesce(revenue, 0) * (customer_rows - 1) AS extra_revenue",
    )


def reconcile(
    messages: DataFrame, orders: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile each ``(message_id, order_id, amount)`` message against the stored orders.

    ``status`` is ``no_id``, ``missing``, ``matched`` or ``amount_differs``. Amounts match if they
    differ by less than the tolerance, or are both null.

    Both sides can have many rows per order id. To avoid a many-to-many join, amounts are grouped
    into bins one to two times the tolerance wide. If any stored amount is within tolerance, then
    so is the minimum or maximum of the message's own bin or of an adjacent bin.
    """
    bin_width = 2.0 ** math.ceil(math.log2(tolerance))
    bin_id = rint(col("amount") / bin_width)
    messages = spool(messages)
    bin_stats = spool(
        lookup(
            orders, messages.select("order_id").distinct(), ["order_id"], "left_semi"
        )
        .groupBy("order_id", bin_id.alias("cell"))
        .agg(
            count("*").alias("rows"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
        )
    )
    row_counts = bin_stats.groupBy("order_id").agg(F.sum("rows").alias("rows"))
    probes = messages.select(
        "message_id",
        "amount",
        col("order_id").alias("wanted_id"),
        explode(array_distinct(array(bin_id - 1, bin_id, bin_id + 1))).alias(
            "wanted_cell"
        ),
    )
    distance = expr("least(abs(amount - low), abs(amount - high))")
    matched = (
        probes.join(bin_stats, expr("wanted_id = order_id AND wanted_cell <=> cell"))
        .filter(isnull("amount") | (distance < tolerance))
        .selectExpr("message_id", "true AS matched")
        .distinct()
    )
    return (
        messages.join(matched, "message_id", "left")
        .join(clear_key_partitioning(row_counts, "order_id"), "order_id", "left")
        .selectExpr(
            "message_id",
            "order_id",
            "amount",
            "coalesce(rows, 0) AS stored_rows",
            """CASE WHEN order_id IS NULL THEN 'no_id' WHEN rows IS NULL THEN 'missing'
                    WHEN matched THEN 'matched' ELSE 'amount_differs' END AS status""",
        )
    )
