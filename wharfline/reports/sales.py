"""Order-customer joins and the standard sales reports.

Neither table has a unique key: an order matches every customer row with the same customer ID.
Reports that only need totals pre-aggregate orders by customer, so the join sees one row per
customer regardless of order volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    isnull,
    spark_partition_id,
)

from wharfline.operators.joins import lookup
from wharfline.operators.percentiles import exact_percentiles

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_PROBE_SIZES = (100, 3000, 100_000)


def customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join orders to customer details, dropping orders with no matching customer."""
    details = customers.selectExpr(
        "customer_id", "name AS customer_name", "email", "country"
    )
    return orders.join(details, "customer_id").select(
        "order_id", *details.columns, "product", "amount", "order_date"
    )


def preview(orders: DataFrame, customers: DataFrame, size: int = 5) -> DataFrame:
    """Return ``size`` arbitrary rows of ``customer_orders``, or all rows if there are fewer.

    Broadcast-joins progressively larger samples of orders to the customers until there are enough
    rows. Falls back to joining the full tables only if the largest sample yields too few.
    """
    spark = orders.sparkSession
    for probe_size in _PROBE_SIZES:
        # Unlike a limit inside a query plan, ``take`` scans only the partitions it needs.
        probe_rows = orders.filter("customer_id IS NOT NULL").take(probe_size)
        probe_df = broadcast(spark.createDataFrame(probe_rows, orders.schema))
        joined = customer_orders(probe_df, customers)
        rows = joined.take(size)
        if len(rows) == size or len(probe_rows) < probe_size:
            return spark.createDataFrame(rows, joined.schema)
    return customer_orders(orders, customers).limit(size)


def join_order_totals(
    orders: DataFrame, customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each customer row to its ``orders`` count and total ``amount``, grouped by ``by``."""
    totals = orders.groupBy("customer_id", *by).agg(
        count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    return lookup(
        customers.withColumnRenamed("name", "customer_name"), totals, ["customer_id"]
    )


def orders_by_date(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all joined orders sorted by their date string, nulls last."""
    # The extra sort keys let Spark split a skewed date, or even duplicate rows, across partitions.
    return (
        customer_orders(orders, customers)
        .withColumn("origin", spark_partition_id())
        .orderBy(asc_nulls_last("order_date"), asc_nulls_last("order_id"), "origin")
        .drop("origin")
    )


def spend_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order count and spend per customer name and country, highest spend first.

    Customers with the same name and country are aggregated together.
    """
    return (
        join_order_totals(orders, customers)
        .groupBy("customer_name", "country")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("total_spent"))
        .orderBy(desc_nulls_last("total_spent"), "customer_name", "country")
    )


def revenue_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue per country, highest first."""
    return (
        join_order_totals(orders, customers)
        .groupBy("country")
        .agg(F.sum("amount").alias("revenue"))
        .orderBy(desc_nulls_last("revenue"), "country")
    )


def orders_per_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order count per customer name, highest first."""
    return (
        join_order_totals(orders, customers)
        .groupBy("customer_name")
        .agg(F.sum("orders").alias("orders"))
        .orderBy(desc("orders"), "customer_name")
    )


def country_product_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate order count, distinct buyers and revenue over a country-product cube.

    ``level`` is 0 per country and product, 1 per country, 2 per product and 3 for the grand total.
    """
    return orders.sparkSession.sql(
        """
        SELECT int(grouping_id()) AS level, country, product, sum(orders) AS orders,
               count(DISTINCT customer_id) AS buyers, sum(amount) AS revenue
        FROM {totals}
        GROUP BY CUBE (country, product)
        """,
        totals=join_order_totals(orders, customers, ["product"]),
    )


def amount_percentiles_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact order amount percentiles and the count of ``priced`` orders per country."""
    joined = customer_orders(orders, customers)
    percentiles = exact_percentiles(joined, ["country"], "amount", PERCENTILES)
    return percentiles.withColumnRenamed("count", "priced")


def matched_and_unmatched(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the full outer join of orders and customers.

    ``side`` is ``both``, ``order_only`` or ``customer_only``. Spark cannot split a skewed key in a
    full outer join, so this unions a left join and an anti join, where it can.
    """
    buyer_ids = orders.select("customer_id").distinct()
    return orders.sparkSession.sql(
        """
        SELECT if(c.customer_id IS NULL, 'order_only', 'both') AS side,
               o.customer_id, o.order_id, o.amount, c.name AS customer_name, c.country
        FROM {orders} AS o
        LEFT JOIN {customers} AS c ON c.customer_id = o.customer_id
        UNION ALL
        SELECT 'customer_only', customer_id, NULL, NULL, name, country FROM {without_orders}
        """,
        orders=orders,
        customers=customers,
        without_orders=lookup(customers, buyer_ids, ["customer_id"], "left_anti"),
    )


def filter_orders(
    joined: DataFrame,
    countries: Sequence[str],
    year: int,
    excluded_word: str,
    amounts: tuple[float, float],
) -> DataFrame:
    """Filter joined orders by country, year and amount range, keeping null amounts.

    Excludes products containing ``excluded_word`` and drops the ``email`` column.
    """
    return joined.filter(
        col("country").isin(*countries)
        & col("order_date").startswith(f"{year}-")
        & ~col("product").contains(excluded_word)
        & (isnull("amount") | col("amount").between(*amounts))
    ).drop("email")
