"""Reports on products."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from wharfline.operators.cooccurrence import count_cooccurrences
from wharfline.reports.orders import filter_orders_between
from wharfline.scratch import checkpoint


def amount_statistics(orders: DataFrame, min_count: int = 10) -> DataFrame:
    """Summarize amounts and credits for products with at least ``min_count`` non-null amounts."""
    return orders.sparkSession.sql(
        """
        SELECT product, count(*) AS orders, count(amount) AS priced,
               min(amount) AS min_amount, max(amount) AS max_amount,
               avg(amount) AS mean_amount, stddev_samp(amount) AS sd_amount,
               count_if(amount < 0) AS credits,
               sum(amount) FILTER (WHERE amount < 0) AS credit_total
        FROM {orders}
        GROUP BY product
        HAVING priced >= :at_least
        """,
        args={"at_least": min_count},
        orders=orders,
    )


def declining_purchases(orders: DataFrame, earlier: int, later: int) -> DataFrame:
    """Return customer-product pairs with fewer orders in year ``later`` than in ``earlier``.

    ``dropped`` flags pairs with no orders in the later year. Equivalent to counting the earlier
    year's purchases ``EXCEPT ALL`` the later year's, but computed in a single pass.
    """
    return orders.sparkSession.sql(
        """
        WITH counts AS (
            SELECT customer_id, product,
                   count_if(year(order_day) = :earlier) AS before,
                   count_if(year(order_day) = :later) AS after
            FROM {orders}
            GROUP BY customer_id, product
        )
        SELECT customer_id, product, before - after AS surplus, after = 0 AS dropped
        FROM counts
        WHERE before > after
        """,
        args={"earlier": earlier, "later": later},
        orders=filter_orders_between(orders, date(earlier, 1, 1), date(later, 12, 31)),
    )


def bought_together(orders: DataFrame, min_support: int = 3) -> DataFrame:
    """Return product pairs with at least ``min_support`` buyers in common, and their ``lift``."""
    purchases = checkpoint(
        orders.selectExpr("customer_id AS basket", "product AS item")
        .dropna()
        .distinct()
    )
    buyer_count = purchases.agg(count_distinct("basket")).scalar()
    return count_cooccurrences(purchases, min_support).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("both_buyers"),
        col("baskets_a").alias("buyers_a"),
        col("baskets_b").alias("buyers_b"),
        (
            expr("double(shared)") * buyer_count / expr("double(baskets_a) * baskets_b")
        ).alias("lift"),
    )
