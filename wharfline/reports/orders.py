"""Order-level reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    try_divide,
)

from wharfline.functions.dates import any_day, iso_day, iso_month
from wharfline.functions.evaluation import evaluate_once
from wharfline.operators.ordering import top_per_group, with_neighbours
from wharfline.scratch import spool


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a valid ``yyyy-MM-dd`` date, parsed into ``order_day``."""
    parsed_orders = orders.withColumn("order_day", evaluate_once(iso_day("order_date")))
    return parsed_orders.filter("order_day IS NOT NULL")


def filter_orders_between(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return orders with a valid date in the given inclusive range.

    Dates are compared as strings so that predicate pushdown can skip files.
    """
    in_range = col("order_date").between(start_date.isoformat(), end_date.isoformat())
    return filter_dated_orders(orders.filter(in_range))


def filter_dated_purchases(orders: DataFrame) -> DataFrame:
    """Return orders with a valid date and a non-null ``customer_id``."""
    return filter_dated_orders(orders.filter("customer_id IS NOT NULL"))


def typed_orders(orders: DataFrame) -> DataFrame:
    """Cast order columns to their target types and add a size class. Failed casts yield null."""
    return orders.withColumn("order_day", iso_day("order_date")).selectExpr(
        "order_id",
        r"try_cast(regexp_extract(order_id, r'\AO(\d{1,18})\z') AS bigint) AS order_number",
        "coalesce(nullif(customer_id, ''), 'unknown') AS buyer",
        "order_day",
        "try_cast(amount AS decimal(18, 2)) AS total",
        """CASE WHEN amount IS NULL THEN 'missing' WHEN amount < 0 THEN 'credit'
                WHEN amount < 50 THEN 'small' WHEN amount < 500 THEN 'medium'
                ELSE 'large' END AS size_class""",
    )


def order_calendar(orders: DataFrame, today: date) -> DataFrame:
    """Parse order dates in any supported format and derive calendar fields and a due date."""
    return orders.withColumn("order_day", any_day("order_date")).selectExpr(
        "order_id",
        "order_date",
        "order_day",
        "date_sub(order_day, weekday(order_day)) AS week_start",
        "weekofyear(order_day) AS iso_week",
        "quarter(order_day) AS quarter_no",
        "last_day(order_day) AS month_end",
        "add_months(order_day, 1) AS due_day",
        f"datediff(DATE '{today}', order_day) AS age_days",
    )


def largest_orders(orders: DataFrame, size: int, offset: int = 0) -> DataFrame:
    """Return one page of orders by descending amount, with the overall rank in ``place``."""
    tiebreakers = [asc_nulls_last(name) for name in orders.columns if name != "amount"]
    top_orders = top_per_group(
        orders, [], [desc_nulls_last("amount"), *tiebreakers], offset + size
    )
    return top_orders.filter(col("place") > offset).select("place", *orders.columns)


def unusually_large_orders(orders: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return orders whose amount exceeds both twice the customer's mean and the overall mean.

    ``tolerance`` prevents floating-point error from flagging an amount equal to a threshold.
    """
    customer_totals = orders.groupBy("customer_id").agg(
        F.sum("amount").alias("total"), count("amount").alias("amounts")
    )
    customer_means = spool(
        customer_totals.withColumn("customer_mean", try_divide("total", "amounts"))
    )
    return orders.sparkSession.sql(
        """
        WITH compared AS (
            SELECT order_id, customer_id, amount, customer_mean,
                   (SELECT try_divide(sum(total), sum(amounts)) FROM {means}) AS overall_mean
            FROM {orders} JOIN {means} USING (customer_id)
        )
        SELECT * FROM compared
        WHERE amount - 2 * customer_mean > :margin AND amount - overall_mean > :margin
        """,
        args={"margin": tolerance},
        orders=orders,
        means=customer_means,
    )


def monthly_distinct_counts(orders: DataFrame) -> DataFrame:
    """Return exact distinct counts of rows, orders, customers and products per month."""
    return orders.sparkSession.sql(
        """
        WITH versions AS (
            SELECT order_month, order_id, count(*) AS copies
            FROM {orders}
            GROUP BY order_month, order_id, customer_id, product, amount, order_date
        ),
        order_counts AS (
            SELECT order_month, sum(copies) AS row_count, count(*) AS distinct_rows,
                   count(DISTINCT order_id) AS order_ids
            FROM versions
            GROUP BY order_month
        ),
        purchase_counts AS (
            SELECT order_month, count(DISTINCT customer_id) AS customers,
                   count(DISTINCT product) AS products,
                   count(customer_id, product) AS customer_products
            FROM (SELECT DISTINCT order_month, customer_id, product FROM {orders})
            GROUP BY order_month
        )
        SELECT o.*, customers, products, customer_products
        FROM order_counts AS o JOIN purchase_counts AS p ON p.order_month <=> o.order_month
        """,
        orders=orders.withColumn("order_month", iso_month("order_date")),
    )


def amount_magnitudes(orders: DataFrame) -> DataFrame:
    """Bucket payments and credits by order of magnitude, with range, geometric mean and RMS."""
    return orders.sparkSession.sql(
        """
        WITH sizes AS (
            SELECT int(sign(amount)) AS direction, abs(amount) AS size,
                   int(rint(log10(abs(amount)))) AS nearest
            FROM {orders}
            WHERE amount <> 0
        ),
        -- A logarithm can land on the wrong side of a whole number, so a comparison decides.
        classes AS (
            SELECT direction, size, nearest - int(size < double('1e' || nearest)) AS magnitude
            FROM sizes
        ),
        -- Squares are taken in units of the class, where they cannot overflow.
        summary AS (
            SELECT direction, magnitude, unit, count(*) AS orders,
                   min(size) AS low, max(size) AS high,
                   avg(ln(size)) AS mean_log, avg(pow(size / unit, 2)) AS mean_square
            FROM (SELECT *, pow(10, greatest(magnitude, -300)) AS unit FROM classes)
            GROUP BY direction, magnitude, unit
        )
        -- Spark's floor and ceil return a bigint, which a large amount would not fit.
        SELECT direction, magnitude, orders,
               rint(low) - int(rint(low) > low) AS low_whole,
               rint(high) + int(rint(high) < high) AS high_whole,
               exp(mean_log) AS geometric_mean,
               sqrt(mean_square) * unit AS root_mean_square
        FROM summary
        """,
        orders=orders,
    )


def order_history(orders: DataFrame) -> DataFrame:
    """Number each customer's dated orders in sequence and add lag, lead, first and last values."""
    sort_cols = [
        asc_nulls_last(name) for name in ("order_day", "order_id", "product", "amount")
    ]
    purchases = filter_dated_purchases(orders).drop("order_date")
    ranked_orders = with_neighbours(
        purchases, ["customer_id"], sort_cols, ["order_day", "amount", "product"]
    )
    return ranked_orders.selectExpr(
        "customer_id",
        "place AS order_no",
        "order_id",
        "order_day",
        "datediff(order_day, previous_order_day) AS days_since_previous",
        "next_amount",
        "first_product",
        "last_product",
    )
