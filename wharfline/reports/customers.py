"""Reports on customers and their purchasing behaviour."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    isnull,
    lower,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring,
    unix_date,
)

from wharfline.functions import text
from wharfline.functions.dates import iso_day, month_index, month_start
from wharfline.operators.graphs import connected_components
from wharfline.operators.joins import join_null_safe, lookup
from wharfline.operators.ordering import ntile, with_places
from wharfline.operators.percentiles import quantile_scores
from wharfline.reports.orders import filter_dated_purchases
from wharfline.reports.sales import join_order_totals
from wharfline.scratch import checkpoint

# Sentinel value the shop stores when a customer provides no email address.
PLACEHOLDER_EMAIL = "none@unknown.invalid"


def clean_contacts(customers: DataFrame) -> DataFrame:
    """Normalize each customer's name, email and country code, and derive fields from them."""
    normalized = customers.withColumns(
        {
            "clean_name": text.squeeze("name"),
            "clean_email": lower(text.strip("email")),
            "country": text.strip("country"),
        }
    )
    return normalized.withColumn(
        "first_word", text.first_word("clean_name")
    ).selectExpr(
        "customer_id",
        "clean_name",
        "first_word",
        "length(clean_name) AS name_length",
        "clean_email",
        r"nullif(regexp_extract(clean_email, r'\A[^@]+@([^@]+)\z'), '') AS email_domain",
        "left(clean_email, 1) || '***@' || email_domain AS masked_email",
        r"if(country RLIKE r'\A[A-Za-z]{2}\z', upper(country), NULL) AS country_code",
    )


def lapsed_customers(orders: DataFrame, customers: DataFrame, since: date) -> DataFrame:
    """Return customers who have at least one order, but none on or after ``since``."""
    last_order_date = F.max(iso_day("order_date")).alias("last_day")
    buyers = orders.groupBy("customer_id").agg(last_order_date)
    lapsed_buyers = buyers.filter(isnull("last_day") | (col("last_day") < since))
    return lookup(customers, lapsed_buyers, ["customer_id"], "left_semi")


def with_order_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add an order count to each customer row and drop the email column."""
    order_counts = orders.groupBy("customer_id").count()
    return lookup(customers, order_counts, ["customer_id"], "left").selectExpr(
        "customer_id",
        "name AS customer_name",
        "country",
        "coalesce(count, 0) AS order_count",
    )


def country_rankings(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customers by order count within each country, using four ranking methods.

    ``place`` is the row number, with ties broken by id. ``shared_place`` is the rank (with gaps
    after ties), ``dense_place`` is the dense rank (no gaps) and ``quartile`` is ``ntile(4)``.
    """
    order_counts = checkpoint(
        join_order_totals(orders, customers)
        .groupBy("country", "customer_id")
        .agg(F.sum("orders").alias("orders"))
    )
    # n orders yield fewer than sqrt(2n) distinct counts, so the window partitions stay small.
    rank_window = Window.partitionBy("country").orderBy(desc("orders"))
    ranks = (
        order_counts.groupBy("country", "orders")
        .count()
        .withColumn("shared_place", F.sum("count").over(rank_window) - col("count") + 1)
        .withColumn("dense_place", row_number().over(rank_window).cast("long"))
    )
    ranked_customers = with_places(
        order_counts, ["country"], [desc("orders"), "customer_id"]
    )
    return join_null_safe(ranked_customers, ranks, ["country", "orders"]).select(
        *order_counts.columns,
        "place",
        "shared_place",
        "dense_place",
        ntile(4).alias("quartile"),
    )


def daily_spend(orders: DataFrame) -> DataFrame:
    """Compute daily customer spend with a running total, 30-day sum and 3-row moving average."""
    # Aggregate by day first, so the date range bounds window partition size even for skewed keys.
    return orders.sparkSession.sql(
        """
        WITH days AS (
            SELECT customer_id, order_day, coalesce(sum(amount), 0) AS day_total
            FROM {purchases}
            GROUP BY customer_id, order_day
        )
        SELECT *,
               sum(day_total) OVER (PARTITION BY customer_id ORDER BY order_day
                                    ROWS UNBOUNDED PRECEDING) AS running_total,
               sum(day_total) OVER (PARTITION BY customer_id ORDER BY order_day
                                    RANGE 29 PRECEDING) AS total_30_days,
               avg(day_total) OVER (PARTITION BY customer_id ORDER BY order_day
                                    ROWS 2 PRECEDING) AS mean_last_3
        FROM days
        """,
        purchases=filter_dated_purchases(orders),
    )


def collect_product_lists(orders: DataFrame) -> DataFrame:
    """Collect each customer's distinct purchased products into a sorted ``products`` array."""
    purchases = orders.select("customer_id", "product").dropna().distinct()
    return purchases.groupBy("customer_id").agg(
        sort_array(collect_list("product")).alias("products")
    )


def explode_product_lists(product_lists: DataFrame) -> DataFrame:
    """Explode ``collect_product_lists``, adding position, brand, list size and last product."""
    exploded = product_lists.selectExpr(
        "*", "size(products) AS list_size", "element_at(products, -1) AS last_product"
    ).select("*", posexplode("products").alias("offset", "product"))
    return exploded.select(
        "customer_id",
        expr("offset + 1 AS place"),
        "product",
        text.first_word("product").alias("brand"),
        "list_size",
        "last_product",
    )


def build_month_maps(orders: DataFrame) -> DataFrame:
    """Build each customer's ``orders_by_month`` map from ``yyyy-MM`` to order count."""
    by_customer_month = filter_dated_purchases(orders).groupBy(
        "customer_id", expr("left(order_date, 7) AS month")
    )
    entries = sort_array(collect_list(struct("month", "count")))
    return (
        by_customer_month.count()
        .groupBy("customer_id")
        .agg(map_from_entries(entries).alias("orders_by_month"))
    )


def summarize_month_maps(month_maps: DataFrame, year: int) -> DataFrame:
    """Summarize the output of ``build_month_maps`` for each customer.

    Includes the first and busiest months, and the order counts for ``year`` and its December.
    """
    year_map_expr = (
        f"map_filter(orders_by_month, (month, n) -> month LIKE '{year:d}-%')"
    )
    return month_maps.selectExpr(
        "*", "array_max(map_values(orders_by_month)) AS busiest_orders"
    ).selectExpr(
        "customer_id",
        "size(orders_by_month) AS months",
        "array_min(map_keys(orders_by_month)) AS first_month",
        """array_min(map_keys(map_filter(orders_by_month, (month, n) -> n = busiest_orders)))
           AS busiest_month""",
        "busiest_orders",
        f"aggregate(map_values({year_map_expr}), 0L, (total, n) -> total + n) AS orders_{year:d}",
        f"try_element_at(orders_by_month, '{year:d}-12') AS december_orders",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    customer_months = filter_dated_purchases(orders).select(
        "customer_id", month_index("order_day").alias("month")
    )
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        customer_months.distinct()
        .withColumn("first", cohort_month)
        .groupBy("first", "month")
        .agg(count("*").alias("active"))
        .withColumn("cohort_size", F.max("active").over(Window.partitionBy("first")))
    )
    return cohort_activity.select(
        substring(month_start("first").cast("string"), 1, 7).alias("cohort"),
        expr("month - first AS months_since"),
        "active",
        "cohort_size",
        expr("active / cohort_size AS retention"),
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend. Ties get the same score.

    Scores are quintiles: ``1 + floor(5 * p)``, where ``p`` is the fraction of customers with a
    smaller value. ``spend_cents`` is null if it overflows a long, but the score is still correct.
    An amount of 10**24 or more raises an error instead of being silently ignored.
    """
    customer_metrics = checkpoint(
        filter_dated_purchases(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_day").alias("last_day"),
            count("*").alias("orders"),
            expr("coalesce(sum(cast(amount AS decimal(26, 2))), 0) * 100 AS cents"),
        )
    )
    measures = {
        "recency_score": unix_date("last_day"),
        "frequency_score": col("orders"),
        "spend_score": col("cents"),
    }
    return customer_metrics.select(
        "customer_id",
        "last_day",
        "orders",
        expr("try_cast(cents AS bigint) AS spend_cents"),
        *quantile_scores(customer_metrics, measures, 5),
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customer ids linked by shared email addresses, directly or transitively.

    ``identity_id`` is the smallest id in the group and ``accounts`` is the number of ids in it.
    """
    accounts = customers.filter("customer_id IS NOT NULL")
    emails = accounts.selectExpr(
        "customer_id AS a", "lower(trim(email)) AS address"
    ).filter(~col("address").isin("", PLACEHOLDER_EMAIL))
    # Link each id to the smallest id with the same email, so each needs only one edge per email.
    id_bounds = emails.groupBy("address").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    edges = lookup(emails, id_bounds.filter("b <> last"), ["address"]).select("a", "b")
    components = checkpoint(
        connected_components(edges).toDF("customer_id", "component")
    )
    identities = components.groupBy("component").agg(
        F.min("customer_id").alias("identity_id"), count("*").alias("accounts")
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(lookup(components, identities, ["component"]), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(identity_id, customer_id) AS identity_id",
            "coalesce(accounts, 1) AS accounts",
        )
    )
