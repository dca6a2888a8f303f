"""Plans for the customer reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wharfline.plans import inputs
from wharfline.reports import customers, estimates, segments


def cleaned_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and parse customer names, email addresses and country codes."""
    return customers.clean_contacts(inputs.customers(spark, data_dir))


def lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have placed orders, but none since the start of Q4 2024."""
    orders_df, customers_df = inputs.read_orders_and_customers(spark, data_dir)
    return customers.lapsed_customers(orders_df, customers_df, since=date(2024, 10, 1))


def country_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by order count within each country."""
    return customers.country_rankings(
        *inputs.read_orders_and_customers(spark, data_dir)
    )


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative and rolling spend per customer and day."""
    return customers.daily_spend(inputs.orders(spark, data_dir))


def exploded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's products as a sorted array, then explode the stored arrays."""
    product_lists_df = customers.collect_product_lists(inputs.orders(spark, data_dir))
    published_df = inputs.create_reports_database(spark).publish(
        "customer_products", product_lists_df
    )
    return customers.explode_product_lists(published_df)


def month_map_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's monthly order counts as a map, then summarise the stored maps."""
    month_maps_df = customers.build_month_maps(inputs.orders(spark, data_dir))
    published_df = inputs.create_reports_database(spark).publish(
        "customer_months", month_maps_df
    )
    return customers.summarize_month_maps(published_df, year=2024)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(inputs.orders(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return customers.rfm_scores(inputs.orders(spark, data_dir))


def linked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by linking customer IDs that share email addresses."""
    return customers.resolve_identities(inputs.customers(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchasing behaviour."""
    return segments.customer_segments(inputs.orders(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one sketch per day, then estimate active customers from the stored sketches."""
    summaries_df = estimates.daily_summaries(inputs.orders(spark, data_dir))
    published_df = inputs.create_reports_database(spark).publish(
        "daily_customers", summaries_df
    )
    return estimates.active_customers(published_df)
