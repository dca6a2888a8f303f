"""Plans for the order and product reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wharfline.plans import inputs
from wharfline.reports import estimates, orders, products


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with typed columns and a size class based on amount."""
    return orders.typed_orders(inputs.orders(spark, data_dir))


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's date, calendar fields, due date and age as of 2025-01-01."""
    return orders.order_calendar(inputs.orders(spark, data_dir), today=date(2025, 1, 1))


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders ranked 51 to 150 by descending amount."""
    return orders.largest_orders(inputs.orders(spark, data_dir), size=100, offset=50)


def unusually_large_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount exceeds both the overall mean and twice the customer's mean."""
    return orders.unusually_large_orders(inputs.orders(spark, data_dir))


def monthly_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rows, orders, customers and products per month."""
    return orders.monthly_distinct_counts(inputs.orders(spark, data_dir))


def amount_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments and credits by order of magnitude."""
    return orders.amount_magnitudes(inputs.orders(spark, data_dir))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically and add lag, lead, first and last values."""
    return orders.order_history(inputs.orders(spark, data_dir))


def product_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount and credit statistics for products with enough priced orders."""
    return products.amount_statistics(inputs.orders(spark, data_dir))


def declining_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each customer bought less often in 2024 than in 2023."""
    return products.declining_purchases(
        inputs.orders(spark, data_dir), earlier=2023, later=2024
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with buyers in common."""
    return products.bought_together(inputs.orders(spark, data_dir))


def estimated_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct buyer count per product."""
    return estimates.buyers_per_product(inputs.orders(spark, data_dir))


def estimated_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of order amounts per product."""
    return estimates.amount_percentiles_per_product(inputs.orders(spark, data_dir))
