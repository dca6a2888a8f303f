"""Plans for the reports that join orders to customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wharfline.plans.inputs import read_orders_and_customers
from wharfline.reports import sales, trends


def orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders joined to customer details, sorted by order date."""
    return sales.orders_by_date(*read_orders_and_customers(spark, data_dir))


def spend_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and total spend by customer name and country, highest spend first."""
    return sales.spend_by_customer(*read_orders_and_customers(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country in descending order."""
    return sales.revenue_by_country(*read_orders_and_customers(spark, data_dir))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per customer name in descending order."""
    return sales.orders_per_customer(*read_orders_and_customers(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary joined orders as a preview."""
    return sales.preview(*read_orders_and_customers(spark, data_dir))


def mid_size_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2024 non-lamp orders in the three main markets with an amount of 50-500 or null."""
    joined_df = sales.customer_orders(*read_orders_and_customers(spark, data_dir))
    return sales.filter_orders(
        joined_df, ["US", "DE", "FR"], 2024, "lamp", amounts=(50, 500)
    )


def matched_and_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders and customers, labeling each row with its match status."""
    return sales.matched_and_unmatched(*read_orders_and_customers(spark, data_dir))


def country_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers and revenue by country and product, with subtotals and grand total."""
    return sales.country_product_totals(*read_orders_and_customers(spark, data_dir))


def amount_percentiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of order amounts per country."""
    return sales.amount_percentiles_by_country(
        *read_orders_and_customers(spark, data_dir)
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per country with month-over-month and year-over-year ratios."""
    return trends.monthly_revenue_growth(*read_orders_and_customers(spark, data_dir))


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per country for the first four weeks of 2025 from 2023-2024 data."""
    orders_df, customers_df = read_orders_and_customers(spark, data_dir)
    return trends.order_volume_forecast(
        orders_df, customers_df, date(2023, 1, 1), date(2024, 12, 31)
    )
