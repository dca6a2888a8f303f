"""A summary table of sales per day and product, created and appended to with Spark SQL."""

from datetime import date

from pyspark.sql import DataFrame

from wharfline.reports.orders import filter_dated_orders
from wharfline.sources.catalog import Database

TABLE = "daily_product_sales"

_SUMMARY_SQL = """
    SELECT order_day, product, count(*) AS orders, sum(amount) AS revenue
    FROM {orders}
    GROUP BY order_day, product
"""


def create(database: Database, orders: DataFrame, before: date) -> None:
    """Create or replace the summary table from orders dated earlier than ``before``."""
    historical_orders = filter_dated_orders(orders).filter(
        f"order_day < DATE '{before}'"
    )
    database.publish_query(TABLE, _SUMMARY_SQL, orders=historical_orders)


def extend(database: Database, orders: DataFrame, since: date) -> None:
    """Append summary rows for orders dated on or after ``since``, keeping the existing rows."""
    database.spark.sql(
        f"INSERT INTO {database.sql_name(TABLE)} {_SUMMARY_SQL}",
        orders=filter_dated_orders(orders).filter(f"order_day >= DATE '{since}'"),
    )
