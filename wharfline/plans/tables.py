"""Plans that publish, validate and query the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wharfline.lake import Lake
from wharfline.operators.bags import union_with_label
from wharfline.operators.profiling import profile
from wharfline.plans import inputs
from wharfline.reports.customers import with_order_counts
from wharfline.reports.events import get_deduplicated_events
from wharfline.scratch import create_scratch_dir
from wharfline.sources import catalog, delimited
from wharfline.warehouse import daily_sales, quality, sales, shop, sql, upkeep

# A REBALANCE hint on the aggregated side of the join is the SQL equivalent of ``joins.lookup``.
CUSTOMER_ACTIVITY = """
    SELECT customer_id, name, email, country, coalesce(orders, 0) AS orders, last_order_date
    FROM customers
    LEFT JOIN (
        SELECT /*+ REBALANCE */ customer_id, count(*) AS orders, max(order_date) AS last_order_date
        FROM orders
        GROUP BY customer_id
    ) USING (customer_id)
"""

CREDITS_BY_COUNTRY = """
    SELECT country, count(*) AS customers, sum(credits) AS credits, sum(credited) AS credited
    FROM customers
    JOIN (
        SELECT /*+ REBALANCE */ customer_id, count(*) AS credits, -sum(amount) AS credited
        FROM orders
        WHERE amount < 0
        GROUP BY customer_id
    ) USING (customer_id)
    GROUP BY country
    ORDER BY credited DESC
"""

ORDERS_BY_COUNTRY = """
    SELECT country, count(*) AS row_count, sum(orders) AS orders
    FROM sales_db.customers JOIN sales_reports.order_counts USING (customer_id)
    GROUP BY country
"""

ACCOUNTS_SCRIPT = [
    "CREATE DATABASE marts LOCATION {marts}",
    """CREATE TABLE marts.ledger USING parquet LOCATION {ledger}
       AS SELECT order_id, customer_id, amount FROM orders WHERE amount > 0""",
    """CREATE VIEW marts.accounts AS
       SELECT customer_id, count(*) AS entries, sum(amount) FILTER (WHERE amount > 0) AS paid,
              sum(amount) FILTER (WHERE amount < 0) AS credited
       FROM marts.ledger
       GROUP BY customer_id""",
    """CREATE TABLE marts.credits USING parquet LOCATION {credits}
       AS SELECT order_id, customer_id, amount FROM orders WHERE amount < 0""",
    "INSERT INTO marts.ledger SELECT * FROM marts.credits",
    "DROP TABLE marts.credits",
    "SHOW TABLES IN marts",
    "DESCRIBE marts.ledger",
    "SELECT * FROM marts.accounts",
]


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the orders and customers tables, publish the result and read it from the catalog."""
    database = _create_database_with_joined_table(spark, data_dir)
    sales.report_row_counts(database)
    return database.table(shop.CUSTOMER_ORDERS)


def tab_separated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the joined table as gzipped TSV using its fully qualified name, then read it back."""
    database = _create_database_with_joined_table(spark, data_dir)
    qualified_name = f"{sql.SESSION_CATALOG}.{database.sql_name(shop.CUSTOMER_ORDERS)}"
    query = sales.REPORTS["orders_by_date"].format(table=qualified_name)
    exported = sql.export(
        spark,
        query,
        _create_export_path(spark),
        separator=delimited.TSV,
        compressed=True,
    )
    return exported.withColumn("amount", col("amount").try_cast("double"))


def customer_activity_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SQL with unqualified table names, export it as CSV and read it back as strings."""
    database = inputs.create_snapshot_database(spark, data_dir)
    return sql.export(
        spark, CUSTOMER_ACTIVITY, _create_export_path(spark), database.name
    )


def user_query(
    spark: SparkSession, data_dir: str, query: str = CREDITS_BY_COUNTRY
) -> DataFrame:
    """Run an ad hoc query on the shop's three tables. Defaults to credits by country."""
    return sql.select(
        spark, query, _create_database_with_joined_table(spark, data_dir).name
    )


def accounts_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL script that builds a ledger table and a view, and union its last three results."""
    marts_db = inputs.create_scratch_database(spark, "marts")
    marts_db.detach()
    locations = {
        name: catalog.quote_literal(marts_db.folder(name))
        for name in ("ledger", "credits")
    }
    statements = [
        template.format(marts=catalog.quote_literal(marts_db.root), **locations)
        for template in ACCOUNTS_SCRIPT
    ]
    database = inputs.create_snapshot_database(spark, data_dir)
    *_, tables, ledger_schema, accounts = sql.run_script(
        spark, statements, database.name
    )
    results = {
        "list": tables.selectExpr("tableName AS name"),
        "describe": ledger_schema.selectExpr("col_name AS name", "data_type"),
        "select": accounts,
    }
    return union_with_label("result", results)


def reopened_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three databases, rediscover them from the lake path and run a cross-database join."""
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    sales_db, reports_db, staging_db = map(
        lake.database, (shop.DATABASE, shop.REPORTS_DATABASE, "staging")
    )
    sales_db.publish(shop.CUSTOMERS, inputs.customers(spark, data_dir))
    orders = sales_db.publish(shop.ORDERS, inputs.orders(spark, data_dir))
    orders_by_customer = orders.filter("customer_id IS NOT NULL").groupBy("customer_id")
    reports_db.publish(
        "order_counts", orders_by_customer.agg(count("*").alias("orders"))
    )
    for database in (sales_db, reports_db, staging_db):
        database.detach()

    inventory = Lake(spark, lake.path).contents()
    results = union_with_label(
        "result", {"catalog": inventory, "join": sql.select(spark, ORDERS_BY_COUNTRY)}
    )
    return results.select(
        "result", "database_name", "table_name", "country", "row_count", "orders"
    )


def republished_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customers table, then republish it with a different schema and location."""
    database = inputs.create_scratch_database(spark)
    customers = database.publish(shop.CUSTOMERS, inputs.customers(spark, data_dir))
    customers_with_counts = with_order_counts(inputs.orders(spark, data_dir), customers)
    return database.republish(shop.CUSTOMERS, customers_with_counts)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shop's three tables, then list them using only catalog metadata."""
    return catalog.build_inventory(
        spark, _create_database_with_joined_table(spark, data_dir).name
    )


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the daily summary from pre-2024 orders in SQL, then load later ones incrementally."""
    database = inputs.create_reports_database(spark)
    orders = inputs.orders(spark, data_dir)
    daily_sales.create(database, orders, before=date(2024, 1, 1))
    daily_sales.extend(database, orders, since=date(2024, 1, 1))
    return database.table(daily_sales.TABLE)


def compacted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the orders table, removing duplicate rows introduced by repeated loads."""
    return upkeep.compact(inputs.create_snapshot_database(spark, data_dir), shop.ORDERS)


def invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the orders and return the quarantined rows with their validation errors."""
    database = inputs.create_scratch_database(spark, "sales_quality")
    quality.validate_orders(
        database, *inputs.read_orders_and_customers(spark, data_dir)
    )
    return database.table(quality.QUARANTINED_ORDERS)


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the customers and orders tables."""
    orders, customers = inputs.read_orders_and_customers(spark, data_dir)
    return union_with_label(
        "table_name", {shop.CUSTOMERS: profile(customers), shop.ORDERS: profile(orders)}
    )


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer ids with the extra rows and revenue caused by join fan-out."""
    return quality.compute_join_fanout(
        *inputs.read_orders_and_customers(spark, data_dir)
    )


def reconciled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the queue's order events against warehouse orders by id and amount."""
    order_events = get_deduplicated_events(
        inputs.messages(spark, data_dir), "order_placed", "order_id", "amount"
    )
    return quality.reconcile(order_events, inputs.orders(spark, data_dir))


def _create_export_path(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "export") + "/result"


def _create_database_with_joined_table(
    spark: SparkSession, data_dir: str
) -> catalog.Database:
    database = inputs.create_snapshot_database(spark, data_dir)
    sales.publish_customer_orders(database)
    return database
