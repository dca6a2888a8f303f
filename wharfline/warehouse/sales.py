"""The sales job: ingest raw files, build the joined table and publish the sales reports."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from wharfline.operators import json_lines
from wharfline.operators.joins import lookup
from wharfline.reports.sales import customer_orders
from wharfline.session import run_concurrently
from wharfline.sources.catalog import Database
from wharfline.warehouse.ingest import TableSpec, ingest
from wharfline.warehouse.shop import (
    CUSTOMER_ORDERS,
    CUSTOMERS,
    DELIVERED_ORDERS,
    ORDERS,
)

log = logging.getLogger(__name__)

# Using the source partition id as the last sort key lets Spark split tied rows, avoiding skew.
REPORTS = {
    "orders_by_date": """
        SELECT * EXCEPT (origin)
        FROM (SELECT *, spark_partition_id() AS origin FROM {table})
        ORDER BY order_date NULLS LAST, order_id NULLS LAST, origin
    """,
    "spend_by_customer": """
        SELECT customer_name, country, count(*) AS orders, sum(amount) AS total_spent
        FROM {table}
        GROUP BY ALL
        ORDER BY total_spent DESC NULLS LAST, customer_name, country
    """,
    "revenue_by_country": """
        SELECT country, sum(amount) AS revenue
        FROM {table}
        GROUP BY ALL
        ORDER BY revenue DESC NULLS LAST, country
    """,
}


def run(
    specs: Sequence[TableSpec], database: Database, reports_db: Database
) -> dict[str, DataFrame]:
    """Run the ingest, join and report stages, and return the reports published to ``reports_db``.

    A failed stage stops the job. Each stage overwrites its output, so the job is safe to rerun.
    Tables are rebuilt from the raw zones alone, discarding changes made by incremental refreshes.
    """
    ingest(database, specs)
    if database.stores(DELIVERED_ORDERS):
        database.republish(DELIVERED_ORDERS, database.table(DELIVERED_ORDERS).limit(0))
    publish_customer_orders(database)
    published_reports, _ = run_concurrently(
        database.spark,
        lambda: publish_reports(database, reports_db),
        lambda: report_row_counts(database),
    )
    return published_reports


def read_all_orders(database: Database) -> DataFrame:
    """Return the loaded orders plus those added by later incremental refreshes."""
    orders = database.table(ORDERS)
    if not database.stores(DELIVERED_ORDERS):
        return orders
    delivered_orders = database.table(DELIVERED_ORDERS).drop("file_name")
    return orders.unionByName(delivered_orders, allowMissingColumns=True)


def publish_customer_orders(database: Database) -> DataFrame:
    """Rebuild the joined table and read it back from the catalog."""
    joined = customer_orders(read_all_orders(database), database.table(CUSTOMERS))
    return database.publish(CUSTOMER_ORDERS, joined)


def report_row_counts(database: Database) -> dict[str, int]:
    """Log and return the row counts of the joined table and of its inputs."""
    # Counting a Parquet table reads only the file footers.
    tables = {name: database.table(name) for name in (CUSTOMERS, CUSTOMER_ORDERS)}
    tables[ORDERS] = read_all_orders(database)
    row_counts = run_concurrently(database.spark, *(df.count for df in tables.values()))
    counts_by_table = dict(zip(tables, row_counts))
    log.info("rows per table: %s", counts_by_table)
    return counts_by_table


def publish_reports(database: Database, reports_db: Database) -> dict[str, DataFrame]:
    """Publish each report as a table whose rows are sorted when read in file name order."""
    table = database.sql_name(CUSTOMER_ORDERS)
    tasks = (
        partial(reports_db.publish, name, database.spark.sql(query.format(table=table)))
        for name, query in REPORTS.items()
    )
    return dict(zip(REPORTS, run_concurrently(database.spark, *tasks)))


def count_rows_by_stage(specs: Sequence[TableSpec], database: Database) -> DataFrame:
    """Count the rows at each stage of a completed job, to detect dropped or duplicated rows."""
    spark = database.spark
    stages = {}
    for spec in specs:
        stages[f"{spec.name}_read"] = json_lines.filled(spec.raw_zone.lines(spark))
        stages[f"{spec.name}_loaded"] = database.table(spec.name)
        stages[f"{spec.name}_rejected"] = spark.read.parquet(spec.rejects_path)
    known_ids = database.table(CUSTOMERS).select("customer_id").distinct()
    stages["joined"] = database.table(CUSTOMER_ORDERS)
    stages["orders_unmatched"] = lookup(
        database.table(ORDERS), known_ids, ["customer_id"], "left_anti"
    )
    counts = (
        df.agg(lit(stage).alias("stage"), count("*").alias("row_count"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.union, counts)
