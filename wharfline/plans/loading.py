"""Plans that read and ingest the source files."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wharfline.operators import json_lines
from wharfline.operators.bags import (
    union_with_counts,
    intersect_with_counts,
    union_with_label,
)
from wharfline.plans import inputs
from wharfline.session import run_concurrently
from wharfline.warehouse import history, ingest, sales, shop, unmapped, upkeep

# Maps order fields to the column names and types required by the accounting department.
LEDGER_MAPPING = [
    ("order_id", "string", "order_ref", "string"),
    ("customer_id", "string", "buyer_id", "string"),
    ("product", "string", "product_name", "string"),
    ("amount", "double", "total", "decimal(18,2)"),
    ("order_date", "string", "ordered_on", "date"),
]


def sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job end to end and return the union of its three stored reports."""
    database = inputs.create_scratch_database(spark)
    reports_db = inputs.create_reports_database(spark)
    reports = sales.run(inputs.get_table_specs(spark, data_dir), database, reports_db)
    return union_with_label(
        "report",
        {
            "orders": reports["orders_by_date"],
            "spend": reports["spend_by_customer"].withColumnRenamed(
                "total_spent", "amount"
            ),
            "revenue": reports["revenue_by_country"].withColumnRenamed(
                "revenue", "amount"
            ),
        },
    )


def ingested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer and order files into catalog tables and return their union."""
    database = inputs.create_scratch_database(spark)
    loaded_tables = ingest.ingest(database, inputs.get_table_specs(spark, data_dir))
    return union_with_label(
        "table_name", {table: database.table(table) for table in loaded_tables}
    )


def unmapped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources and their archive folders without a mapping and list the stored cells."""
    database = inputs.create_scratch_database(spark, "sales_unmapped")

    def load_cells(spec: ingest.TableSpec) -> DataFrame:
        sources = [spec.source, replace(spec.source, subfolder="archive/")]
        return unmapped.cells(
            unmapped.load(database, spec.name, sources, spec.rejects_path)
        )

    specs = inputs.get_table_specs(spark, data_dir)
    cell_dfs = run_concurrently(spark, *(partial(load_cells, spec) for spec in specs))
    return union_with_label(
        "table_name", {spec.name: df for spec, df in zip(specs, cell_dfs)}
    )


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both sources twice to simulate a retry and return the raw zone's file manifest."""
    specs = inputs.get_table_specs(spark, data_dir)
    for _ in range(2):
        run_concurrently(spark, *(partial(spec.land, spark) for spec in specs))
    return union_with_label(
        "table_name", {spec.name: spec.raw_zone.manifest(spark) for spec in specs}
    )


def raw_field_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of the landed files without applying a schema."""

    def profile_table(spec: ingest.TableSpec) -> DataFrame:
        spec.land(spark)
        return json_lines.profile_fields(spec.raw_zone.lines(spark))

    specs = inputs.get_table_specs(spark, data_dir)
    profile_dfs = run_concurrently(
        spark, *(partial(profile_table, spec) for spec in specs)
    )
    return union_with_label(
        "table_name", {spec.name: df for spec, df in zip(specs, profile_dfs)}
    )


def mapping_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the shop's mappings drop or set to null, per source file and field."""
    losses = {
        table: json_lines.count_mapping_losses(
            inputs.delivery(data_dir, table).numbered_lines(spark), mapping
        )
        for table, mapping in shop.MAPPINGS.items()
    }
    return union_with_label("table_name", losses)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records and quarantine invalid lines with their location and rejection reason."""
    sources = {table: inputs.delivery(data_dir, table) for table in shop.MAPPINGS}
    return ingest.quarantine(
        inputs.create_scratch_database(spark, "sales_quality"), sources
    )


def ledger_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming orders with a mapping that renames and casts every field."""
    database = inputs.create_scratch_database(spark, "ledger")
    spec = replace(inputs.spec(spark, data_dir, shop.ORDERS), mapping=LEDGER_MAPPING)
    ingest.ingest_table(database, spec)
    return database.table(spec.name)


def appended_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming orders to existing Parquet data that is not registered in the catalog."""
    database = inputs.create_scratch_database(spark)
    inputs.orders(spark, data_dir).write.parquet(database.folder(shop.ORDERS))
    ingest.append_delivery(database, inputs.spec(spark, data_dir, shop.ORDERS))
    return database.table(shop.ORDERS)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and join both sources and return the row count at each stage."""
    database = inputs.create_scratch_database(spark)
    specs = inputs.get_table_specs(spark, data_dir)
    ingest.ingest(database, specs)
    sales.publish_customer_orders(database)
    return sales.count_rows_by_stage(specs, database)


def known_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each ID and email pair across existing and incoming customers."""
    return union_with_counts(
        inputs.customers(spark, data_dir).select("customer_id", "email"),
        inputs.read_raw_records(spark, data_dir, shop.CUSTOMERS).select(
            "customer_id", "email"
        ),
    )


def already_loaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming orders that exactly match warehouse rows and would load as duplicates."""
    incoming_df = inputs.read_raw_records(spark, data_dir, shop.ORDERS)
    return intersect_with_counts(inputs.orders(spark, data_dir), incoming_df)


def merged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming customers and return each row with its merge outcome."""
    database = inputs.create_snapshot_database(spark, data_dir)
    return upkeep.merge_customers(
        database, inputs.spec(spark, data_dir, shop.CUSTOMERS)
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history with changed fields and validity ranges by source file."""
    lines_df = inputs.delivery(data_dir, shop.CUSTOMERS).numbered_lines(spark)
    return history.build_version_history(lines_df, shop.CUSTOMER_MAPPING, "customer_id")


def point_in_time_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming order to the latest customer record received as of its order date."""
    sources = (
        inputs.delivery(data_dir, table) for table in (shop.ORDERS, shop.CUSTOMERS)
    )
    return history.join_orders_to_customers_as_of(
        *(source.numbered_lines(spark) for source in sources)
    )


def merged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition orders by month, then upsert incoming orders into the affected partitions."""
    database = inputs.create_scratch_database(spark, "sales_by_month")
    upkeep.publish_by_month(database, shop.ORDERS, inputs.orders(spark, data_dir))
    return upkeep.merge_orders(database, inputs.spec(spark, data_dir, shop.ORDERS))


def refreshed_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the joined table, then refresh it with incoming customers and orders."""
    database = inputs.create_snapshot_database(spark, data_dir, "sales_refresh")
    sales.publish_customer_orders(database)
    return upkeep.refresh_customer_orders(
        database, *inputs.get_table_specs(spark, data_dir)
    )
