"""Database names, table names and ingestion column mappings for the shop."""

from wharfline.operators.mapping import identity_mapping

DATABASE = "sales_db"
REPORTS_DATABASE = "sales_reports"

CUSTOMERS = "customers"
ORDERS = "orders"
CUSTOMER_ORDERS = "customer_orders"

# Orders added by incremental refreshes since ``ORDERS`` was loaded, with their source file names.
DELIVERED_ORDERS = "delivered_orders"

CUSTOMER_MAPPING = identity_mapping(
    customer_id="string", name="string", email="string", country="string"
)
ORDER_MAPPING = identity_mapping(
    order_id="string",
    customer_id="string",
    product="string",
    amount="double",
    order_date="string",
)
MAPPINGS = {CUSTOMERS: CUSTOMER_MAPPING, ORDERS: ORDER_MAPPING}
