"""Expected results of the plans in ``tables``, as DuckDB queries."""

from wharfline.plans.inputs_sql import DATED_ORDERS, EVENTS, JOINED, ORDER_COLUMNS, day

CUSTOMER_ORDERS = f"FROM {JOINED}"

TAB_SEPARATED_ORDERS = f"""
    SELECT coalesce(order_id, '') AS order_id, customer_id,
           coalesce(customer_name, '') AS customer_name, coalesce(email, '') AS email,
           coalesce(country, '') AS country, coalesce(product, '') AS product, amount,
           coalesce(order_date, '') AS order_date
    FROM {JOINED}
"""

CUSTOMER_ACTIVITY_TEXT = """
    SELECT coalesce(c.customer_id, '') AS customer_id, coalesce(name, '') AS name,
           coalesce(email, '') AS email, coalesce(country, '') AS country,
           (SELECT count(*) FROM warehouse_orders AS o
            WHERE o.customer_id = c.customer_id)::VARCHAR AS orders,
           coalesce((SELECT max(order_date) FROM warehouse_orders AS o
                     WHERE o.customer_id = c.customer_id), '') AS last_order_date
    FROM warehouse_customers AS c
"""

CREDITS_BY_COUNTRY = """
    SELECT country, count(DISTINCT listing) AS customers, count(*) AS credits,
           -sum(amount) AS credited
    FROM (SELECT *, row_number() OVER () AS listing FROM warehouse_customers)
    JOIN warehouse_orders USING (customer_id)
    WHERE amount < 0
    GROUP BY country
"""

REPUBLISHED_CUSTOMERS = """
    SELECT customer_id, name AS customer_name, country,
           (SELECT count(*) FROM warehouse_orders AS o
            WHERE o.customer_id = c.customer_id) AS order_count
    FROM warehouse_customers AS c
"""

_TABLES = {"customers": "warehouse_customers", "orders": "warehouse_orders"}

TABLE_INVENTORY = " UNION ALL ".join(f"""
    SELECT '{table_name}' AS table_name, column_name, (row_number() OVER ())::INT AS ordinal,
           CASE column_type WHEN 'DOUBLE' THEN 'double' ELSE 'string' END AS data_type,
           'parquet' AS classification, (SELECT count(*) FROM {relation}) AS row_count
    FROM (DESCRIBE FROM {relation})
    """ for table_name, relation in {**_TABLES, "customer_orders": JOINED}.items())

DAILY_PRODUCT_SALES = f"""
    SELECT order_day, product, count(*) AS orders, sum(amount) AS revenue
    FROM {DATED_ORDERS}
    GROUP BY ALL
"""

COMPACTED_ORDERS = (
    f"SELECT {ORDER_COLUMNS}, count(*) AS copies FROM warehouse_orders GROUP BY ALL"
)

INVALID_ORDERS = f"""
    SELECT *, concat_ws(',',
        CASE WHEN order_id IS NULL OR order_id = '' THEN 'no_order_id'
             WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'repeated_order_id' END,
        CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'no_customer_id'
             WHEN NOT EXISTS (FROM warehouse_customers AS c WHERE c.customer_id = o.customer_id)
             THEN 'unknown_customer' END,
        CASE WHEN amount IS NULL THEN 'no_amount' END,
        CASE WHEN {day("order_date")} IS NULL THEN 'bad_date' END) AS problems
    FROM warehouse_orders AS o
    QUALIFY problems <> ''
"""

_TEXT_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table_name}' AS table_name, column_name, sum(n)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
           count(cell) AS distinct_count, max(n) FILTER (cell IS NOT NULL) AS top_count,
           first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
           min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
           NULL::DOUBLE AS min_number, NULL::DOUBLE AS max_number
    FROM (
        SELECT column_name, cell, count(*) AS n
        FROM {relation}
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(lambda c: c <> 'amount')))
        GROUP BY ALL
    )
    GROUP BY column_name
    """ for table_name, relation in _TABLES.items())

COLUMN_PROFILES = f"""
    {_TEXT_PROFILES}
    UNION ALL
    SELECT 'orders', 'amount', count(*), count(*) - count(amount), count(DISTINCT amount),
           max(n) FILTER (amount IS NOT NULL), NULL, NULL, NULL, min(amount), max(amount)
    FROM (SELECT amount, count(*) OVER (PARTITION BY amount) AS n FROM warehouse_orders)
"""

JOIN_FANOUT = """
    WITH repeated AS (
        SELECT customer_id, count(*) AS customer_rows,
               count(DISTINCT (name, email, country)) AS versions
        FROM warehouse_customers
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
        HAVING count(*) > 1
    )
    SELECT r.*, count(o.customer_id) AS order_rows,
           count(o.customer_id) * (customer_rows - 1) AS extra_rows,
           coalesce(sum(amount), 0) * (customer_rows - 1) AS extra_revenue
    FROM repeated AS r LEFT JOIN warehouse_orders AS o ON o.customer_id = r.customer_id
    GROUP BY r.customer_id, customer_rows, versions
"""

RECONCILED_ORDERS = f"""
    SELECT message_id, e.order_id, e.amount, count(o.order_id) AS stored_rows,
           CASE WHEN e.order_id IS NULL THEN 'no_id'
                WHEN count(o.order_id) = 0 THEN 'missing'
                WHEN bool_or(abs(o.amount - e.amount) < 0.005::DOUBLE
                             OR o.amount IS NULL AND e.amount IS NULL) THEN 'matched'
                ELSE 'amount_differs' END AS status
    FROM {EVENTS} AS e LEFT JOIN warehouse_orders AS o ON o.order_id = e.order_id
    WHERE event = 'order_placed'
    GROUP BY message_id, e.order_id, e.amount
"""

ACCOUNTS_SCRIPT = """
    FROM (VALUES ('list', 'ledger', NULL), ('list', 'accounts', NULL),
                 ('describe', 'order_id', 'string'), ('describe', 'customer_id', 'string'),
                 ('describe', 'amount', 'double')) AS known(result, name, data_type)
    UNION ALL BY NAME
    SELECT 'select' AS result, customer_id, count(*) AS entries,
           sum(amount) FILTER (amount > 0) AS paid, sum(amount) FILTER (amount < 0) AS credited
    FROM warehouse_orders
    WHERE amount <> 0
    GROUP BY customer_id
"""

REOPENED_LAKE = """
    WITH order_counts AS (
        SELECT customer_id, count(*) AS orders
        FROM warehouse_orders
        WHERE customer_id IS NOT NULL
        GROUP BY ALL
    )
    SELECT 'join' AS result, NULL::TEXT AS database_name, NULL::TEXT AS table_name, country,
           count(*) AS row_count, sum(orders)::BIGINT AS orders
    FROM warehouse_customers JOIN order_counts USING (customer_id)
    GROUP BY country
    UNION ALL BY NAME
    SELECT 'catalog' AS result, *
    FROM (VALUES ('sales_db', 'customers', (SELECT count(*) FROM warehouse_customers)),
                 ('sales_db', 'orders', (SELECT count(*) FROM warehouse_orders)),
                 ('sales_reports', 'order_counts', (SELECT count(*) FROM order_counts)),
                 ('staging', NULL, NULL)) AS found(database_name, table_name, row_count)
"""
