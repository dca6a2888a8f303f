"""DuckDB reference queries for the plans in ``loading``."""

from wharfline.plans.inputs_sql import (
    ALL_LINES,
    CUSTOMER_COLUMNS,
    CUSTOMER_RECORDS,
    JOINED_COLUMNS,
    ORDER_COLUMNS,
    ORDER_RECORDS,
    day,
    kind,
)

_RAW_JOINED = f"""
    SELECT {JOINED_COLUMNS} FROM {ORDER_RECORDS} JOIN {CUSTOMER_RECORDS} USING (customer_id)
"""

_LATEST_CUSTOMERS = f"""
    SELECT {CUSTOMER_COLUMNS} FROM {CUSTOMER_RECORDS}
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
"""

SALES_REPORTS = f"""
    WITH joined AS ({_RAW_JOINED})
    SELECT 'orders' AS report, * FROM joined
    UNION ALL BY NAME
    SELECT 'spend' AS report, customer_name, country, sum(amount) AS amount, count(*) AS orders
    FROM joined GROUP BY customer_name, country
    UNION ALL BY NAME
    SELECT 'revenue' AS report, country, sum(amount) AS amount FROM joined GROUP BY country
"""

INGESTED_TABLES = f"""
    SELECT 'customers' AS table_name, {CUSTOMER_COLUMNS} FROM {CUSTOMER_RECORDS}
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, {ORDER_COLUMNS} FROM {ORDER_RECORDS}
"""

LANDED_FILES = f"""
    SELECT table_name, file_name, count(*) AS line_count, sum(strlen(line))::BIGINT AS byte_count
    FROM {ALL_LINES}
    GROUP BY ALL
"""

RAW_FIELD_PROFILES = f"""
    WITH objects AS (
        SELECT *, count(*) OVER (PARTITION BY table_name) AS total
        FROM {ALL_LINES} WHERE json_type(doc) = 'OBJECT'
    ),
    members AS (
        SELECT table_name, total, m.key AS field, {kind("m.value")} AS kind
        FROM objects, json_each(doc) AS m
        QUALIFY m.id = max(m.id) OVER (PARTITION BY table_name, file_name, line_no, m.key)
    )
    SELECT table_name, field, kind, count(*) AS records, count(*) / total AS share,
           count(nullif(kind, 'null')) OVER (PARTITION BY table_name, field) > 1 AS mixed
    FROM members
    GROUP BY table_name, field, kind, total
"""

_MAPPED_FIELDS = """
    SELECT 'customers' AS table_name, file_name, line_no,
           unnest(['customer_id', 'name', 'email', 'country']) AS field,
           unnest([customer_id, name, email, country]) IS NOT NULL AS converted
    FROM customers
    UNION ALL
    SELECT 'orders', file_name, line_no,
           unnest(['order_id', 'customer_id', 'product', 'amount', 'order_date']),
           unnest([order_id, customer_id, product, amount::VARCHAR, order_date]) IS NOT NULL
    FROM orders
"""

MAPPING_LOSSES = f"""
    WITH customers AS (FROM {CUSTOMER_RECORDS}), orders AS (FROM {ORDER_RECORDS}),
    members AS (
        SELECT table_name, file_name, line_no, m.key AS field, {kind("m.value")} AS kind
        FROM (FROM {ALL_LINES} WHERE json_type(doc) = 'OBJECT'), json_each(doc) AS m
        QUALIFY m.id = max(m.id) OVER (PARTITION BY table_name, file_name, line_no, m.key)
    )
    SELECT table_name, file_name, field,
           CASE WHEN converted IS NULL THEN 'dropped' ELSE 'nulled' END AS loss, count(*) AS records
    FROM members LEFT JOIN ({_MAPPED_FIELDS}) USING (table_name, file_name, line_no, field)
    WHERE kind <> 'null' AND converted IS NOT TRUE
    GROUP BY ALL
"""

QUARANTINED_LINES = f"""
    SELECT table_name, file_name, line_no, line,
           CASE WHEN doc IS NULL THEN 'malformed' ELSE 'not_object' END AS reason
    FROM {ALL_LINES}
    WHERE trim(line, ' ' || chr(9)) <> '' AND json_type(doc) IS DISTINCT FROM 'OBJECT'
"""

LEDGER_ORDERS = f"""
    SELECT order_id AS order_ref, customer_id AS buyer_id, product AS product_name,
           try_cast(digits AS DECIMAL(18, 2)) AS total, {day("order_date")} AS ordered_on
    FROM {ORDER_RECORDS}
"""

APPENDED_ORDERS = (
    f"FROM warehouse_orders UNION ALL SELECT {ORDER_COLUMNS} FROM {ORDER_RECORDS}"
)

STAGE_COUNTS = f"""
    WITH lines AS (
        SELECT table_name, json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS loaded
        FROM {ALL_LINES} WHERE trim(line, ' ' || chr(9)) <> ''
    ),
    counts AS (
        SELECT table_name, count(loaded) AS read, count(*) FILTER (loaded) AS loaded,
               count(*) FILTER (NOT loaded) AS rejected
        FROM (VALUES ('customers'), ('orders')) AS tables (table_name)
        LEFT JOIN lines USING (table_name)
        GROUP BY table_name
    )
    SELECT table_name || '_' || step AS stage, row_count
    FROM counts UNPIVOT (row_count FOR step IN (read, loaded, rejected))
    UNION ALL
    SELECT 'joined', count(*) FROM ({_RAW_JOINED})
    UNION ALL
    SELECT 'orders_unmatched', count(*)
    FROM {ORDER_RECORDS} ANTI JOIN {CUSTOMER_RECORDS} USING (customer_id)
"""

KNOWN_CONTACTS = f"""
    SELECT customer_id, email, count(*) AS occurrences
    FROM (FROM warehouse_customers UNION ALL SELECT {CUSTOMER_COLUMNS} FROM {CUSTOMER_RECORDS})
    GROUP BY ALL
"""

ALREADY_LOADED_ORDERS = f"""
    SELECT {ORDER_COLUMNS}, count(*) AS times
    FROM (FROM warehouse_orders INTERSECT ALL SELECT {ORDER_COLUMNS} FROM {ORDER_RECORDS})
    GROUP BY ALL
"""

MERGED_CUSTOMERS = f"""
    WITH updates AS ({_LATEST_CUSTOMERS})
    SELECT *, 'kept' AS outcome FROM warehouse_customers ANTI JOIN updates USING (customer_id)
    UNION ALL
    SELECT u.*,
           CASE WHEN count(s.customer_id) = 0 THEN 'inserted'
                WHEN bool_and(s.name IS NOT DISTINCT FROM u.name
                              AND s.email IS NOT DISTINCT FROM u.email
                              AND s.country IS NOT DISTINCT FROM u.country) THEN 'confirmed'
                ELSE 'updated' END
    FROM updates AS u LEFT JOIN warehouse_customers AS s ON s.customer_id = u.customer_id
    GROUP BY ALL
"""

CUSTOMER_HISTORY = f"""
    WITH changes AS (
        SELECT *, CASE WHEN row_number() OVER w > 1 THEN concat_ws(',',
                      CASE WHEN name IS DISTINCT FROM lag(name) OVER w THEN 'name' END,
                      CASE WHEN email IS DISTINCT FROM lag(email) OVER w THEN 'email' END,
                      CASE WHEN country IS DISTINCT FROM lag(country) OVER w THEN 'country' END
                  ) END AS changed
        FROM {CUSTOMER_RECORDS}
        WHERE customer_id IS NOT NULL
        WINDOW w AS (PARTITION BY customer_id ORDER BY file_name, line_no)
        QUALIFY changed IS DISTINCT FROM ''
    )
    SELECT customer_id, row_number() OVER w AS version, name, email, country, changed,
           file_name AS from_file, lead(file_name) OVER w AS until_file
    FROM changes
    WINDOW w AS (PARTITION BY customer_id ORDER BY file_name, line_no)
"""

MERGED_ORDERS = f"""
    WITH updates AS (
        SELECT {ORDER_COLUMNS} FROM {ORDER_RECORDS}
        WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
    )
    SELECT *, coalesce(strftime({day("order_date")}, '%Y-%m'), 'unknown') AS order_month
    FROM (FROM warehouse_orders ANTI JOIN updates USING (order_id) UNION ALL FROM updates)
"""

REFRESHED_CUSTOMER_ORDERS = f"""
    WITH updates AS ({_LATEST_CUSTOMERS})
    SELECT {JOINED_COLUMNS}
    FROM ({APPENDED_ORDERS})
    JOIN (FROM warehouse_customers ANTI JOIN updates USING (customer_id) UNION ALL FROM updates)
    USING (customer_id)
"""

_FILE_DAY = day(r"regexp_extract(file_name, '\d{4}-\d\d-\d\d')")

POINT_IN_TIME_ORDERS = f"""
    WITH orders AS (
        SELECT file_name, line_no, order_id, customer_id, {day("order_date")} AS order_day
        FROM {ORDER_RECORDS}
    ), details AS (
        SELECT *, {_FILE_DAY} AS known_from FROM {CUSTOMER_RECORDS}
    )
    SELECT o.*, name AS customer_name, email, country, known_from
    FROM orders o LEFT JOIN details d ON o.customer_id = d.customer_id AND known_from <= order_day
    QUALIFY 1 = row_number() OVER (
        PARTITION BY o.file_name, o.line_no
        ORDER BY known_from DESC, d.file_name DESC, d.line_no DESC)
"""
