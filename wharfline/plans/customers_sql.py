"""DuckDB reference queries for the plans in ``customers``."""

from wharfline.plans.inputs_sql import DATED_ORDERS, JOINED, PURCHASES

CLEANED_CONTACTS = r"""
    WITH tidied AS (
        SELECT customer_id,
               regexp_replace(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'), '^ | $', '', 'g')
               AS clean_name,
               lower(trim(email, e' \t\r\n')) AS clean_email,
               string_split(clean_email, '@') AS parts,
               len(parts) = 2 AND parts[1] <> '' AND parts[2] <> '' AS is_address,
               trim(country, e' \t\r\n') AS code
        FROM warehouse_customers
    )
    SELECT customer_id, clean_name, string_split(clean_name, ' ')[1] AS first_word,
           length(clean_name)::INT AS name_length, clean_email,
           CASE WHEN is_address THEN parts[2] END AS email_domain,
           CASE WHEN is_address THEN clean_email[1] || '***@' || parts[2] END AS masked_email,
           CASE WHEN regexp_full_match(code, '[A-Za-z]{2}') THEN upper(code) END AS country_code
    FROM tidied
"""

LAPSED_CUSTOMERS = f"""
    FROM warehouse_customers
    SEMI JOIN warehouse_orders USING (customer_id)
    ANTI JOIN (FROM {DATED_ORDERS} WHERE order_day >= DATE '2024-10-01') USING (customer_id)
"""

COUNTRY_RANKINGS = f"""
    SELECT *, row_number() OVER untied AS place, rank() OVER tied AS shared_place,
           dense_rank() OVER tied AS dense_place, (ntile(4) OVER untied)::INT AS quartile
    FROM (SELECT country, customer_id, count(*) AS orders FROM {JOINED} GROUP BY ALL)
    WINDOW tied AS (PARTITION BY country ORDER BY orders DESC),
           untied AS (PARTITION BY country ORDER BY orders DESC, customer_id)
"""

DAILY_SPEND = f"""
    SELECT *, sum(day_total) OVER w AS running_total,
           sum(day_total) OVER (w RANGE INTERVAL 29 DAYS PRECEDING) AS total_30_days,
           avg(day_total) OVER (w ROWS 2 PRECEDING) AS mean_last_3
    FROM (
        SELECT customer_id, order_day, sum(coalesce(amount, 0)) AS day_total
        FROM {PURCHASES} GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_day)
"""

EXPLODED_PRODUCTS = """
    SELECT customer_id, (row_number() OVER (w ORDER BY product))::INT AS place, product,
           string_split(product, ' ')[1] AS brand, (count(*) OVER w)::INT AS list_size,
           max(product) OVER w AS last_product
    FROM (SELECT DISTINCT customer_id, product FROM warehouse_orders)
    WHERE customer_id IS NOT NULL AND product IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id)
"""

MONTH_MAP_SUMMARY = f"""
    SELECT customer_id, count(*)::INT AS months, min(month) AS first_month,
           first(month ORDER BY n DESC, month) AS busiest_month, max(n) AS busiest_orders,
           coalesce(sum(n) FILTER (month LIKE '2024%'), 0)::BIGINT AS orders_2024,
           max(n) FILTER (month = '2024-12') AS december_orders
    FROM (SELECT customer_id, order_date[:7] AS month, count(*) AS n FROM {PURCHASES} GROUP BY ALL)
    GROUP BY customer_id
"""

COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT customer_id, date_trunc('month', min(order_day)) AS since,
               count(*) OVER (PARTITION BY since) AS cohort_size
        FROM {PURCHASES} GROUP BY customer_id
    )
    SELECT strftime(since, '%Y-%m') AS cohort,
           date_diff('month', since, order_day)::INT AS months_since,
           count(DISTINCT customer_id) AS active, cohort_size, active / cohort_size AS retention
    FROM {PURCHASES} JOIN cohorts USING (customer_id)
    GROUP BY cohort, months_since, cohort_size
"""

RFM_SCORES = f"""
    SELECT * EXCLUDE (n),
           (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // n)::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // n)::INT AS spend_score
    FROM (
        SELECT customer_id, max(order_day) AS last_day, count(*) AS orders,
               sum(coalesce(amount, 0)::VARCHAR::DECIMAL(24, 2) * 100)::BIGINT AS spend_cents,
               count(*) OVER () AS n
        FROM {PURCHASES} GROUP BY customer_id
    )
"""

LINKED_IDENTITIES = """
    WITH RECURSIVE addresses AS (
        SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
        FROM warehouse_customers WHERE customer_id IS NOT NULL
    ),
    spokes AS (
        SELECT customer_id AS here, min(customer_id) OVER (PARTITION BY address) AS there
        FROM addresses WHERE address NOT IN ('', 'none@unknown.invalid')
    ),
    links AS (FROM spokes UNION SELECT there, here FROM spokes),
    reach AS (
        SELECT customer_id AS start, customer_id AS here FROM addresses
        UNION
        SELECT start, there FROM reach JOIN links USING (here) WHERE start < there
    )
    SELECT here AS customer_id, min(start) AS identity_id,
           count(*) OVER (PARTITION BY identity_id) AS accounts
    FROM reach
    GROUP BY here
"""

RFM_FEATURES = f"""
    SELECT customer_id, (max(max(order_day)) OVER () - max(order_day))::INT AS recency_days,
           count(*) AS orders, sum(amount) AS spend
    FROM {PURCHASES}
    WHERE amount > 0
    GROUP BY customer_id
"""
