"""DuckDB reference queries for the plans in ``sales``."""

from wharfline.plans.inputs_sql import DATED_ORDERS, JOINED

ORDERS_BY_DATE = f"FROM {JOINED} ORDER BY order_date NULLS LAST"

SPEND_BY_CUSTOMER = f"""
    SELECT customer_name, country, count(*) AS orders, sum(amount) AS total_spent
    FROM {JOINED}
    GROUP BY ALL
    ORDER BY total_spent DESC NULLS LAST
"""

REVENUE_BY_COUNTRY = f"""
    SELECT country, sum(amount) AS revenue
    FROM {JOINED}
    GROUP BY ALL
    ORDER BY revenue DESC NULLS LAST
"""

ORDERS_PER_CUSTOMER = f"""
    SELECT customer_name, count(*) AS orders FROM {JOINED} GROUP BY ALL ORDER BY orders DESC
"""

MID_SIZE_ORDERS = f"""
    SELECT * EXCLUDE (email)
    FROM {JOINED}
    WHERE country IN ('US', 'DE', 'FR') AND order_date LIKE '2024-%' AND product NOT LIKE '%lamp%'
      AND (amount IS NULL OR amount BETWEEN 50 AND 500)
"""

MATCHED_AND_UNMATCHED = """
    SELECT CASE WHEN is_order AND is_customer THEN 'both'
                WHEN is_order THEN 'order_only' ELSE 'customer_only' END AS side,
           customer_id, order_id, amount, name AS customer_name, country
    FROM (SELECT *, true AS is_order FROM warehouse_orders)
    FULL JOIN (SELECT *, true AS is_customer FROM warehouse_customers) USING (customer_id)
"""

COUNTRY_PRODUCT_TOTALS = f"""
    SELECT grouping(country, product)::INT AS level, country, product, count(*) AS orders,
           count(DISTINCT customer_id) AS buyers, sum(amount) AS revenue
    FROM {JOINED}
    GROUP BY CUBE (country, product)
    HAVING count(*) > 0
"""

AMOUNT_PERCENTILES_BY_COUNTRY = f"""
    SELECT country, count(*) AS priced, quantile_cont(amount, 0.5) AS p50,
           quantile_cont(amount, 0.9) AS p90, quantile_cont(amount, 0.99) AS p99
    FROM {JOINED}
    WHERE amount IS NOT NULL
    GROUP BY country
"""

MONTHLY_REVENUE_GROWTH = f"""
    WITH months AS (
        SELECT country, date_trunc('month', order_day)::DATE AS month_start,
               count(*) AS orders, sum(amount) AS revenue
        FROM {DATED_ORDERS} JOIN warehouse_customers USING (customer_id)
        GROUP BY country, month_start
    ),
    calendar AS (
        SELECT country,
               unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
        FROM months
        GROUP BY country
    ),
    filled AS (
        SELECT c.*, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
        FROM calendar AS c
        LEFT JOIN months AS m
          ON m.country IS NOT DISTINCT FROM c.country AND m.month_start = c.month_start
    )
    SELECT *,
           revenue / lag(CASE WHEN revenue >= 0.005 THEN revenue END, 1) OVER w AS month_ratio,
           revenue / lag(CASE WHEN revenue >= 0.005 THEN revenue END, 12) OVER w AS year_ratio
    FROM filled
    WINDOW w AS (PARTITION BY country ORDER BY month_start)
"""
