"""DuckDB reference queries for the plans in ``orders``."""

from wharfline.plans.inputs_sql import DATED_ORDERS, ORDER_COLUMNS, PURCHASES, day

TYPED_ORDERS = f"""
    SELECT order_id,
           CASE WHEN regexp_full_match(order_id, 'O[0-9]{{1,18}}') THEN order_id[2:]::BIGINT END
           AS order_number,
           CASE WHEN customer_id <> '' THEN customer_id ELSE 'unknown' END AS buyer,
           {day("order_date")} AS order_day,
           try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS total,
           CASE WHEN amount >= 500 THEN 'large' WHEN amount >= 50 THEN 'medium'
                WHEN amount >= 0 THEN 'small' WHEN amount < 0 THEN 'credit'
                ELSE 'missing' END AS size_class
    FROM warehouse_orders
"""

_DATE_PARSE_CASES = ", ".join(
    f"""CASE WHEN strftime(try_strptime(order_date, '{fmt}'), '{fmt}') = order_date
             THEN try_strptime(order_date, '{fmt}')::DATE END"""
    for fmt in ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%Y-%m-%dT%H:%M:%S")
)

ORDER_CALENDAR = f"""
    SELECT order_id, order_date, CASE WHEN year(spelled) > 0 THEN spelled END AS order_day,
           date_trunc('week', order_day)::DATE AS week_start, week(order_day)::INT AS iso_week,
           quarter(order_day)::INT AS quarter_no, last_day(order_day) AS month_end,
           (order_day + INTERVAL 1 MONTH)::DATE AS due_day,
           (DATE '2025-01-01' - order_day)::INT AS age_days
    FROM (SELECT *, coalesce({_DATE_PARSE_CASES}) AS spelled FROM warehouse_orders)
"""

LARGEST_ORDERS = """
    SELECT (row_number() OVER (
               ORDER BY amount DESC NULLS LAST, order_id NULLS LAST, customer_id NULLS LAST,
                        product NULLS LAST, order_date NULLS LAST))::INT AS place, *
    FROM warehouse_orders
    QUALIFY place BETWEEN 51 AND 150
"""

UNUSUALLY_LARGE_ORDERS = """
    SELECT order_id, customer_id, amount,
           avg(amount) OVER (PARTITION BY customer_id) AS customer_mean,
           avg(amount) OVER () AS overall_mean
    FROM warehouse_orders
    QUALIFY customer_id IS NOT NULL AND amount - greatest(2 * customer_mean, overall_mean) > 1e-6
"""

MONTHLY_DISTINCT_COUNTS = f"""
    SELECT strftime({day("order_date")}, '%Y-%m') AS order_month, count(*) AS row_count,
           count(DISTINCT ({ORDER_COLUMNS})) AS distinct_rows,
           count(DISTINCT order_id) AS order_ids, count(DISTINCT customer_id) AS customers,
           count(DISTINCT product) AS products,
           count(DISTINCT (customer_id, product))
               FILTER (customer_id IS NOT NULL AND product IS NOT NULL) AS customer_products
    FROM warehouse_orders
    GROUP BY order_month
"""

AMOUNT_MAGNITUDES = """
    WITH sizes AS (
        SELECT sign(amount)::INT AS direction, abs(amount) AS size
        FROM warehouse_orders WHERE amount <> 0
    ),
    powers AS (
        SELECT k::INT AS magnitude, ('1e' || k)::DOUBLE AS power FROM range(-323, 309) AS t (k)
    )
    SELECT direction, magnitude, count(*) AS orders, floor(min(size)) AS low_whole,
           ceil(max(size)) AS high_whole, exp(avg(ln(size))) AS geometric_mean,
           sqrt(avg(size * size)) AS root_mean_square
    FROM sizes ASOF JOIN powers ON size >= power
    GROUP BY ALL
"""

ORDER_HISTORY = f"""
    SELECT customer_id, row_number() OVER w AS order_no, order_id, order_day,
           (order_day - lag(order_day) OVER w)::INT AS days_since_previous,
           lead(amount) OVER w AS next_amount,
           first_value(product) OVER w AS first_product, last_value(product) OVER w AS last_product
    FROM {PURCHASES}
    WINDOW w AS (
        PARTITION BY customer_id
        ORDER BY order_date, order_id NULLS LAST, product NULLS LAST, amount NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
"""

PRODUCT_STATISTICS = """
    SELECT product, count(*) AS orders, count(amount) AS priced, min(amount) AS min_amount,
           max(amount) AS max_amount, avg(amount) AS mean_amount, stddev_samp(amount) AS sd_amount,
           count(*) FILTER (amount < 0) AS credits, sum(amount) FILTER (amount < 0) AS credit_total
    FROM warehouse_orders
    GROUP BY product
    HAVING count(amount) >= 10
"""

DECLINING_PURCHASES = f"""
    WITH earlier AS (SELECT customer_id, product FROM {DATED_ORDERS} WHERE year(order_day) = 2023),
    later AS (SELECT customer_id, product FROM {DATED_ORDERS} WHERE year(order_day) = 2024)
    SELECT customer_id, product, count(*) FILTER (NOT gone) AS surplus, bool_or(gone) AS dropped
    FROM (
        SELECT *, false AS gone FROM (FROM earlier EXCEPT ALL FROM later)
        UNION ALL
        SELECT *, true FROM (FROM earlier EXCEPT FROM later)
    )
    GROUP BY ALL
"""

BOUGHT_TOGETHER = """
    WITH bought AS (
        SELECT customer_id, product, count(*) OVER (PARTITION BY product) AS buyers
        FROM warehouse_orders
        WHERE customer_id IS NOT NULL AND product IS NOT NULL
        GROUP BY customer_id, product
    )
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS both_buyers,
           a.buyers AS buyers_a, b.buyers AS buyers_b,
           count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers)
           AS lift
    FROM bought AS a JOIN bought AS b ON a.customer_id = b.customer_id AND a.product < b.product
    GROUP BY a.product, b.product, a.buyers, b.buyers
    HAVING count(*) >= 3
"""
