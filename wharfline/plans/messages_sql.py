"""DuckDB reference queries for the plans in ``messages``.

Generated IDs and serialized JSON columns are omitted because their exact values are unpredictable.
"""

from wharfline.plans.inputs_sql import (
    DATED_ORDERS,
    EVENTS,
    elements,
    kind,
    number,
    string,
    utc_day,
)

RESENT_MESSAGES = (
    "SELECT DISTINCT message_id AS replay_of, queue_name, body FROM queue_messages"
)

PARSED_BODIES = f"""
    SELECT message_id, coalesce({kind("doc")}, 'raw') AS kind,
           CASE kind WHEN 'object' THEN len(list_distinct(json_keys(doc)))
                     WHEN 'array' THEN json_array_length(doc) END::INT AS entries,
           CASE WHEN doc IS NULL THEN body END AS raw_text
    FROM {EVENTS}
"""

BACKFILLED_INDEX = f"""
    SELECT message_id AS sqs_message_id,
           strftime(make_timestamp(epoch_us(sent_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS indexed_at,
           doc IS NOT NULL AS parsed
    FROM {EVENTS}
"""

EVENT_TABLE = f"""
    SELECT message_id, sent_at, event, customer_id, order_id, amount,
           {utc_day("sent_at")}::VARCHAR AS sent_day
    FROM {EVENTS}
    WHERE event IS NOT NULL
"""

CART_ITEMS = f"""
    WITH carts AS (
        SELECT *, {elements("doc", "items")} AS items FROM {EVENTS} WHERE event = 'cart_updated'
    )
    SELECT message_id, item_no::INT AS item_no, len(items)::INT AS item_count, customer_id,
           {string("doc", "context", "channel")} AS channel,
           {string("item", "product")} AS product, {number("item", "qty")} AS qty
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM carts)
"""

ORDERS_BEFORE_SUPPORT = f"""
    SELECT message_id, r.customer_id, request_day, count(order_day) AS orders,
           sum(o.amount) AS spent, max(order_day) AS latest_day
    FROM (SELECT *, {utc_day("sent_at")} AS request_day FROM {EVENTS}) AS r
    LEFT JOIN {DATED_ORDERS} AS o
      ON o.customer_id = r.customer_id AND request_day - order_day BETWEEN 0 AND 30
    WHERE event = 'support_request'
    GROUP BY ALL
"""

FUNNEL = f"""
    WITH steps AS (FROM {EVENTS} WHERE customer_id IS NOT NULL),
    viewers AS (
        SELECT customer_id, min(sent_at) AS viewed_at FROM steps WHERE event = 'page_view'
        GROUP BY ALL
    ),
    carts AS (
        SELECT *, (SELECT min(sent_at) FROM steps AS s
                   WHERE s.customer_id = v.customer_id AND event = 'cart_updated'
                     AND sent_at >= viewed_at) AS carted_at
        FROM viewers AS v
    ),
    buyers AS (
        SELECT *, (SELECT min(sent_at) FROM steps AS s
                   WHERE s.customer_id = c.customer_id AND event = 'order_placed'
                     AND sent_at >= carted_at) AS ordered_at
        FROM carts AS c
    )
    SELECT {utc_day("viewed_at")} AS view_day, count(*) AS viewed, count(carted_at) AS carted,
           count(ordered_at) AS ordered, avg(epoch(ordered_at - viewed_at)) AS mean_seconds
    FROM buyers
    GROUP BY ALL
"""

HOURLY_HISTOGRAM = f"""
    WITH timed AS (SELECT *, floor(epoch(sent_at) / 3600)::BIGINT AS hour FROM {EVENTS}),
    hours AS (
        SELECT event, unnest(generate_series(min(hour), max(hour))) AS hour
        FROM timed GROUP BY event
    )
    SELECT h.event, to_timestamp(h.hour * 3600) AS hour_start, count(message_id) AS documents,
           count(DISTINCT customer_id) AS customers, sum(amount) AS amount_sum,
           max(amount) AS amount_max
    FROM hours AS h LEFT JOIN timed AS t ON t.event IS NOT DISTINCT FROM h.event AND t.hour = h.hour
    GROUP BY ALL
"""

REFERRAL_CHAINS = f"""
    WITH RECURSIVE signups AS (
        SELECT customer_id, {string("doc", "referred_by")} AS referred_by
        FROM {EVENTS}
        WHERE event = 'signup' AND customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at, message_id) = 1
    ),
    descendants AS (
        SELECT id AS customer_id, id AS root_id, 0 AS depth
        FROM (
            SELECT coalesce(referred_by, customer_id) AS id FROM signups
            EXCEPT
            SELECT customer_id FROM signups WHERE referred_by IS NOT NULL
        )
        UNION ALL
        SELECT s.customer_id, root_id, depth + 1
        FROM descendants AS d JOIN signups AS s ON s.referred_by = d.customer_id
    )
    FROM signups LEFT JOIN descendants USING (customer_id)
"""

DAILY_WORKER_STATS = rf"""
    WITH logged AS (
        SELECT split_part(body, ' ', 1) AS level, split_part(body, ' ', 2) AS worker,
               split_part(body, ' ', 3) AS task, split_part(body, ' ', 5)::INT AS ms,
               {utc_day("sent_at")} AS log_day
        FROM (SELECT DISTINCT * FROM queue_messages)
        WHERE regexp_full_match(body, '(INFO|WARN|ERROR)( [^ \t\r\n]+){{2}} took [0-9]{{1,9}} ms')
    )
    SELECT worker, log_day, count(*) AS lines, count(*) FILTER (level = 'WARN') AS warnings,
           count(*) FILTER (level = 'ERROR') AS errors,
           list_sort(list(ms))[(50 * count(*) + 99) // 100] AS p50_ms,
           list_sort(list(ms))[(95 * count(*) + 99) // 100] AS p95_ms,
           max(ms) AS max_ms, first(task ORDER BY ms DESC, task) AS slowest_task
    FROM logged
    GROUP BY worker, log_day
"""
