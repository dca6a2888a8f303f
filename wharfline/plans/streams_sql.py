"""Expected final results of the plans in ``streams``, as DuckDB batch queries.

Generated ids, processing times and JSON formatting are not predictable and are excluded.
"""

from wharfline.plans.inputs_sql import (
    ACCEPTED_WRITES,
    DELIVERIES,
    DOCUMENTS,
    EVENTS,
    ORDER_COLUMNS,
    ORDER_RECORDS,
    member,
    string,
    terms,
    utc_day,
)

RECEIVED_MESSAGES = (
    f"SELECT queue_name, event, count(*) AS documents FROM {EVENTS} GROUP BY ALL"
)

INDEXED_DELIVERIES = f"""
    SELECT message_id AS sqs_message_id, {string("doc", "event")} AS event,
           CASE WHEN doc IS NULL THEN body END AS raw_text
    FROM {DELIVERIES}
"""

INDEXED_MESSAGES = f"""
    SELECT sha256(message_id) AS doc_id, message_id, queue_name, sent_at, doc IS NOT NULL AS parsed
    FROM {EVENTS}
"""

CURRENT_DOCUMENTS = f"""
    SELECT index_name, doc_id, seq, written_at, {string("doc", "title")} AS title,
           {string("doc", "content")} AS content
    FROM {DOCUMENTS}
"""

SEARCH_ALERTS = f"""
    SELECT search_id, seq, index_name, doc_id
    FROM {ACCEPTED_WRITES}
    JOIN (SELECT *, {terms("query_text")} AS wanted FROM saved_searches) USING (index_name)
    WHERE len(wanted) > 0 AND list_has_all(terms, wanted)
"""

ARRIVED_ORDERS = f"SELECT file_name, {ORDER_COLUMNS} FROM {ORDER_RECORDS}"

QUEUE_RATES = f"""
    SELECT queue_name, to_timestamp((floor(epoch(sent_at) / 300) - back) * 300) AS window_start,
           count(*) AS deliveries, count(*) - count(doc) AS unparsed,
           sum(strlen(body))::BIGINT AS body_bytes
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {DELIVERIES})
    GROUP BY ALL
"""

DAILY_REVENUE = f"""
    SELECT country, {utc_day("sent_at")} AS order_day, count(*) AS orders, sum(amount) AS revenue
    FROM {EVENTS} JOIN warehouse_customers USING (customer_id)
    WHERE event = 'order_placed'
    GROUP BY ALL
"""

CUSTOMER_SESSIONS = f"""
    WITH marked AS (
        SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER w > 1800e6 AS opens
        FROM {EVENTS}
        WHERE customer_id IS NOT NULL
        WINDOW w AS (PARTITION BY customer_id ORDER BY sent_at)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY sent_at) AS visit
        FROM marked
    )
    SELECT customer_id, min(sent_at) AS session_start, max(sent_at) AS session_end,
           count(*) AS messages, count(*) FILTER (event = 'order_placed') AS orders
    FROM numbered
    GROUP BY customer_id, visit
"""

ORDER_PAYMENTS = f"""
    WITH seen AS (SELECT *, {member("doc", "ok")}::VARCHAR = 'true' AS ok FROM {EVENTS})
    SELECT o.message_id AS order_message_id, o.order_id, o.sent_at AS ordered_at,
           p.message_id AS payment_message_id, p.sent_at AS paid_at
    FROM seen AS o
    LEFT JOIN (FROM seen WHERE event = 'payment' AND ok) AS p
      ON p.order_id = o.order_id AND epoch_us(p.sent_at) - epoch_us(o.sent_at) BETWEEN 0 AND 3600e6
    WHERE o.event = 'order_placed' AND o.order_id IS NOT NULL
"""
