"""Parse shop events from queue messages and build reports on them."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    contains,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    posexplode_outer,
    struct,
    timestamp_seconds,
    when,
)

from wharfline.functions import json_values
from wharfline.functions.dates import HOUR, period_index, utc_day
from wharfline.operators.graphs import find_chain_roots
from wharfline.operators.joins import lookup
from wharfline.operators.series import fill_gaps
from wharfline.reports.orders import filter_orders_between
from wharfline.scratch import checkpoint, spool

# Maps each JSON field in an event body to its typed accessor.
FIELDS = {
    "event": json_values.string,
    "customer_id": json_values.string,
    "order_id": json_values.string,
    "referred_by": json_values.string,
    "amount": json_values.number,
    "ok": json_values.boolean,
    "items": json_values.elements,
    "context": json_values.member,
}


def with_event_fields(messages: DataFrame, *field_names: str) -> DataFrame:
    """Return each delivery's message id, timestamp, ``event`` and requested JSON fields.

    Fields that are missing or have the wrong type are null.
    """
    field_cols = (
        FIELDS[name]("json", name).alias(name) for name in ("event", *field_names)
    )
    return json_values.with_json(messages, "body").select(
        "message_id", "sent_at", *field_cols
    )


def filter_deliveries_by_event(
    messages: DataFrame, event_types: Sequence[str], *field_names: str
) -> DataFrame:
    """Return deliveries of the given event types, parsed by ``with_event_fields``."""
    # Skip parsing bodies that contain neither an event name nor a JSON escape that could encode it.
    may_match = reduce(
        or_, (contains("body", lit(text)) for text in (*event_types, "\\"))
    )
    return with_event_fields(messages.filter(may_match), *field_names).filter(
        col("event").isin(*event_types)
    )


def get_deduplicated_events(
    messages: DataFrame, event_type: str, *field_names: str
) -> DataFrame:
    """Return one row per message of the given event type, deduplicating redeliveries."""
    return (
        filter_deliveries_by_event(messages, [event_type], *field_names)
        .drop("event")
        .distinct()
    )


def event_table(messages: DataFrame) -> DataFrame:
    """Return one typed row per event message, ready to be written partitioned by ``sent_day``."""
    return (
        with_event_fields(messages, "customer_id", "order_id", "amount")
        .filter("event IS NOT NULL")
        .distinct()
        .withColumn("sent_day", utc_day("sent_at").cast("string"))
        .hint("rebalance", "sent_day")
    )


def cart_items(messages: DataFrame) -> DataFrame:
    """Explode each cart update's ``items`` array into one row per item."""
    return (
        filter_deliveries_by_event(
            messages, ["cart_updated"], "customer_id", "context", "items"
        )
        .withColumn("channel", json_values.string("context", "channel"))
        .withColumn("item_count", array_size("items"))
        .select("*", posexplode_outer("items").alias("offset", "item"))
        .filter("offset IS NOT NULL")
        .select(
            "message_id",
            expr("offset + 1 AS item_no"),
            "item_count",
            "customer_id",
            "channel",
            json_values.string("item", "product").alias("product"),
            json_values.number("item", "qty").alias("qty"),
        )
        .distinct()
    )


def orders_before_support(
    messages: DataFrame, orders: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Aggregate the customer's orders over a lookback window for each support request.

    The window includes the request date. Only orders in the overall date range of the windows
    are read. Both sides are reduced to one row per customer and day, then range-joined on date
    bins. Each request is compared with at most two bins, regardless of the customer's history
    length or order volume.
    """
    requests = spool(
        get_deduplicated_events(messages, "support_request", "customer_id").select(
            "message_id", "customer_id", utc_day("sent_at").alias("request_day")
        )
    )
    start_date, end_date = requests.agg(
        expr(
            f"greatest(date_sub(min(request_day), {lookback_days:d}), DATE '{date.min}')"
        ),
        expr(f"least(max(request_day), DATE '{date.max}')"),
    ).first()
    order_totals = orders.sparkSession.sql(
        """
        WITH order_days AS (
            SELECT customer_id, order_day, floor(unix_date(order_day) / (:days + 1)) AS block,
                   count(*) AS orders, sum(amount) AS spent
            FROM {orders}
            GROUP BY customer_id, order_day
        ),
        spans AS (
            SELECT *, explode(sequence(floor((unix_date(request_day) - :days) / (:days + 1)),
                                       floor(unix_date(request_day) / (:days + 1)))) AS block
            FROM (SELECT DISTINCT customer_id, request_day FROM {requests})
        )
        SELECT s.customer_id, request_day,
               sum(orders) AS orders, sum(spent) AS spent, max(order_day) AS latest_day
        FROM spans AS s
        JOIN order_days AS o
          ON o.customer_id = s.customer_id AND o.block = s.block
         AND order_day BETWEEN date_sub(request_day, :days) AND request_day
        GROUP BY s.customer_id, request_day
        """,
        args={"days": lookback_days},
        requests=requests,
        orders=filter_orders_between(orders, start_date, end_date),
    )
    return (
        lookup(requests, order_totals, ["customer_id", "request_day"], "left")
        .fillna(0, ["orders"])
        .select(*requests.columns, "orders", "spent", "latest_day")
    )


def funnel(messages: DataFrame) -> DataFrame:
    """Count customers at each funnel step (view, cart, order), grouped by first view date."""
    steps = {
        "viewed_at": "page_view",
        "carted_at": "cart_updated",
        "ordered_at": "order_placed",
    }
    # Only the earliest timestamps are used, so redeliveries do not need to be deduplicated.
    events = checkpoint(
        filter_deliveries_by_event(messages, list(steps.values()), "customer_id")
        .filter("customer_id IS NOT NULL")
        .drop("message_id")
    )
    step_times = get_funnel_step_times(events, "customer_id", steps)
    return step_times.groupBy(utc_day("viewed_at").alias("view_day")).agg(
        count("*").alias("viewed"),
        count("carted_at").alias("carted"),
        count("ordered_at").alias("ordered"),
        expr(
            "avg(unix_micros(ordered_at) - unix_micros(viewed_at)) / 1e6 AS mean_seconds"
        ),
    )


def get_funnel_step_times(
    events: DataFrame, key_col: str, steps: dict[str, str]
) -> DataFrame:
    """Return each key's earliest timestamp for every step, at or after the previous step.

    ``steps`` maps output column names to event types, in funnel order. Keys without the first step
    are excluded. Each step is a join and an aggregation, which avoids collecting all of a key's
    events in one task.
    """
    (previous_col, event_type), *remaining_steps = steps.items()
    entry_events = events.filter(col("event") == event_type)
    step_times = entry_events.groupBy(key_col).agg(F.min("sent_at").alias(previous_col))
    for step_col, event_type in remaining_steps:
        is_next_step = (col("event") == event_type) & (
            col("sent_at") >= col(previous_col)
        )
        step_times = (
            lookup(events, step_times, [key_col])
            .groupBy(*step_times.columns)
            .agg(F.min(when(is_next_step, col("sent_at"))).alias(step_col))
        )
        previous_col = step_col
    return step_times


def hourly_histogram(messages: DataFrame) -> DataFrame:
    """Aggregate messages, customers and amounts by event type and hour, filling hourly gaps."""
    hourly_stats = (
        with_event_fields(messages, "customer_id", "amount")
        .distinct()
        .groupBy("event", period_index("sent_at", HOUR).alias("hour"))
        .agg(
            count("*").alias("documents"),
            count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("amount_sum"),
            F.max("amount").alias("amount_max"),
        )
    )
    return (
        fill_gaps(hourly_stats, ["event"], "hour")
        .fillna(0, ["documents", "customers"])
        .withColumn("hour", timestamp_seconds(col("hour") * HOUR))
        .withColumnRenamed("hour", "hour_start")
    )


def referral_chains(messages: DataFrame) -> DataFrame:
    """Return each customer's referrer, referral chain root and depth in the chain.

    The referrer comes from the customer's earliest sign-up. Root and depth are null for chains
    that lead into a cycle.
    """
    edges = (
        filter_deliveries_by_event(messages, ["signup"], "customer_id", "referred_by")
        .filter("customer_id IS NOT NULL")
        .groupBy(col("customer_id").alias("node"))
        .agg(min_by("referred_by", struct("sent_at", "message_id")).alias("parent"))
    )
    return find_chain_roots(edges).selectExpr(
        "node AS customer_id",
        "parent AS referred_by",
        "root AS root_id",
        "int(depth) AS depth",
    )
