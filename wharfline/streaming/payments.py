"""Match streamed orders to their payments.

A stream-stream outer join requires a watermark, which drops late messages and delays unpaid
orders. Instead, an unmatched order is written as unpaid immediately, and that row is deleted once
a payment matches. Orders and payments can arrive in either order.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, unix_micros, when

from wharfline.functions.dates import HOUR, days_around, period_index, utc_day
from wharfline.reports.events import filter_deliveries_by_event
from wharfline.sources.batch_table import DELETED
from wharfline.sources.daily_table import DailyTable, open_seen_messages_table
from wharfline.streaming.job import StreamJob
from wharfline.streaming.redeliveries import deduplicate_messages


class OrderPayments:
    """A table of orders left-joined to successful payments up to ``wait_seconds`` later."""

    SCHEMA = (
        "order_message_id string, order_id string, ordered_at timestamp, "
        "payment_message_id string, paid_at timestamp"
    )

    def __init__(
        self, spark: SparkSession, path: str, wait_seconds: int = HOUR
    ) -> None:
        self.path = path
        self.wait_seconds = wait_seconds
        day = utc_day("ordered_at")
        keys = ["order_message_id", "payment_message_id"]
        self.table = DailyTable(spark, f"{path}/matches", self.SCHEMA, day, keys)
        self._events = open_seen_messages_table(
            spark, f"{path}/events", "event string, order_id string"
        )

    def follow(self, messages: DataFrame) -> StreamJob:
        """Build a job that updates the table from deduplicated messages."""
        events = filter_deliveries_by_event(
            messages, ["order_placed", "payment"], "order_id", "ok"
        )
        events = events.filter(
            "order_id IS NOT NULL AND (event = 'order_placed' OR ok)"
        ).drop("ok")
        return deduplicate_messages(
            events, self._events, f"{self.path}/progress", self._store
        )

    def _store(self, new_events: DataFrame, days: list[date], batch_label: str) -> None:
        candidate_days = days_around(days, self.wait_seconds)
        prior_events = self._events.read(candidate_days, before=batch_label)
        new_order_rows = self._matches(
            new_events, prior_events.unionByName(new_events), "left"
        )
        # A payment for a prior order emits the matched row and a tombstone for the unpaid row.
        prior_order_rows = (
            self._matches(prior_events, new_events, "inner")
            .withColumn(DELETED, explode(lit([False, True])))
            .withColumn(
                "payment_message_id", when(~col(DELETED), col("payment_message_id"))
            )
        )
        changes = new_order_rows.withColumn(DELETED, lit(False)).unionByName(
            prior_order_rows
        )
        self.table.write(changes, candidate_days, batch_label)

    def _matches(
        self, order_events: DataFrame, payment_events: DataFrame, how: str
    ) -> DataFrame:
        """Join on order ID and time bucket, so a hot key is only compared with nearby payments."""
        orders = order_events.filter("event = 'order_placed'").selectExpr(
            "message_id AS order_message_id", "order_id", "sent_at AS ordered_at"
        )
        payment_bucket = period_index("sent_at", self.wait_seconds)
        payments = payment_events.filter("event = 'payment'").select(
            col("order_id").alias("paid_order_id"),
            col("message_id").alias("payment_message_id"),
            col("sent_at").alias("paid_at"),
            explode(array(payment_bucket - 1, payment_bucket)).alias("order_period"),
        )
        delay_micros = unix_micros("paid_at") - unix_micros("ordered_at")
        conditions = [
            col("order_id") == col("paid_order_id"),
            period_index("ordered_at", self.wait_seconds) == col("order_period"),
            delay_micros.between(0, self.wait_seconds * 1_000_000),
        ]
        return orders.join(payments, conditions, how).drop(
            "paid_order_id", "order_period"
        )
