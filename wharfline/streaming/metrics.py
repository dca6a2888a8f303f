"""Streaming aggregations over queue messages. Each micro-batch upserts only the changed rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, window

from wharfline.functions import json_values
from wharfline.functions.dates import utc_day
from wharfline.reports.events import filter_deliveries_by_event
from wharfline.sources.batch_table import KeyedTable
from wharfline.sources.daily_table import DailyTable, open_seen_messages_table
from wharfline.streaming.job import StreamJob
from wharfline.streaming.redeliveries import deduplicate_messages


class QueueRates:
    """Per-queue counts of deliveries, unparsable bodies and bytes in sliding event-time windows."""

    SCHEMA = (
        "queue_name string, window_start timestamp, "
        "deliveries bigint, unparsed bigint, body_bytes bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "15 minutes",
        step: str = "5 minutes",
    ) -> None:
        self.path = path
        self.window = window("sent_at", length, step)
        self.table = KeyedTable(
            spark, f"{path}/windows", self.SCHEMA, keys=["queue_name", "window_start"]
        )

    def follow(self, messages: DataFrame) -> StreamJob:
        """Build a job that updates the table. Late messages update their event-time windows."""
        deliveries = json_values.with_json(messages, "body").selectExpr(
            "queue_name",
            "sent_at",
            "json IS NULL AS unparsed",
            "octet_length(body) AS bytes",
        )
        rates = (
            deliveries.groupBy("queue_name", self.window)
            .agg(
                count("*").alias("deliveries"),
                count_if("unparsed").alias("unparsed"),
                F.sum("bytes").alias("body_bytes"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return StreamJob(rates, f"{self.path}/progress", self.table.write, "update")


class DailyRevenue:
    """Order counts and revenue per country and UTC day, from order events joined to customers."""

    SCHEMA = "country string, order_day date, orders bigint, revenue double"

    def __init__(self, spark: SparkSession, path: str, customers: DataFrame) -> None:
        self.path = path
        self.customers = customers.select("customer_id", "country")
        self.table = DailyTable(
            spark, f"{path}/days", self.SCHEMA, col("order_day"), ["country"]
        )
        self._seen = open_seen_messages_table(spark, f"{path}/seen")

    def follow(self, messages: DataFrame) -> StreamJob:
        """Build a job that updates the table from deduplicated messages."""
        orders = filter_deliveries_by_event(
            messages, ["order_placed"], "customer_id", "amount"
        )
        return deduplicate_messages(
            orders, self._seen, f"{self.path}/progress", self._store
        )

    def _store(self, orders: DataFrame, days: list[date], batch_label: str) -> None:
        # Pre-aggregate to one row per customer and day so high-volume customers don't skew the join.
        per_customer = orders.groupBy(
            "customer_id", utc_day("sent_at").alias("order_day")
        ).agg(count("*").alias("orders"), F.sum("amount").alias("revenue"))
        deltas = self.customers.join(per_customer, "customer_id").withColumn(
            "is_new", lit(True)
        )
        totals = (
            self.table.read(days, before=batch_label)
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy("country", "order_day")
            .agg(
                F.sum("orders").alias("orders"),
                F.sum("revenue").alias("revenue"),
                bool_or("is_new").alias("changed"),
            )
        )
        self.table.write(totals.filter("changed"), days, batch_label)
