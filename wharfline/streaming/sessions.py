"""Sessionize a stream of customer events.

Spark's ``session_window`` either drops late events or rewrites all sessions on every batch, and
only emits open sessions in the latter case. Instead, each micro-batch is merged into only the
stored sessions it can affect. Sessions are partitioned by end date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from wharfline.functions.dates import MINUTE, days_around, period_index, utc_day
from wharfline.reports.events import with_event_fields
from wharfline.scratch import checkpoint
from wharfline.sources.batch_table import DELETED
from wharfline.sources.daily_table import DailyTable, open_seen_messages_table
from wharfline.streaming.job import StreamJob
from wharfline.streaming.redeliveries import deduplicate_messages


class CustomerSessions:
    """A table of customer sessions, each ending after more than ``gap_seconds`` of inactivity."""

    SCHEMA = (
        "customer_id string, session_start timestamp, session_end timestamp, "
        "messages bigint, orders bigint"
    )

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = 30 * MINUTE
    ) -> None:
        self.path = path
        self.gap_seconds = gap_seconds
        day = utc_day("session_end")
        keys = ["customer_id", "session_start"]
        self.table = DailyTable(spark, f"{path}/sessions", self.SCHEMA, day, keys)
        self._seen = open_seen_messages_table(spark, f"{path}/seen")

    def follow(self, messages: DataFrame) -> StreamJob:
        """Build a job that updates the table. A late message may merge two sessions."""
        events = with_event_fields(messages, "customer_id").filter(
            "customer_id IS NOT NULL"
        )
        return deduplicate_messages(
            events, self._seen, f"{self.path}/progress", self._store
        )

    def _store(self, events: DataFrame, days: list[date], batch_label: str) -> None:
        # Events in the same gap-sized time bucket always share a session. Pre-aggregating each
        # bucket into a partial session leaves even the busiest customer with a few rows per hour.
        time_bucket = period_index("sent_at", self.gap_seconds).alias("period")
        new_sessions = (
            events.groupBy("customer_id", time_bucket)
            .agg(
                F.min("sent_at").alias("session_start"),
                F.max("sent_at").alias("session_end"),
                count("*").alias("messages"),
                expr("count_if(event = 'order_placed') AS orders"),
            )
            .drop("period")
        )
        min_day = min(days_around(days, self.gap_seconds))
        candidates = self.table.read(
            (day for day in self.table.days() if day >= min_day), before=batch_label
        )
        stored_sessions = candidates.join(new_sessions, "customer_id", "left_semi")
        partial_sessions = stored_sessions.withColumn("stored", lit(True)).unionByName(
            new_sessions.withColumn("stored", lit(False))
        )
        changes = checkpoint(self._changes(partial_sessions))
        self.table.write(changes, self.table.days_of(changes), batch_label)

    def _changes(self, partial_sessions: DataFrame) -> DataFrame:
        """Return upserts for new or changed sessions and tombstones for those they supersede."""
        window = Window.partitionBy("customer_id").orderBy("session_start", "stored")
        prev_max_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("session_start") - unix_micros(prev_max_end)
        span = struct("session_start", "session_end")
        sessions = (
            partial_sessions.withColumn(
                "opens", gap_micros > self.gap_seconds * 1_000_000
            )
            .withColumn("session", count_if("opens").over(window))
            .groupBy("customer_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("messages").alias("messages"),
                F.sum("orders").alias("orders"),
                bool_and("stored").alias("unchanged"),
                collect_list(when(col("stored"), span)).alias("stored_spans"),
            )
        )

        def has_key_or_partition_changed(stored_span: Column) -> Column:
            partition_changed = utc_day(stored_span["session_end"]) != utc_day(
                "session_end"
            )
            return partition_changed | (
                stored_span["session_start"] != col("session_start")
            )

        spans = array_prepend(
            F.filter("stored_spans", has_key_or_partition_changed), span
        )
        return (
            sessions.filter("NOT unchanged")
            .select(
                "customer_id",
                "messages",
                "orders",
                posexplode(spans).alias("place", "span"),
            )
            .selectExpr(
                "customer_id", "messages", "orders", "span.*", f"place > 0 AS {DELETED}"
            )
        )
