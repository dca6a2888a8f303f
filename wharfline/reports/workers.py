"""Plain-text worker log parsing and daily per-worker metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, split

from wharfline.functions.dates import utc_day
from wharfline.operators.ordering import with_cumulative_counts

_LOG_LINE_PATTERN = (
    r"\A(?:INFO|WARN|ERROR) [^ \t\r\n]++ [^ \t\r\n]++ took [0-9]{1,9} ms\z"
)


def log_lines(messages: DataFrame) -> DataFrame:
    """Parse messages like ``WARN worker-7 refund took 250 ms`` into typed, deduplicated rows."""
    return (
        messages.filter(col("body").rlike(_LOG_LINE_PATTERN))
        .withColumns({"parts": split("body", " "), "log_day": utc_day("sent_at")})
        .selectExpr(
            "message_id",
            "sent_at",
            "log_day",
            "parts[0] AS level",
            "parts[1] AS worker",
            "parts[2] AS task",
            "int(parts[4]) AS duration_ms",
        )
        .distinct()
    )


def worker_days(logs: DataFrame) -> DataFrame:
    """Compute line, warning and error counts and exact latency percentiles per worker and day.

    Percentiles use the nearest-rank method. Ties for the slowest task are broken by task name,
    ascending.
    """

    def percentile(percent: int) -> Column:
        rank_condition = f"100 * (below + lines) >= {percent} * group_size"
        return expr(
            f"min(duration_ms) FILTER (WHERE {rank_condition}) AS p{percent}_ms"
        )

    group_keys = ["worker", "log_day"]
    duration_counts = logs.groupBy(*group_keys, "duration_ms").agg(
        count("*").alias("lines"),
        expr("count_if(level = 'WARN') AS warnings"),
        expr("count_if(level = 'ERROR') AS errors"),
        F.min("task").alias("task"),
    )
    return (
        with_cumulative_counts(duration_counts, group_keys, "duration_ms", "lines")
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "warnings", "errors")),
            percentile(50),
            percentile(95),
            F.max("duration_ms").alias("max_ms"),
            max_by("task", "duration_ms").alias("slowest_task"),
        )
    )
