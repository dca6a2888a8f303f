"""Approximate aggregations using sketches, whose size is bounded regardless of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from wharfline.reports.orders import filter_dated_purchases
from wharfline.reports.sales import PERCENTILES

# A HyperLogLog sketch with 2**14 registers takes at most 16 kB and has a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def buyers_per_product(orders: DataFrame) -> DataFrame:
    """Return each product's exact order count and approximate distinct buyer count."""
    return orders.groupBy("product").agg(
        count("*").alias("orders"),
        hll_sketch_estimate(_customer_sketch()).alias("buyers"),
    )


def amount_percentiles_per_product(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of amount per product, without interpolation."""
    estimates = percentile_approx(
        "amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_cols = (
        col("estimates")[i].alias(name) for i, name in enumerate(PERCENTILES)
    )
    return (
        orders.filter("amount IS NOT NULL")
        .groupBy("product")
        .agg(count("*").alias("priced"), estimates.alias("estimates"))
        .select("product", "priced", *percentile_cols)
    )


def daily_summaries(orders: DataFrame) -> DataFrame:
    """Return one row per day with its order count and an HLL sketch of its ``customers``."""
    return (
        filter_dated_purchases(orders)
        .groupBy("order_day")
        .agg(count("*").alias("orders"), _customer_sketch().alias("customers"))
    )


def active_customers(
    summaries: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers over trailing windows by merging ``daily_summaries`` sketches."""
    exploded = summaries.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )

    def estimate_active(days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < days, col("customers")))
        return hll_sketch_estimate(merged_sketch).alias(f"active_{days}")

    return (
        exploded.groupBy(date_add("order_day", "age").alias("order_day"))
        .agg(
            expr("sum(orders) FILTER (WHERE age = 0) AS orders"),
            *map(estimate_active, window_days),
        )
        .filter("orders IS NOT NULL")
    )


def _customer_sketch() -> Column:
    # HLL sketches ignore empty strings, so hash the id first to count them.
    hashed_id = when(isnotnull("customer_id"), xxhash64("customer_id"))
    return hll_sketch_agg(hashed_id, SKETCH_BITS)
