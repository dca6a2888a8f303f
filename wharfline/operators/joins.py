"""Joins that tolerate skewed keys.

Adaptive query execution (AQE) splits a hot key across tasks and broadcasts a side that is small at
runtime. However, skew handling only applies when both sides are shuffled for the join itself. A
side that was just grouped by the join key needs no shuffle, so the hot key stays in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null

from wharfline.functions.evaluation import evaluate_once


def clear_key_partitioning(grouped_df: DataFrame, key: str) -> DataFrame:
    """Return the same rows, hiding their partitioning by ``key`` from the Spark planner."""
    return grouped_df.withColumn(key, evaluate_once(col(key)))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table of per-key values.

    ``strategy`` is a join hint for ``lookup_df``. Using ``shuffle_hash`` avoids sorting ``df``.
    """
    lookup_df = clear_key_partitioning(lookup_df, keys[0])
    return df.join(lookup_df.hint(strategy) if strategy else lookup_df, list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on identically named keys, treating nulls as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
