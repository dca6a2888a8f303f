"""Deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by

from wharfline.operators.joins import lookup


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order`` value for each key.

    Implemented as an aggregation, so each task emits one row per key regardless of how many
    versions the key has, and columns unused downstream are pruned before the shuffle.
    """
    latest_values = [
        max_by(name, order).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Return all updates, plus the target rows whose key is null or has no matching update."""
    unchanged_df = lookup(target_df, updates_df.select(key), [key], "left_anti")
    return unchanged_df.unionByName(updates_df).select(*target_df.columns)
