"""Time series operators: gap filling and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, isnull, lead, sequence, when

from wharfline.operators.joins import clear_key_partitioning


def fill_gaps(df: DataFrame, group_cols: Sequence[str], period_col: str) -> DataFrame:
    """Add a row with null measures for each missing period between a group's first and last.

    ``period_col`` holds a sequential period number. The input must have one row per group and
    period, so each group's size is bounded by the number of calendar periods.
    """
    next_period = lead(period_col).over(
        Window.partitionBy(*group_cols).orderBy(period_col)
    )
    expanded_df = df.withColumn(
        "_until", coalesce(next_period - 1, col(period_col))
    ).withColumn("_period", explode(sequence(period_col, "_until")))
    is_original_row = col("_period") == col(period_col)
    measure_cols = [
        name for name in df.columns if name not in (*group_cols, period_col)
    ]
    return expanded_df.select(
        *group_cols,
        col("_period").alias(period_col),
        *(when(is_original_row, col(name)).alias(name) for name in measure_cols),
    )


def join_as_of(
    df: DataFrame, versions_df: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Join each row to the latest version of its key where ``valid_from_col <= time_col``.

    Expects one version per key and ``valid_from_col`` value. Unmatched rows get nulls. Only the
    versions are sorted, so the rows of a hot key can be split across many tasks.
    """
    valid_to = lead(valid_from_col).over(
        Window.partitionBy(key).orderBy(valid_from_col)
    )
    intervals_df = clear_key_partitioning(
        versions_df.withColumn("_until", valid_to), key
    ).withColumnRenamed(key, "_key")
    in_interval = (col(valid_from_col) <= col(time_col)) & (
        isnull("_until") | (col(time_col) < col("_until"))
    )
    return df.join(intervals_df, (col(key) == col("_key")) & in_interval, "left").drop(
        "_key", "_until"
    )
