"""Multiset operations on DataFrames that may contain duplicate rows. Comparisons are null-safe.

Duplicates are returned as counts, whereas ``INTERSECT ALL`` would regenerate all copies of a row
in a single task.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import count, expr, lit


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending their names as ``label_col``. Missing columns are null."""
    labelled = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def union_with_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows from either input, with their combined count in ``occurrences``."""
    return (
        left.unionByName(right)
        .groupBy(*left.columns)
        .agg(count("*").alias("occurrences"))
    )


def intersect_with_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows present in both inputs, with the smaller count in ``times``."""
    min_count = expr("least(count_if(_is_left), count_if(NOT _is_left)) AS times")
    return _group_identical_rows(left, right).agg(min_count).filter("times > 0")


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between the two inputs."""
    count_diff = expr("sum(if(_is_left, 1, -1)) AS _balance")
    return (
        _group_identical_rows(left, right)
        .agg(count_diff)
        .filter("_balance <> 0")
        .drop("_balance")
    )


def _group_identical_rows(left: DataFrame, right: DataFrame) -> GroupedData:
    tagged_left = left.withColumn("_is_left", lit(True))
    return tagged_left.unionByName(right.withColumn("_is_left", lit(False))).groupBy(
        *left.columns
    )
