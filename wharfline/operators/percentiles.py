"""Exact percentiles and quantile scores for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    when,
)

from wharfline.operators.ordering import with_cumulative_counts


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return each group's non-null ``count`` and one percentile column per named fraction.

    A percentile is the value at position ``fraction * (count - 1)`` in ascending order, linearly
    interpolated between adjacent values. Spark's ``percentile`` holds all of a group's distinct
    values in one task's memory; this ranks them across range partitions and selects only the two
    needed for interpolation.
    """
    counts_df = df.filter(isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    ranked_df = with_cumulative_counts(counts_df, group_cols, value_col, "count")

    def get_value_at(position: Column) -> Column:
        offset = position - col("below")
        return F.max(when((offset >= 0) & (offset < col("count")), col(value_col)))

    def compute_percentile(fraction: float) -> Column:
        position = (col("group_size") - 1) * fraction
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        weight = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return ranked_df.groupBy(*group_cols).agg(
        F.max("group_size").alias("count"),
        *(
            compute_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )


def quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> list[Column]:
    """Return a column per named measure that scores it from 1 to ``levels`` relative to ``df``.

    Given ``n`` rows, of which ``k`` have a smaller value, the score is ``1 + levels * k // n``.
    Measures must be numeric and non-null. Only each level's lower bound is collected to the
    driver, so scoring itself needs no join.
    """
    map_args = (
        arg for name, measure in measures.items() for arg in (lit(name), measure)
    )
    unpivoted_df = df.select(explode(create_map(*map_args)).alias("measure", "value"))
    lower_bounds = (
        with_cumulative_counts(
            unpivoted_df.groupBy("measure", "value").count(),
            ["measure"],
            "value",
            "count",
        )
        .groupBy("measure", expr(f"1 + {levels:d} * below DIV group_size AS score"))
        .agg(F.min("value").alias("start"))
        .collect()
    )
    scores = {name: lit(1) for name in measures}
    for name, score, lower_bound in sorted(lower_bounds):
        scores[name] = when(measures[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return [score.alias(name) for name, score in scores.items()]
