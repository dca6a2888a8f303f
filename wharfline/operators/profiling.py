"""Exact column-level statistics for data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, inline, lit, struct
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, distinct count, mode, minimum and maximum.

    Lengths and ``top_value`` are reported for string columns, with ties going to the smallest
    value. Minimum and maximum are reported for numeric columns. The table is scanned once, and
    only value counts are shuffled.
    """
    unpivoted_df = df.select(
        inline(
            array(
                *(
                    _to_profile_value(df[index], field)
                    for index, field in enumerate(df.schema)
                )
            )
        )
    )
    # Add a zero count per column so that an empty table still yields one row for each column.
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    counts_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .withColumn(
            "filled", expr("coalesce(text, other) IS NOT NULL OR number IS NOT NULL")
        )
    )
    return counts_df.groupBy("column_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(filled, 0, count)) AS null_count"),
        expr("count_if(filled) AS distinct_count"),
        expr("max(count) FILTER (WHERE filled) AS top_count"),
        expr("min_by(text, (-count, text)) FILTER (WHERE filled) AS top_value"),
        expr("min(length(text)) AS min_length"),
        expr("max(length(text)) AS max_length"),
        expr("min(number) AS min_number"),
        expr("max(number) AS max_number"),
    )


def _to_profile_value(value: Column, field: StructField) -> Column:
    """Convert a value of any type to a struct with a common schema.

    ``other`` distinguishes values that the ``number`` and ``text`` fields cannot.
    """
    is_text = isinstance(field.dataType, StringType)
    is_number = isinstance(field.dataType, NumericType)
    is_other = not isinstance(field.dataType, (StringType, DoubleType, FloatType))
    null_value = lit(None)
    return struct(
        lit(field.name).alias("column_name"),
        (value if is_text else null_value).cast("string").alias("text"),
        (value if is_number else null_value).cast("double").alias("number"),
        (value if is_other else null_value).cast("string").alias("other"),
    )
