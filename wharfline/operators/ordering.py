"""Window functions for groups that are too large for a single task.

A standard window sorts each group in one task. These operators instead range-partition the rows
into evenly sized slices. Each slice is processed independently, and a summary with one row per
slice and group supplies the offsets and boundary values from the other slices. Results are exact,
and null keys form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    first,
    input_file_block_start,
    input_file_name,
    lag,
    last,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wharfline.operators.joins import join_null_safe
from wharfline.scratch import checkpoint, spool
from wharfline.session import get_shuffle_partitions

Order = Sequence[Column | str]

# For rank limits below this threshold, Spark applies the limit within each task before the shuffle.
PRESHUFFLE_RANK_LIMIT = 1000

_SLICE = "_slice"
_ROW = "_row"

# Conditions on a row's position in its slice under which each neighbour is read from the summary.
_SLICE_BOUNDARY_CONDITIONS = {
    "previous": "place = 1",
    "next": "place = group_size",
    "first": "true",
    "last": "true",
}


def with_places(rows: DataFrame, group_cols: Sequence[str], order: Order) -> DataFrame:
    """Add ``place`` (the 1-based row number within the group) and ``group_size``."""
    sliced_df = _range_partition_and_sort(rows, group_cols, order)
    cumulative_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    summary_df = (
        sliced_df.groupBy(*group_cols, _SLICE)
        .agg(count("*").alias("rows"), F.max(_ROW).alias("last_row"))
        .select(
            *group_cols,
            _SLICE,
            (F.sum("rows").over(cumulative_window) - col("last_row")).alias("_shift"),
            F.sum("rows").over(Window.partitionBy(*group_cols)).alias("group_size"),
        )
    )
    # With the summary's size known, Spark broadcasts it when possible and avoids a second shuffle.
    return join_null_safe(sliced_df, spool(summary_df), [*group_cols, _SLICE]).select(
        *rows.columns, (col(_ROW) + col("_shift")).alias("place"), "group_size"
    )


def ntile(num_buckets: int) -> Column:
    """Compute SQL ``ntile`` over ``with_places`` output: near-equal buckets, larger ones first."""
    base_size = f"(group_size DIV {num_buckets:d})"
    remainder = f"(group_size % {num_buckets:d})"
    return expr(f"""int(1 + if(place <= {remainder} * ({base_size} + 1),
                       (place - 1) DIV ({base_size} + 1),
                       (place - 1 - {remainder}) DIV {base_size}))""")


def with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``below`` (the total count of smaller values) and ``group_size`` to per-value counts."""
    sliced_df = _range_partition_and_sort(counts_df, group_cols, [value_col])
    cumulative_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    summary_df = (
        sliced_df.groupBy(*group_cols, _SLICE)
        .agg(F.sum(count_col).alias("rows"))
        .select(
            *group_cols,
            _SLICE,
            (F.sum("rows").over(cumulative_window) - col("rows")).alias("_earlier"),
            F.sum("rows").over(Window.partitionBy(*group_cols)).alias("group_size"),
        )
    )
    running_count = F.sum(count_col).over(
        Window.partitionBy(*group_cols, _SLICE).orderBy(_ROW)
    )
    return join_null_safe(sliced_df, summary_df, [*group_cols, _SLICE]).select(
        *counts_df.columns,
        (col("_earlier") + running_count - col(count_col)).alias("below"),
        "group_size",
    )


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``."""
    if limit < PRESHUFFLE_RANK_LIMIT:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return rows.withColumn("place", row_number).filter(col("place") <= limit)
    top_df = with_places(rows, group_cols, order).filter(col("place") <= limit)
    return top_df.select(*rows.columns, col("place").cast("int"))


def with_neighbours(
    rows: DataFrame, group_cols: Sequence[str], order: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``place``, ``group_size`` and the lag, lead, first and last of each value column.

    Column ``x`` produces ``previous_x``, ``next_x``, ``first_x`` and ``last_x``. Designed for
    skewed data with many small groups and a few very large ones: only the large groups are
    range-partitioned.
    """
    skewed_keys_df = _find_skewed_groups(rows, group_cols)
    if skewed_keys_df.isEmpty():
        return _with_neighbours_by_window(rows, group_cols, order, value_cols)
    skewed_keys_df = broadcast(skewed_keys_df)
    non_skewed_df = join_null_safe(rows, skewed_keys_df, group_cols, "left_anti")
    skewed_df = join_null_safe(rows, skewed_keys_df, group_cols, "left_semi")
    return _with_neighbours_by_window(
        non_skewed_df, group_cols, order, value_cols
    ).unionByName(_with_neighbours_by_slice(skewed_df, group_cols, order, value_cols))


def sort_by_file_position(scan_df: DataFrame) -> DataFrame:
    """Sort a file scan into write order: by file name, then by position within the file."""
    positioned_df = scan_df.withColumns(
        {
            "_file": input_file_name(),
            "_block": input_file_block_start(),
            _ROW: monotonically_increasing_id(),
        }
    )
    return positioned_df.orderBy("_file", "_block", _ROW).drop("_file", "_block", _ROW)


def _range_partition_and_sort(
    rows: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    # Using the source partition ID as the last range key distributes even identical rows. The
    # checkpoint freezes the sampled range boundaries, so all consumers see the same slices.
    return checkpoint(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*group_cols, *order, "_origin")
        .sortWithinPartitions(*group_cols, *order)
        .select(
            *rows.columns,
            spark_partition_id().alias(_SLICE),
            monotonically_increasing_id().alias(_ROW),
        )
    )


def _find_skewed_groups(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the keys of groups with more rows than the average shuffle partition.

    There are always fewer such groups than shuffle partitions.
    """
    sizes_df = rows.groupBy(*group_cols).agg(count("*").alias("_rows"))
    avg_partition_rows = sizes_df.agg(
        F.sum("_rows") / get_shuffle_partitions(rows.sparkSession)
    ).scalar()
    return checkpoint(
        sizes_df.filter(col("_rows") > avg_partition_rows).select(*group_cols)
    )


def _with_neighbours_by_window(
    rows: DataFrame, group_cols: Sequence[str], order: Order, value_cols: Sequence[str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*group_cols).orderBy(*order)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "place": F.row_number().over(ordered_window).cast("long"),
        "group_size": count("*").over(full_window),
    }
    for name in value_cols:
        window_cols |= _build_neighbour_columns(
            name, name, name, ordered_window, full_window
        )
    return rows.withColumns(window_cols)


def _with_neighbours_by_slice(
    rows: DataFrame, group_cols: Sequence[str], order: Order, value_cols: Sequence[str]
) -> DataFrame:
    sliced_df = _range_partition_and_sort(rows, group_cols, order)
    ordered_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_slice_cols = {
        "earlier": F.sum("rows").over(ordered_window) - col("rows"),
        "group_size": F.sum("rows").over(full_window),
    }
    adjusted_cols = {
        "place": expr("place + _outside.earlier"),
        "group_size": col("_outside.group_size"),
    }
    for name in value_cols:
        cross_slice_cols |= _build_neighbour_columns(
            name, f"head.{name}", f"tail.{name}", ordered_window, full_window
        )
        for neighbour, condition in _SLICE_BOUNDARY_CONDITIONS.items():
            column = f"{neighbour}_{name}"
            adjusted_cols[column] = expr(
                f"if({condition}, _outside.{column}, {column})"
            )
    summary_df = (
        sliced_df.groupBy(*group_cols, _SLICE)
        .agg(
            count("*").alias("rows"),
            min_by(struct(*value_cols), _ROW).alias("head"),
            max_by(struct(*value_cols), _ROW).alias("tail"),
        )
        .withColumns(cross_slice_cols)
        .select(*group_cols, _SLICE, struct(*cross_slice_cols).alias("_outside"))
    )
    within_slice_df = _with_neighbours_by_window(
        sliced_df, [*group_cols, _SLICE], [_ROW], value_cols
    )
    joined_df = join_null_safe(
        within_slice_df, spool(summary_df), [*group_cols, _SLICE]
    )
    return joined_df.withColumns(adjusted_cols).drop(_SLICE, _ROW, "_outside")


def _build_neighbour_columns(
    name: str,
    first_col: str,
    last_col: str,
    ordered_window: WindowSpec,
    full_window: WindowSpec,
) -> dict[str, Column]:
    """Build the lag, lead, first and last expressions for a column.

    Each input row represents one or more consecutive rows, whose first and last values are in
    ``first_col`` and ``last_col``.
    """
    return {
        f"previous_{name}": lag(last_col).over(ordered_window),
        f"next_{name}": lead(first_col).over(ordered_window),
        f"first_{name}": first(first_col).over(full_window),
        f"last_{name}": last(last_col).over(full_window),
    }
