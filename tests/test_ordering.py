"""Check that distributed window operators match native windows for any partition boundaries."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    lag,
    last,
    lead,
    ntile,
    row_number,
    spark_partition_id,
)

from tests.support import bag, frame, tuples
from wharfline.operators import ordering, percentiles
from wharfline.session import changed_settings


def by_value():
    return Window.partitionBy("shop").orderBy("value")


def unbounded_window():
    return by_value().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@pytest.fixture(autouse=True)
def many_slices(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with changed_settings(
        spark, {"spark.sql.shuffle.partitions": "7", **no_coalesce_conf}
    ):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: two large groups (one null-keyed, one mostly duplicates) and many small ones."""
    rng = random.Random(2)
    data = [("hot", 5)] * 150 + [("hot", None), ("single", 1)]
    for shop in ["hot"] * 50 + [None] * 120 + [f"small {n % 20}" for n in range(90)]:
        data.append((shop, rng.randrange(-10, 30)))
    rng.shuffle(data)
    return frame(spark, "shop string, value int", data).repartition(6)


def test_row_numbers_and_ntiles_match_native_window(rows):
    numbered_df = ordering.with_places(rows, ["shop"], ["value"])

    assert bag(numbered_df.select("*", ordering.ntile(4), ordering.ntile(7))) == bag(
        rows.select(
            "*",
            row_number().over(by_value()),
            F.count("*").over(unbounded_window()),
            ntile(4).over(by_value()),
            ntile(7).over(by_value()),
        )
    )


def test_duplicate_rows_are_spread_across_partitions(rows):
    numbered_df = ordering.with_places(rows, ["shop"], ["value"])
    duplicates_df = numbered_df.withColumn("task", spark_partition_id()).filter(
        "shop = 'hot' AND value = 5"
    )

    assert max(bag(duplicates_df.select("task")).values()) <= 100


def test_lag_lead_first_and_last_match_native_window(rows):
    assert bag(ordering.with_neighbours(rows, ["shop"], ["value"], ["value"])) == bag(
        rows.select(
            "*",
            row_number().over(by_value()),
            F.count("*").over(unbounded_window()),
            lag("value").over(by_value()),
            lead("value").over(by_value()),
            first("value").over(unbounded_window()),
            last("value").over(unbounded_window()),
        )
    )


@pytest.mark.parametrize("limit", [3, ordering.PRESHUFFLE_RANK_LIMIT + 100])
def test_top_per_group_is_exact_for_small_and_large_limits(spark, limit):
    numbers_df = spark.range(2500).withColumn("odd", col("id") % 2)

    top_df = ordering.top_per_group(numbers_df, ["odd"], ["id"], limit)

    assert sorted(tuples(top_df)) == [(n, n % 2, n // 2 + 1) for n in range(2 * limit)]


def test_exact_percentiles_match_numpy(rows):
    quantiles = {"low": 0.0, "median": 0.5, "p99": 0.99, "high": 1.0}
    non_null_rows = [row for row in tuples(rows) if row[1] is not None]

    result = tuples(percentiles.exact_percentiles(rows, ["shop"], "value", quantiles))

    assert len(result) == len({shop for shop, _ in non_null_rows})
    for shop, count, *actual in result:
        values = [value for name, value in non_null_rows if name == shop]
        assert count == len(values)
        assert actual == pytest.approx(np.quantile(values, list(quantiles.values())))


def test_quantile_scores_are_based_on_count_of_smaller_values(rows):
    non_null_df = rows.filter("value IS NOT NULL")

    score_columns = percentiles.quantile_scores(
        non_null_df, {"score": col("value")}, levels=5
    )

    scored_rows = tuples(non_null_df.select("value", *score_columns))
    for value, score in scored_rows:
        assert score == 1 + 5 * sum(other < value for other, _ in scored_rows) // len(
            scored_rows
        )


def test_sort_by_file_position_restores_write_order(spark, tmp_path):
    spark.range(500).orderBy(desc("id")).write.parquet(str(tmp_path / "sorted"))

    sorted_df = ordering.sort_by_file_position(
        spark.read.parquet(str(tmp_path / "sorted"))
    )

    assert tuples(sorted_df) == [(n,) for n in reversed(range(500))]
