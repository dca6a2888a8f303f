"""Tests for multiset operations, deduplication, upserts, gap filling, profiling and co-occurrence."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from tests.support import bag, frame, tuples
from wharfline.operators import bags, keys
from wharfline.operators.cooccurrence import TILE_SIZE, count_cooccurrences
from wharfline.operators.profiling import profile
from wharfline.operators.series import fill_gaps


def test_multiset_operations_count_duplicates_and_are_null_safe(spark):
    left_rows = [("a", 1.0)] * 3 + [(None, None)] * 2 + [("b", 0.0), ("ours", 1.0)]
    right_rows = [("a", 1.0)] * 2 + [(None, None)] * 2 + [("b", -0.0), ("", None)]
    left_df, right_df = (
        frame(spark, "name string, amount double", rows)
        for rows in (left_rows, right_rows)
    )

    def collect_counts(df):
        return {row[:-1]: row[-1] for row in tuples(df)}

    assert collect_counts(bags.union_with_counts(left_df, right_df)) == Counter(
        left_rows
    ) + Counter(right_rows)
    assert collect_counts(bags.intersect_with_counts(left_df, right_df)) == Counter(
        left_rows
    ) & Counter(right_rows)
    assert bag(bags.diff_row_counts(left_df, right_df)) == Counter(
        [("a", 1.0), ("ours", 1.0), ("", None)]
    )


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    rows = [("a", 2, None), ("a", 1, "old"), (None, 1, "old"), (None, 3, "new")]

    latest_df = keys.get_latest_records(
        frame(spark, "id string, seq int, note string", rows), ["id"], "seq"
    )

    assert bag(latest_df) == Counter([("a", 2, None), (None, 3, "new")])


def test_upsert_replaces_all_rows_with_matching_key(spark):
    target_df = frame(
        spark, "n int, id string", [(1, "a"), (2, "a"), (3, "b"), (3, "b"), (4, None)]
    )
    updates_df = frame(spark, "id string, n int", [("a", 5), ("c", 6)])

    merged_df = keys.upsert(target_df, updates_df, "id")

    assert bag(merged_df) == Counter(
        [(5, "a"), (3, "b"), (3, "b"), (4, None), (6, "c")]
    )


def test_fills_gaps_only_within_range_of_each_group(spark):
    series_df = frame(
        spark, "shop string, day int, n int", [("a", 1, 7), ("a", 4, 8), (None, 3, 9)]
    )

    assert bag(fill_gaps(series_df, ["shop"], "day")) == Counter(
        [("a", 1, 7), ("a", 2, None), ("a", 3, None), ("a", 4, 8), (None, 3, 9)]
    )


def test_profile_supports_any_column_type(spark):
    large_int = 2**60
    rows = [
        ("b", large_int, date(2024, 1, 1), None),
        ("", large_int + 1, None, None),
    ] * 2
    rows.append(("📦📦", None, None, None))

    profile_df = profile(
        frame(spark, "name string, n bigint, day date, blank string", rows)
    )

    assert sorted(tuples(profile_df)) == [
        ("blank", 5, 5, 0, None, None, None, None, None, None),
        ("day", 5, 3, 1, 2, None, None, None, None, None),
        ("n", 5, 1, 2, 2, None, None, None, float(large_int), float(large_int)),
        ("name", 5, 0, 3, 2, "", 0, 2, None, None),
    ]


def test_profile_handles_empty_table(spark):
    assert tuples(profile(frame(spark, "name string", []))) == [
        ("name", 0, 0, 0, *[None] * 6)
    ]


@pytest.mark.parametrize("tile_size", [TILE_SIZE, 8])
def test_cooccurrence_counts_match_brute_force(spark, tile_size):
    rng = random.Random(5)
    baskets = [sorted(rng.sample(range(30), rng.randrange(1, 5))) for _ in range(700)]
    baskets.append(list(range(40)))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for _, item in rows)

    cooccurrences_df = count_cooccurrences(
        frame(spark, "basket int, item int", rows), 5, tile_size
    )

    assert sorted(tuples(cooccurrences_df)) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 5
    )
