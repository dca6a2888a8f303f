"""Compare MaxScore top-k search with brute-force scoring of every query-item pair."""

import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.support import frame, tuples
from wharfline.llm import top_k

DENSE_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, items, k, exclude_own):
    hits = []
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in items
            if not (exclude_own and vec_id == query_id)
        )
        hits += [
            (query_id, rank, hit_id, -neg_score)
            for rank, (neg_score, hit_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("spread", [1, 100])
def test_dense_search_handles_ties_duplicates_and_invalid_rows(spark, spread):
    rng = random.Random(spread)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(8)])
        for vec_id in range(300)
    ]
    rows += [rows[7]] * 9 + [
        (300, []),
        (310, [0] * 8),
        (320, [1] * 5000),
        (-10, [-spread] * 3),
    ]
    invalid_rows = [(None, [9] * 8), (330, None), (340, [9, None])]
    items_df = frame(spark, DENSE_SCHEMA, rows + invalid_rows).withColumn(
        "copies", lit("unrelated")
    )

    hits_df = top_k.search(
        items_df.filter("vec_id % 10 = 0"),
        items_df,
        k=5,
        exclude_own=True,
        shard_size=100,
        block_size=20,
    )

    vectors = [(vec_id, dict(enumerate(vector))) for vec_id, vector in rows]
    queries = [row for row in vectors if row[0] % 10 == 0]
    assert sorted(tuples(hits_df)) == brute_force(queries, vectors, 5, exclude_own=True)


def test_sparse_search_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (
            vec_id,
            {
                int(rng.paretovariate(0.5)): rng.randint(-5, 40)
                for _ in range(vec_id % 9)
            },
        )
        for vec_id in range(400)
    ]
    items_df = frame(spark, "vec_id long, vector map<long, long>", rows)

    hits_df = top_k.search(
        items_df.filter("vec_id < 40"), items_df, k=3, shard_size=250
    )

    assert sorted(tuples(hits_df)) == brute_force(rows[:40], rows, 3, exclude_own=False)


def test_handles_fewer_than_k_items_duplicate_queries_and_empty_inputs(spark):
    items_df = frame(spark, DENSE_SCHEMA, [(1, [2]), (2, [-3])])

    hits_df = top_k.search(items_df.union(items_df), items_df, k=5, exclude_own=True)

    assert sorted(tuples(hits_df)) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert top_k.search(items_df, items_df.limit(0), k=5).isEmpty()
    assert top_k.search(items_df.limit(0), items_df, k=5).isEmpty()


def test_raises_on_potential_score_overflow(spark):
    items_df = frame(spark, DENSE_SCHEMA, [(1, [2**40])])

    with pytest.raises(PythonException, match="may not fit"):
        top_k.search(items_df, items_df, k=1).collect()


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = frame(spark, "vector array<float>", [(vector,) for vector in vectors])

    quantised = tuples(df.select(top_k.quantise(col("vector"), 256)))

    assert quantised == [([128, -1],), ([],), *[(None,)] * 4]
