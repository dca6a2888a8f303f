"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Items are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one (block, shard) pair, so neither side is broadcast and both can scale. Within a shard,
each query term has an upper bound on its score contribution. Terms whose bounds sum to less than
the current k-th best score are non-essential: their posting lists are only probed for the remaining
candidates, while those of essential terms are fully traversed. Per-shard hits are then merged.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_keys,
    map_values,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from wharfline.llm import arrays
from wharfline.operators.ordering import top_per_group
from wharfline.scratch import spool_and_count
from wharfline.session import get_shuffle_partitions

# Smaller shards would increase parallelism but make pruning less effective.
_MIN_SHARD_SIZE = 2048


class _Vectors(NamedTuple):
    ids: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def quantise(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component, or return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(scale * x)))


def search(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_own: bool = False,
    shard_size: int = 2**15,
    block_size: int = 2**12,
) -> DataFrame:
    """Return the top ``k`` items per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``, either an array or a sparse map from
    term id to weight. Weights may be negative and missing weights are 0, so an empty vector always
    scores 0. Ties are broken by ascending id. ``exclude_own`` skips items with the same id as the
    query. Scores that could overflow a long raise an error.

    Rows with a null id, vector or weight are ignored. Duplicate items count as separate hits.
    Duplicate queries are deduplicated, and different vectors with the same query id are ranked
    together. Other columns are ignored. The result is empty if either input is empty.
    """
    items, n_items = spool_and_count(_distinct_vectors(items))
    queries, n_queries = spool_and_count(_distinct_vectors(queries))
    n_blocks = max(1, math.ceil(n_queries / block_size))
    target_shards = math.ceil(get_shuffle_partitions(items.sparkSession) / n_blocks)
    capped_shards = min(target_shards, n_items // _MIN_SHARD_SIZE)
    n_shards = max(1, math.ceil(n_items / shard_size), capped_shards)

    def hash_to_bucket(n_buckets: int) -> Column:
        return pmod(xxhash64("vec_id", "terms", "weights"), lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def partition_by_cell(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        bucketed = df.select("*", block.alias("block"), shard.alias("shard"))
        cells = bucketed.withColumn("cell", col("block") * n_shards + col("shard"))
        return cells.repartitionById(min(n_blocks * n_shards, 2**17), col("cell"))

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_cell(block, shard, k, exclude_own)

    hits = (
        partition_by_cell(queries, hash_to_bucket(n_blocks), explode_buckets(n_shards))
        .groupBy("cell")
        .cogroup(
            partition_by_cell(
                items, explode_buckets(n_blocks), hash_to_bucket(n_shards)
            ).groupBy("cell")
        )
        .applyInArrow(search_cell, "query_id long, vec_id long, score long")
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.selectExpr("query_id", "place AS rank", "vec_id", "score")


class _Shard:
    """Inverted index mapping each term to its sorted posting list and item weights."""

    def __init__(self, items: _Vectors) -> None:
        self.ids = items.ids
        self._item_weights = items.weights
        self._item_offsets = items.offsets
        self._terms, self._item_terms = np.unique(items.terms, return_inverse=True)
        term_order = np.argsort(self._item_terms, kind="stable")
        ends = np.cumsum(np.bincount(self._item_terms))
        self._postings = np.split(arrays.row_indices(items.offsets)[term_order], ends)[
            :-1
        ]
        self._impacts = np.split(items.weights[term_order], ends)[:-1]
        entries = list(zip(self._postings, self._impacts))
        self._highest = np.array(
            [impacts.max() for _, impacts in entries], dtype=np.int64
        )
        self._lowest = np.array(
            [impacts.min() for _, impacts in entries], dtype=np.int64
        )
        self._top = np.array(
            [postings[impacts.argmax()] for postings, impacts in entries], dtype=int
        )
        self._bottom = np.array(
            [postings[impacts.argmin()] for postings, impacts in entries], dtype=int
        )

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` eligible items, highest score first."""
        terms, weights, suffix_bounds = self._by_falling_bound(terms, weights)
        query = np.zeros(len(self._terms), dtype=np.int64)
        query[terms] = weights
        seed_items = np.unique(
            np.where(weights > 0, self._top[terms], self._bottom[terms])
        )
        threshold = self._kth_score(query, seed_items[eligible[seed_items]], k)

        n_essential = np.count_nonzero(suffix_bounds[:-1] >= threshold)
        scores = np.zeros(len(self.ids), dtype=np.int64)
        for term, weight in zip(terms[:n_essential].tolist(), weights.tolist()):
            self._traverse(term, weight, scores)

        items = np.flatnonzero(
            eligible & (scores + suffix_bounds[n_essential] >= threshold)
        )
        scores = scores[items]
        if len(items) > k:
            top_items = items[np.argpartition(scores, -k)[-k:]]
            threshold = max(threshold, self._kth_score(query, top_items, k))
        for i in range(n_essential, len(terms)):
            competitive = np.flatnonzero(scores >= threshold - suffix_bounds[i])
            items = items[competitive]
            scores = scores[competitive] + weights[i] * self._probe(terms[i], items)
        order = np.lexsort((self.ids[items], -scores))[:k]
        return items[order], scores[order]

    def _by_falling_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return matching terms by descending bound, their weights, and the bounds' suffix sums."""
        _, terms, query_indices = np.intersect1d(
            self._terms, terms, True, return_indices=True
        )
        weights = weights[query_indices]
        highest = self._highest[terms]
        lowest = self._lowest[terms]
        if np.abs(1.0 * weights) @ np.maximum(highest, -1.0 * lowest) >= 2**61:
            raise OverflowError(
                "the inner products of these vectors may not fit a long"
            )
        bounds = np.maximum(np.maximum(weights * highest, weights * lowest), 0)
        order = np.argsort(-bounds)
        return (
            terms[order],
            weights[order],
            bounds.sum() - arrays.lengths_to_offsets(bounds[order]),
        )

    def _kth_score(self, query: np.ndarray, items: np.ndarray, k: int) -> int:
        """Return the ``k``-th best exact score among ``items``, a lower bound for any top-k hit."""
        if len(items) < k:
            return -(2**62)
        starts = self._item_offsets[items]
        lengths = self._item_offsets[items + 1] - starts
        entries = arrays.concat_ranges(starts, lengths)
        products = query[self._item_terms[entries]] * self._item_weights[entries]
        return np.sort(arrays.row_sums(products, arrays.lengths_to_offsets(lengths)))[
            -k
        ]

    def _traverse(self, term: int, weight: int, scores: np.ndarray) -> None:
        postings = self._postings[term]
        impacts = self._impacts[term]
        if len(postings) == len(self.ids):
            scores += weight * impacts
        else:
            scores[postings] += weight * impacts

    def _probe(self, term: int, items: np.ndarray) -> np.ndarray:
        postings = self._postings[term]
        impacts = self._impacts[term]
        if len(postings) == len(self.ids):
            return impacts[items]
        positions = np.minimum(postings.searchsorted(items), len(postings) - 1)
        return np.where(postings[positions] == items, impacts[positions], 0)


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate valid rows as ``terms`` and ``weights``, counting occurrences in ``copies``."""
    if isinstance(df.schema["vector"].dataType, MapType):
        terms = map_keys("vector")
        weights = map_values("vector")
    else:
        terms = transform("vector", lambda _, i: i)
        weights = col("vector")
    vectors = df.select(
        col("vec_id").cast("long"),
        terms.cast("array<long>").alias("terms"),
        weights.cast("array<long>").alias("weights"),
    )
    valid_df = vectors.filter(
        "vec_id IS NOT NULL AND forall(weights, weight -> weight IS NOT NULL)"
    )
    return valid_df.groupBy(*vectors.columns).agg(count("*").alias("copies"))


def _table_to_vectors(table: pa.Table) -> _Vectors:
    terms, offsets = arrays.from_lists(table["terms"].combine_chunks())
    weights = table["weights"].combine_chunks().flatten()
    return _Vectors(
        table["vec_id"].to_numpy(), terms.to_numpy(), weights.to_numpy(), offsets
    )


def _search_cell(
    block: pa.Table, items: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    hits = [np.empty((3, 0), dtype=np.int64)]
    if block.num_rows and items.num_rows:
        queries = _table_to_vectors(block)
        shard = _Shard(_table_to_vectors(items))
        copies = items["copies"].to_numpy()
        for query_id, start, end in zip(
            queries.ids, queries.offsets, queries.offsets[1:]
        ):
            eligible = (shard.ids != query_id) | (not exclude_own)
            terms = queries.terms[start:end]
            weights = queries.weights[start:end]
            top_indices, scores = shard.best(terms, weights, k, eligible)
            rows = np.stack(
                [np.full(len(top_indices), query_id), shard.ids[top_indices], scores]
            )
            hits.append(rows.repeat(np.minimum(copies[top_indices], k), axis=1)[:, :k])
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
