"""Count item co-occurrences in baskets using matrix products instead of enumerating pairs.

For a basket-by-item incidence matrix ``X``, the counts are ``X.T @ X``. The product is partitioned
along two dimensions: baskets are hashed into shards whose partial counts are summed, and items are
split into tiles. Neither a large catalogue nor a basket containing every item has to fit in a
single task.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, zeroifnull

from wharfline.operators.ordering import with_places
from wharfline.scratch import spool_and_count

TILE_SIZE = 2048
ROWS_PER_SHARD = 4_000_000
_BASKETS_AT_A_TIME = 512

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_cooccurrences(
    basket_items: DataFrame, at_least: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find item pairs sharing ``at_least`` or more baskets, given distinct ``(basket, item)`` rows.

    Returns ``item_a`` and ``item_b`` (where ``item_a < item_b``), the co-occurrence count in
    ``shared``, and each item's basket count in ``baskets_a`` and ``baskets_b``.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    item_counts = item_counts.filter(col("baskets") >= at_least)
    numbered = with_places(item_counts, [], ["item"])
    items, n_items = spool_and_count(
        numbered.selectExpr("place - 1 AS number", "item", "baskets")
    )
    n_tiles = max(math.ceil(n_items / tile_size), 1)
    basket_tiles = (
        basket_items.join(items, "item")
        .groupBy("basket", expr(f"number DIV {tile_size} AS tile"))
        .agg(collect_list(expr(f"int(number % {tile_size})")).alias("slots"))
    )
    # Each shard shuffles its own partial counts, so use only as many as data size or cores require.
    n_rows = items.agg(zeroifnull(F.sum("baskets"))).first()[0]
    cores_per_tile = basket_items.sparkSession.sparkContext.defaultParallelism / n_tiles
    n_shards = math.ceil(max(n_rows / ROWS_PER_SHARD, cores_per_tile))
    shard = expr(
        f"int(tile_a * {n_shards} + pmod(xxhash64(basket), {n_shards})) AS shard"
    )

    def count_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _count_tile_cooccurrences(
            key[0].as_py(), key[1].as_py(), tile_size, batches
        )

    pair_counts = (
        _assign_tile_pairs(basket_tiles, n_tiles)
        .select("tile_a", "tile_b", "slots_a", "slots_b", shard)
        .repartitionById(n_tiles * n_shards, col("shard"))
        .groupBy("tile_a", "tile_b", "shard")
        .applyInArrow(count_tile, "number_a long, number_b long, shared long")
        .groupBy("number_a", "number_b")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= at_least)
    )
    return (
        pair_counts.join(items.toDF("number_a", "item_a", "baskets_a"), "number_a")
        .join(items.toDF("number_b", "item_b", "baskets_b"), "number_b")
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )


def _assign_tile_pairs(parts: DataFrame, n_tiles: int) -> DataFrame:
    """Assign each basket to the tile pairs it contributes to, on or above the diagonal."""
    left = parts.toDF("basket", "tile_a", "slots_a")
    if n_tiles == 1:
        return left.selectExpr("*", "tile_a AS tile_b", "slots_a AS slots_b")
    return left.join(parts.toDF("basket", "tile_b", "slots_b"), "basket").filter(
        "tile_a <= tile_b"
    )


def _count_tile_cooccurrences(
    tile_a: int, tile_b: int, tile_size: int, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    counts = np.zeros((tile_size, tile_size), dtype=np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, _BASKETS_AT_A_TIME):
            baskets = batch.slice(start, _BASKETS_AT_A_TIME)
            slots_a, matrix_a = _build_incidence_matrix(baskets["slots_a"])
            slots_b, matrix_b = (
                (slots_a, matrix_a)
                if tile_a == tile_b
                else _build_incidence_matrix(baskets["slots_b"])
            )
            counts[np.ix_(slots_a, slots_b)] += (matrix_a.T @ matrix_b).astype(np.int64)
    slots_a, slots_b = np.nonzero(counts)
    index_a = slots_a + tile_a * tile_size
    index_b = slots_b + tile_b * tile_size
    pairs = {
        "number_a": index_a,
        "number_b": index_b,
        "shared": counts[slots_a, slots_b],
    }
    return pa.record_batch(pairs).filter(index_a < index_b)


def _build_incidence_matrix(baskets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct slots (tile-local item indices) and a binary basket-by-slot matrix."""
    slots, columns = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
    rows = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
    matrix = np.zeros((len(baskets), len(slots)), dtype=np.float32)
    matrix[rows, columns] = 1
    return slots, matrix
