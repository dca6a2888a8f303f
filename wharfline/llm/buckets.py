"""Generate candidate pairs from MinHash LSH buckets without enumerating every pair in a bucket.

A cluster of near-duplicates only needs enough edges to be connected, so candidates are generated
in two passes. The first pairs each bucket member with the bucket's pivot, which takes linear time
and connects most of even a very large cluster. The second pairs only members that are still in
different clusters, using tiles of bounded size and a cheap prefilter. No pair that shares a bucket
is skipped unless it is already connected.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from wharfline.llm.union_find import find
from wharfline.llm.workspace import CheckpointWorkspace
from wharfline.operators.joins import lookup
from wharfline.session import changed_settings

TILE_SIZE = 512
BITMAP_WORDS = 16

# Sampling misses a hot bucket of 2,000 members with a probability below one in a million.
_NODES_PER_PROBE = 64
_HOT_BUCKET_PROBES = 8

# The JVM does not JIT-compile methods above this size, and whole-stage codegen for the tiled join
# would exceed it.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def find_shared_buckets(
    bands_df: DataFrame, workspace: CheckpointWorkspace
) -> DataFrame:
    """Explode ``(node, bands)`` into one row per member of each bucket with multiple members.

    Returns the columns ``bucket``, ``node``, ``size``, ``pivot`` and the pivot's ``rank``. The pivot
    is the member with the most collisions across all its bands, and so the most representative.
    """
    members_df = bands_df.select("node", explode("bands").alias("bucket")).filter(
        "bucket IS NOT NULL"
    )
    filtered_df = workspace.keep(_drop_singleton_buckets(members_df, workspace))
    hot_members_df = filtered_df.filter("size IS NULL").drop("size")
    sizes_df = hot_members_df.groupBy("bucket").agg(count("*").alias("size"))
    hot_members_df = lookup(
        hot_members_df, sizes_df, ["bucket"], strategy="shuffle_hash"
    )
    tiebreaker = pmod(xxhash64("node"), lit(2**20)) / 2**20
    rank = F.sum("size").over(Window.partitionBy("node")) + tiebreaker
    shared_df = filtered_df.filter("size IS NOT NULL").unionByName(hot_members_df)
    ranked_df = workspace.keep(shared_df.withColumn("rank", rank))
    pivots_df = ranked_df.groupBy("bucket").agg(
        max_by("node", "rank").alias("pivot"), F.max("rank").alias("rank")
    )
    return workspace.keep(lookup(ranked_df.drop("rank"), pivots_df, ["bucket"]))


def _drop_singleton_buckets(
    members_df: DataFrame, workspace: CheckpointWorkspace
) -> DataFrame:
    """Drop single-member buckets from ``(bucket, node)`` and add ``size``, null for hot buckets.

    Nearly all buckets have one member, so aggregating and joining back would shuffle every member
    twice. A window count needs only one shuffle, and hot buckets are salted to keep their members
    spread across tasks. Hot buckets are detected from a sample of nodes, which affects where a
    bucket is counted but never its contents.
    """
    sample_df = members_df.filter(pmod(F.hash("node"), lit(_NODES_PER_PROBE)) == 0)
    hot_counts_df = (
        sample_df.groupBy("bucket").count().filter(col("count") >= _HOT_BUCKET_PROBES)
    )
    hot_buckets_df = workspace.keep(hot_counts_df.select("bucket")).withColumn(
        "crowd", col("bucket")
    )
    return (
        members_df.join(hot_buckets_df, "bucket", "left")
        .selectExpr(
            "if(crowd IS NULL, bucket, xxhash64(bucket, node)) AS slot", "node", "crowd"
        )
        .withColumn("met", count("*").over(Window.partitionBy("slot")))
        .filter("met > 1 OR crowd IS NOT NULL")
        .selectExpr(
            "ifnull(crowd, slot) AS bucket",
            "node",
            "if(crowd IS NULL, met, NULL) AS size",
        )
    )


def pivot_pairs(buckets_df: DataFrame) -> DataFrame:
    """Return first-pass candidates: each node ``a``, its pivots ``b`` and each pivot's ``rank``."""
    return (
        buckets_df.filter("node <> pivot")
        .selectExpr("node AS a", "pivot AS b", "rank")
        .distinct()
    )


def find_unresolved_buckets(buckets_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return the non-pivot members of buckets that still span multiple clusters.

    A member is flagged as an ``outsider`` if its ``root`` is not that of the bucket's largest cluster.
    """
    non_pivots_df = buckets_df.filter("size > 2 AND node <> pivot")
    members_df = find(
        non_pivots_df.selectExpr("bucket", "node", "node AS root"), "root", roots_df
    )
    bucket_stats_df = (
        members_df.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    return lookup(members_df, bucket_stats_df, ["bucket"]).selectExpr(
        "bucket", "node", "root", "root <> largest AS outsider", "members", "outsiders"
    )


def remaining_pairs(
    unresolved_df: DataFrame,
    profiles_df: DataFrame,
    prefilter: Callable[[Column, Column], Column],
    workspace: CheckpointWorkspace,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return second-pass candidates: pairs ``(a, b)`` in the same bucket but different clusters.

    ``profiles_df`` maps each ``node`` to a compact ``profile``, and ``prefilter`` checks whether two
    profiles may be similar. Each bucket is joined in tiles, with its ``outsider`` members as the
    rows and all its members as the columns.
    """

    def num_blocks_sql(count_col: str) -> str:
        return f"(({count_col} + {tile_size - 1:d}) DIV {tile_size:d})"

    def block_id_sql(count_col: str) -> str:
        return f"pmod(xxhash64(node), {num_blocks_sql(count_col)})"

    def explode_blocks_sql(count_col: str) -> str:
        return f"explode(sequence(0L, {num_blocks_sql(count_col)} - 1))"

    members_df = unresolved_df.join(profiles_df, "node")
    left_df = members_df.filter("outsider").selectExpr(
        "bucket",
        f"{block_id_sql('outsiders')} AS tile_row",
        f"{explode_blocks_sql('members')} AS tile_column",
        *(f"{name} AS {name}_a" for name in ("node", "root", "profile")),
    )
    right_df = members_df.selectExpr(
        "bucket",
        f"{explode_blocks_sql('outsiders')} AS tile_row",
        f"{block_id_sql('members')} AS tile_column",
        *(f"{name} AS {name}_b" for name in ("node", "root", "profile", "outsider")),
    )
    pairs_df = (
        left_df.join(right_df, ["bucket", "tile_row", "tile_column"])
        .filter("root_a <> root_b AND (node_a < node_b OR NOT outsider_b)")
        .filter(prefilter(col("profile_a"), col("profile_b")))
        .selectExpr("least(node_a, node_b) AS a", "greatest(node_a, node_b) AS b")
    )
    with changed_settings(unresolved_df.sparkSession, _CODEGEN_SETTINGS):
        return workspace.keep(pairs_df.distinct())


def hamming_distance(bitmap_a: Column, bitmap_b: Column) -> Column:
    """Count the bits that differ between two bitmaps, each an array of ``BITMAP_WORDS`` longs."""
    xor_words = (bitmap_a[i].bitwiseXOR(bitmap_b[i]) for i in range(BITMAP_WORDS))
    return reduce(operator.add, map(bit_count, xor_words))


def may_be_similar(profile_a: Column, profile_b: Column, threshold: float) -> Column:
    """Return false only if the Jaccard similarity of two sets cannot reach ``threshold``.

    A profile holds the set's ``size`` and a ``parity`` bitmap in which each element flips one bit.
    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric difference.
    """
    min_difference = hamming_distance(profile_a["parity"], profile_b["parity"])
    total_size = profile_a["size"] + profile_b["size"]
    return min_difference <= total_size * ((1 - threshold) / (1 + threshold)) + 1e-6
