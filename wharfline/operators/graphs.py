"""Graph algorithms that handle paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from wharfline.operators.joins import lookup
from wharfline.scratch import spool_and_count

_JUMPS_PER_STEP = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component`` representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the neighbour with the smallest hash, so the graph shrinks geometrically and fully
    contracted components drop out. Nodes that only have self-loops are excluded.
    """
    contractions: list[DataFrame] = []
    edges, n_edges = spool_and_count(_normalize_edges(edges))
    while n_edges:
        representatives = _select_representatives(edges, step=len(contractions))
        contractions.append(representatives)
        contracted = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        )
        edges, n_edges = spool_and_count(_normalize_edges(contracted))
    labels = edges.toDF("node", "leader")
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "leader", labels)
    return labels.select("node", F.col("leader").alias("component"))


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Add the chain's ``root`` and the node's ``depth`` to each ``(node, parent)`` row.

    Expects one row per node. A root is an id with no row or no parent. Root and depth are null for
    chains that lead into a cycle. Uses pointer jumping: each iteration extends a node's path with
    the paths already computed for its ancestors, multiplying the distance covered.
    """
    initial_paths = edges.selectExpr(
        "node",
        "parent",
        "coalesce(parent, node) AS reached",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "parent IS NULL AS ended",
    )
    is_active = ~F.col("ended")
    paths, n_active = spool_and_count(initial_paths, is_active)
    prev_n_active = None
    # The active path nearest a root always resolves in the next iteration. If none resolves, all
    # remaining paths lead into cycles.
    while n_active not in (0, prev_n_active):
        prev_n_active = n_active
        active_paths = paths.filter(is_active)
        for _ in range(_JUMPS_PER_STEP):
            active_paths = _jump_pointers(active_paths, paths)
        paths, n_active = spool_and_count(
            paths.filter("ended").unionByName(active_paths), is_active
        )
    return paths.selectExpr(
        "node",
        "parent",
        "if(ended, reached, NULL) AS root",
        "if(ended, depth, NULL) AS depth",
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    hashed = [
        struct(xxhash64(lit(step), col), F.col(col).alias("id")) for col in ("a", "b")
    ]
    adjacency = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"),
        least(*hashed).alias("smaller"),
    )
    representative = F.min("smaller")["id"]
    # Merging each leaf into its only neighbour contracts a large star in one iteration. Do this
    # only on alternate iterations, since the endpoints of an isolated edge would just swap labels.
    if step % 2 == 0:
        representative = when(count("*") == 1, F.min("neighbour")).otherwise(
            representative
        )
    return adjacency.groupBy("node").agg(representative.alias("leader"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup(
        df, labels.select("node", "leader").toDF(column, "_new"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _jump_pointers(active_paths: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each active path with the path of the node it has reached, unless that is a root."""
    next_hops = paths.selectExpr(
        "node AS reached", "struct(reached, depth, ended) AS onward"
    )
    return active_paths.join(next_hops, "reached", "left").selectExpr(
        "node",
        "parent",
        "coalesce(onward.reached, reached) AS reached",
        "depth + coalesce(onward.depth, 0) AS depth",
        "coalesce(onward.ended, true) AS ended",
    )
