"""Union-find on DataFrames. A forest is a ``(node, root)`` table; unlisted nodes are singletons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, max_by

from wharfline.operators.graphs import connected_components
from wharfline.operators.joins import lookup


def find(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined = lookup(
        df, roots.select("node", "root").toDF(column, "_root"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def build_initial_forest(edges: DataFrame) -> DataFrame:
    """Build a forest by linking each ``a`` to its highest-``rank`` ``b``, then apply path halving.

    Nodes with the same root are connected. ``merge_components`` also guarantees the converse.
    """
    parents = edges.groupBy(col("a").alias("node")).agg(
        max_by("b", "rank").alias("root")
    )
    return find(parents, "root", parents)


def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Map every node in the ``(a, b)`` edges to the root of its connected component.

    ``edges`` must include the edges used to build ``roots``. Only edges between different trees
    need further unions, and the number of iterations is logarithmic in the longest chain's length.
    """
    components = connected_components(
        find(find(edges, "a", roots), "b", roots).select("a", "b")
    )
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    forest = find(nodes.withColumn("root", col("node")), "root", roots)
    return find(forest, "root", components.toDF("node", "root"))
