"""Prediction by partial matching (Cleary and Witten, 1984), pretrained on a whole corpus.

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model escapes to the next shorter one, excluding the bytes already ruled out. Escape
probabilities use method D (Howard, 1993): each distinct byte contributes half a count.

The trie is a table with one row per context. An event is a byte and its preceding context, packed
into a long with the oldest byte in the least significant position. A right shift therefore
shortens the context, mapping a trie node to its parent.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    log10,
    map_from_entries,
    sort_array,
    struct,
)

from wharfline.llm import arrays
from wharfline.llm.scoring import EventExtractor, count_events
from wharfline.llm.workspace import store
from wharfline.operators.joins import lookup

MAX_ORDER = 6

# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text symbol.
BOUNDARY = b"\xff"

_ALPHABET_SIZE = 256
_NODE_KEY = ["order", "context"]


@dataclass(frozen=True)
class PpmModel:
    """A UTF-8 byte model for ``scoring.score``. A text's code length is ``-log10 / log10(2)`` bits.

    ``trie`` is keyed by ``order`` and ``context``. ``followers`` maps each next byte to its count,
    ``total`` sums those counts, and ``excluded`` sums the same bytes' counts in the parent context.
    """

    counts: DataFrame
    trie: DataFrame
    order: int
    events: EventExtractor

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4, lower_case: bool = False) -> Self:
        """Train a model by counting every byte in its contexts of up to ``order`` bytes.

        ``lower_case`` lowercases A-Z in both training and scoring. Duplicate rows are all counted,
        and null text is treated as empty. Empty input yields a uniform distribution over bytes.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}, not {order}")
        extractor = partial(_byte_events, order=order, lower_case=lower_case)
        counts = count_events(docs, extractor)
        return cls(counts, store(_build_trie(counts, order)), order, extractor)

    def probabilities(self, events: DataFrame) -> DataFrame:
        """Score each event, backing off from its longest context until its byte is found."""
        contexts = _explode_orders(events, self.order)
        # Broadcast the top two levels: every event joins to them, and they have at most 257 nodes.
        is_top = col("order") <= 1
        is_deep = col("order") > 1
        nodes = contexts.filter(is_top).join(
            broadcast(self.trie.filter(is_top)), _NODE_KEY
        )
        nodes = nodes.union(
            lookup(contexts.filter(is_deep), self.trie.filter(is_deep), _NODE_KEY)
        )
        node_stats = expr(
            """struct(order, try_element_at(followers, byte) AS count, total,
                                 size(followers) AS kinds, excluded)"""
        )
        longest_first = sort_array(collect_list(node_stats), asc=False).alias("visits")
        paths = events.join(nodes.groupBy("event").agg(longest_first), "event", "left")
        deepest = get("visits", 0)
        return paths.select(
            "event",
            log10(coalesce(_probability("visits"), lit(1 / _ALPHABET_SIZE))).alias(
                "log10"
            ),
            (deepest["count"].isNotNull() & (deepest["order"] == self.order)).alias(
                "known"
            ),
        )


def _probability(nodes_col: str) -> Column:
    """Compute a byte's probability from an array of trie nodes, ordered longest context first."""
    return expr(f"""
        aggregate(
            {nodes_col},
            struct(1D AS chance, false AS found, 0L AS excluded, 0 AS kinds),
            (walk, node) -> CASE
                WHEN walk.found THEN walk
                ELSE struct(
                    walk.chance * CASE
                        WHEN node.count > 0 THEN (node.count - 0.5D) / (node.total - walk.excluded)
                        WHEN node.kinds = walk.kinds THEN 1D
                        ELSE 0.5D * (node.kinds - walk.kinds) / (node.total - walk.excluded)
                    END AS chance,
                    node.count IS NOT NULL AS found,
                    node.excluded AS excluded,
                    node.kinds AS kinds)
            END,
            walk -> if(walk.found, walk.chance, walk.chance / ({_ALPHABET_SIZE} - walk.kinds)))
    """)


def _explode_orders(events: DataFrame, order: int) -> DataFrame:
    """Explode each event into one row per ``order``, adding its ``context`` and ``byte``."""
    return events.withColumn("order", explode(lit(list(range(order + 1))))).selectExpr(
        "*",
        f"shiftright(event, 8 * ({order} - order)) & (shiftleft(1L, 8 * order) - 1) AS context",
        f"int(shiftright(event, {8 * order})) AS byte",
    )


def _build_trie(counts: DataFrame, order: int) -> DataFrame:
    """Build the context trie from event counts.

    A node has at most 256 edges and 256 children, which bounds skew on the group and join keys.
    """
    edges = _explode_orders(counts, order).groupBy(*_NODE_KEY, "byte")
    edges = edges.agg(F.sum("count").alias("count"))
    parents = edges.toDF("parent_order", "parent_context", "byte", "in_parent")
    return (
        edges.selectExpr(
            "*", "order - 1 AS parent_order", "context >> 8 AS parent_context"
        )
        .join(parents, ["parent_order", "parent_context", "byte"], "left")
        .groupBy(*_NODE_KEY)
        .agg(
            map_from_entries(collect_list(struct("byte", "count"))).alias("followers"),
            F.sum("count").alias("total"),
            F.sum("in_parent").alias("excluded"),
        )
    )


def _byte_events(
    texts: pa.Array, order: int, lower_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    encoded = (
        (pc.ascii_lower(texts) if lower_case else texts)
        .cast(pa.binary())
        .fill_null(b"")
    )
    padded = pc.binary_join_element_wise(BOUNDARY * order, encoded, BOUNDARY, b"")
    data, offsets = arrays.text_bytes(padded)
    events = arrays.sliding_uint64_view(data) & np.uint64(2 ** (8 * order + 8) - 1)
    cross_text_indices = (offsets[1:, None] - np.arange(1, order + 1)).ravel()
    lengths = np.diff(offsets) - order
    return np.delete(events, cross_text_indices).view(
        np.int64
    ), arrays.lengths_to_offsets(lengths)
