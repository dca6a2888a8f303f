"""Main content extraction from HTML using gradient-boosted trees over DOM nodes.

The model scores each node on whether its subtree contains main text. Independent predictions can
conflict, for example a high-scoring paragraph inside a rejected comment section. Decoding therefore
runs over the whole tree and selects the highest-scoring node set that includes each node's parent.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from wharfline.llm import arrays
from wharfline.llm.boosting import BoostedTrees
from wharfline.llm.dom import Forest, Trait
from wharfline.llm.dom_features import BOILERPLATE_TRAITS, node_features
from wharfline.llm.layouts import labelled_page

_LABELLED_SCHEMA = "html string, text string"
_NUM_SYNTHETIC_PAGES = 1200


@dataclass(frozen=True)
class Extractor:
    """A trained model that predicts which DOM nodes contain a page's main text."""

    trees: BoostedTrees

    @classmethod
    def train(cls, labelled_pages: DataFrame, max_nodes: int = 60_000) -> Self:
        """Train on pages with ``html`` and expected main ``text`` (one block per line).

        The model is fitted on at most ``max_nodes`` nodes, sampled by hash.
        """

        def build_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in arrays.text_slices(batch["html"]):
                    yield _label_nodes(batch[rows])

        nodes = labelled_pages.select("html", "text")
        nodes = nodes.mapInArrow(build_examples, "features array<float>, label boolean")
        sample = nodes.orderBy(xxhash64("features"), "label").limit(max_nodes).toArrow()
        if not sample.num_rows:
            raise ValueError("there are no labelled pages to learn from")
        features = sample["features"].combine_chunks().flatten().to_numpy()
        features = np.ascontiguousarray(features.reshape(sample.num_rows, -1).T)
        return cls(BoostedTrees.fit(features, sample["label"].to_numpy()))

    @classmethod
    def train_without_labels(cls, pages: DataFrame, max_pages: int = 200) -> Self:
        """Train on synthetic pages plus weak labels from up to ``max_pages`` pages sampled by hash."""
        sample = pages.select("html").orderBy(xxhash64("html")).limit(max_pages)
        synthetic_pages = generate_synthetic_pages(
            pages.sparkSession, first_seed=0, count=_NUM_SYNTHETIC_PAGES
        )
        return cls.train(synthetic_pages.union(weakly_label_pages(sample)))

    def main_text(self, html: Column) -> Column:
        """Extract the main text, one block per line, decoding entities and collapsing whitespace.

        Line break tags also end a block. Pages are parsed in full regardless of length or depth.
        Null pages and pages without main text return an empty string. Nodes exactly on the decision
        boundary are excluded. Each page is scored independently of other rows and columns.
        """
        trees = self.trees

        @arrow_udf("string")
        def extract(pages: pa.Array) -> pa.Array:
            texts = []
            for rows in arrays.text_slices(pages):
                forest = Forest.parse(pages[rows].to_pylist())
                texts += forest.page_texts(
                    decode(forest, trees.log_odds(node_features(forest)))
                )
            return pa.array(texts, pa.string())

        return extract(html)


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Select the nodes that maximise total log-odds, requiring each node's parent to be selected."""
    gains = log_odds.astype(float)
    for level in forest.levels[:0:-1]:
        np.add.at(gains, forest.parent[level], np.maximum(gains[level], 0))
    selected = gains > 0
    for level in forest.levels[1:]:
        selected[level] &= selected[forest.parent[level]]
    return selected


def generate_synthetic_pages(
    spark: SparkSession, first_seed: int, count: int
) -> DataFrame:
    """Generate labelled synthetic pages using the ``layouts`` module."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, text = zip(*map(labelled_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": html, "text": text})

    return spark.range(first_seed, first_seed + count).mapInArrow(
        generate_pages, _LABELLED_SCHEMA
    )


def weakly_label_pages(pages: DataFrame) -> DataFrame:
    """Return pages with exactly one ``<article>``, labelled with its non-boilerplate text."""

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest = Forest.parse(batch["html"].to_pylist())
            is_article = forest.has(Trait.ARTICLE)
            article = forest.nearest(is_article)
            boilerplate = forest.nearest(forest.has(BOILERPLATE_TRAITS))
            texts = forest.page_texts(forest.depth[article] > forest.depth[boilerplate])
            is_eligible = (np.bincount(forest.page, is_article) == 1) & [
                text != "" for text in texts
            ]
            yield batch.append_column("text", pa.array(texts, pa.string())).filter(
                is_eligible
            )

    return pages.select("html").mapInArrow(label_pages, _LABELLED_SCHEMA)


def _label_nodes(pages: pa.RecordBatch) -> pa.RecordBatch:
    forest = Forest.parse(pages["html"].to_pylist())
    expected_lines = [
        set((text or "").split("\n")) - {""} for text in pages["text"].to_pylist()
    ]
    blocks = list(zip(forest.page.tolist(), forest.texts))
    is_main = np.array([text in expected_lines[page] for page, text in blocks])
    # A line duplicated within a page is ambiguous: any occurrence could be the main text.
    block_counts = Counter(blocks)
    is_unique_match = is_main & [block_counts[block] == 1 for block in blocks]
    labels = forest.subtree_sums(is_unique_match) > 0
    is_unambiguous = labels | (forest.subtree_sums(is_main) == 0)
    features = node_features(forest).T[is_unambiguous]
    offsets = features.shape[1] * np.arange(len(features) + 1)
    return pa.record_batch(
        {
            "features": arrays.to_lists(features.ravel(), offsets),
            "label": labels[is_unambiguous],
        }
    )
