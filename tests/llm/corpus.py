"""Helpers for building small synthetic corpora and computing brute-force reference results."""

import random
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc_number",
    "doc_digest",
    "node",
    "kept",
    "lines",
    "scan",
    "ids",
    "odd.name",
)


class TextGenerator(random.Random):
    """Generates synthetic text from random words."""

    def words(self, count: int) -> list[str]:
        letters = string.ascii_lowercase
        return [
            "".join(self.choices(letters, k=self.randint(3, 9))) for _ in range(count)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for pos, word in zip(
            self.sample(range(len(words)), num_edits), self.words(num_edits)
        ):
            words[pos] = word
        return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS`` (set to their names)."""
    docs = frame(spark, "doc_id long, text string", rows)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def reference_components(sets: Sequence[set], percent: int) -> list[int]:
    """Label each set with the lowest index in its connected component (Jaccard >= percent / 100)."""
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
