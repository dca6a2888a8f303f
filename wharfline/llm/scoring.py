"""Score documents with count-based language models that are too large to broadcast.

A model splits each text into events, such as words or bytes in context, and assigns each event a
probability. Log probabilities for a bounded number of the most frequent events are broadcast and
summed map-side. Only the remaining events are shuffled and joined.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from wharfline.llm import arrays
from wharfline.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_with_key
from wharfline.llm.frequent import is_frequent
from wharfline.llm.words import Words
from wharfline.llm.workspace import store
from wharfline.operators.joins import lookup

# Maps a text column to its 64-bit event keys and the offsets of each text's events.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_PARTIAL_SCORE_SCHEMA = (
    "struct<events: long, known: long, log10: double, rare: array<long>>"
)


class Model(Protocol):
    """The model interface required by ``score``."""

    @property
    def counts(self) -> DataFrame:
        """The ``count`` of each ``event`` in the training texts."""

    @property
    def events(self) -> EventExtractor:
        """The function that extracts events from texts. It is sent to the executors."""

    def probabilities(self, events: DataFrame) -> DataFrame:
        """Return the ``log10`` probability and ``known`` flag for each distinct ``event``."""


@dataclass(frozen=True)
class UnigramModel:
    """A word unigram model with additive smoothing of 0.5 and one end token per text.

    Words are ASCII-lowercased, split on ASCII whitespace and identified by a 64-bit hash.
    """

    counts: DataFrame
    tokens: int
    vocabulary: int

    @classmethod
    def train(cls, docs: DataFrame) -> Self:
        """Train a model by counting the tokens in all rows."""
        counts = count_events(docs, _word_events)
        n_tokens, vocab_size = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        return cls(counts, n_tokens, vocab_size)

    @property
    def events(self) -> EventExtractor:
        return _word_events

    def probabilities(self, events: DataFrame) -> DataFrame:
        smoothed_total = self.tokens + 0.5 * (self.vocabulary + 1)
        return events.join(self.counts, "event", "left").select(
            "event",
            F.log10((coalesce("count", lit(0)) + 0.5) / smoothed_total).alias("log10"),
            isnotnull("count").alias("known"),
        )


def count_events(docs: DataFrame, extractor: EventExtractor) -> DataFrame:
    """Compute and materialise the ``count`` of each ``event`` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, 4 * arrays.SLICE_BYTES):
            distinct_events, counts = np.unique(
                extractor(batch["text"])[0], return_counts=True
            )
            yield pa.record_batch({"event": distinct_events, "count": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "event long, count long"
    )
    return store(partial_counts.groupBy("event").agg(F.sum("count").alias("count")))


def score(
    docs: DataFrame, models: Mapping[str, Model], broadcast_events: int = 2**20
) -> DataFrame:
    """Score all texts with multiple models in a single scan.

    Returns one row per input row, with ``doc_id`` and a struct column named after each model. The
    struct holds the number of ``events``, how many are ``known`` from training, and the text's
    ``log10`` probability. ``broadcast_events`` caps the number of events broadcast per model and
    does not affect the results.

    Null text is treated as empty, so its only event is end-of-text. Texts are never truncated.
    Duplicate rows and null ids are scored normally. Other columns are ignored, and empty input
    yields an empty result.
    """
    partial_scores = store(_score_frequent(docs, models, broadcast_events))
    scored, score_cols = partial_scores, []
    for i, (name, model) in enumerate(models.items()):
        head, tail = col(f"head_{i}"), col(f"tail_{i}")
        rare = (
            partial_scores.select(*DOC_KEY, head["rare"].alias("rare"))
            .where("size(rare) > 0")
            .distinct()
        )
        rare = rare.select(*DOC_KEY, explode("rare").alias("event"))
        distinct_events = partial_scores.select(
            explode(head["rare"]).alias("event")
        ).distinct()
        sums = struct(count_if("known").alias("known"), F.sum("log10").alias("log10"))
        rare_scores = lookup(rare, model.probabilities(distinct_events), ["event"])
        scored = lookup(
            scored,
            rare_scores.groupBy(*DOC_KEY).agg(sums.alias(f"tail_{i}")),
            DOC_KEY,
            "left",
        )
        totals = [
            (head[field] + zeroifnull(tail[field])).alias(field)
            for field in ("known", "log10")
        ]
        score_cols.append(struct(head["events"].alias("events"), *totals).alias(name))
    return scored.select("doc_id", *score_cols)


def _score_frequent(
    docs: DataFrame, models: Mapping[str, Model], max_events: int
) -> DataFrame:
    """Sum the scores of each text's frequent events and list its ``rare`` events."""
    extractors = [model.events for model in models.values()]
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        [_frequent_events(model, max_events) for model in models.values()]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [
            (pd.Index(frequent), log10, known)
            for frequent, log10, known in broadcast_tables.value
        ]
        for batch in arrays.split_batches(batches):
            columns = {name: batch[name] for name in (*DOC_KEY, "doc_id")}
            for i, (extractor, (frequent, log10, known)) in enumerate(
                zip(extractors, tables)
            ):
                events, offsets = extractor(batch["text"])
                indices = frequent.get_indexer(events)
                rare_positions = np.flatnonzero(indices < 0)
                columns[f"head_{i}"] = arrays.struct(
                    events=np.diff(offsets),
                    known=arrays.row_sums(known[indices], offsets),
                    log10=arrays.row_sums(log10[indices], offsets),
                    rare=arrays.to_lists(
                        events[rare_positions], rare_positions.searchsorted(offsets)
                    ),
                )
            yield pa.record_batch(columns)

    score_schema = ", ".join(
        f"head_{i} {_PARTIAL_SCORE_SCHEMA}" for i in range(len(models))
    )
    texts = select_with_key(docs, col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        score_partition, f"{DOC_KEY_SCHEMA}, doc_id long, {score_schema}"
    )


def _frequent_events(
    model: Model, max_events: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the most frequent events with their ``log10`` and ``known`` values.

    Both value arrays end in a neutral sentinel, so a lookup miss (index -1) contributes nothing.
    """
    events = model.counts.where(is_frequent(model.counts, max_events)).select("event")
    table = model.probabilities(events).toArrow()
    return (
        table["event"].to_numpy(),
        np.append(table["log10"], 0),
        np.append(table["known"], False),
    )


def _word_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_spaces(pc.ascii_lower(texts))
    with_end_tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], 0)
    return with_end_tokens, arrays.lengths_to_offsets(words.counts + 1)
